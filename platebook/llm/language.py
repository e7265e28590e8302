"""Language identification by nearest centroid.

A text becomes a vector of its three-byte grams, hashed to a fixed number of
dimensions, weighted by TF-IDF and scaled to length one. Each language has a
few centroids, found by clustering, so its styles and subjects need not share
one mean. A text gets the language of the centroid with the greatest cosine;
it is rejected when it lies farther from there than training texts do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platebook.llm import tables

DIMENSIONS = 1 << 13
BYTES_AT_ONCE = 1 << 20
TEXTS_AT_ONCE = 256
LETTERS_ONLY = bytes(byte if byte >= 128 or chr(byte).isalpha() else 32 for byte in range(256))
"""Turns ASCII digits, signs and white space into spaces."""
UNDETERMINED = "und"


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed gram of letters and word ends occurs in the whole text."""
    words = text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY).split()
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    counts = np.zeros(DIMENSIONS, np.int64)
    for at in range(0, len(data) - 2, BYTES_AT_ONCE):
        part = data[at : at + BYTES_AT_ONCE + 2].astype(np.uint32)
        gram = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
        counts += np.bincount((gram * np.uint32(2654435761)) >> np.uint32(19), minlength=DIMENSIONS)
    return counts


def vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """One row of length one for each text."""
    rows = np.array([np.log1p(gram_counts(text)) for text in texts], np.float32).reshape(-1, DIMENSIONS) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def cluster(rows: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Centroids of length one by k-means on cosines, starting from rows far from each other."""
    chosen = [0]
    nearest = rows @ rows[0]
    while len(chosen) < min(clusters, len(rows)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, rows @ rows[chosen[-1]])
    centroids = rows[chosen]
    for _ in range(rounds):
        own = np.argmax(rows @ centroids.T, axis=1)
        sums = np.array([rows[own == c].sum(axis=0) if np.any(own == c) else centroids[c] for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


@dataclass
class LanguageModel:
    idf: np.ndarray
    languages: list[str]
    """The language of each centroid."""
    centroids: np.ndarray
    least_cosines: np.ndarray
    """Below this cosine a text is farther from the centroid than texts of its language are."""

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine to the nearest centroid, and whether the text is near enough to trust it."""
        cosines = vectors(texts, self.idf) @ self.centroids.T
        best = np.argmax(cosines, axis=1)
        score = np.clip(cosines[np.arange(len(texts)), best], 0, 1)
        return [self.languages[i] for i in best], score.astype(float), score >= self.least_cosines[best]


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and in how many of them each gram occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, found = 0, np.zeros(DIMENSIONS, np.int64)
        for batch in batches:
            total += len(batch)
            for text in batch["text"]:
                found += gram_counts(text) > 0
        yield pd.DataFrame({"gram": np.arange(-1, DIMENSIONS), "texts": np.concatenate([[total], found])})

    counts = texts.select("text").mapInPandas(count, "gram long, texts long").groupBy("gram").agg(F.sum("texts"))
    by_gram = dict(counts.collect())
    return by_gram.get(-1, 0), np.array([by_gram.get(gram, 0) for gram in range(DIMENSIONS)])


def train(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    texts_per_language: int = 500,
    clusters: int = 4,
    rejected_share: float = 0.01,
) -> LanguageModel | None:
    """Fit the centroids; rows with a null text or language, or without a letter, are left out.

    Document frequencies count all rows. The clusters are fitted on at most
    ``texts_per_language`` distinct texts of each language, those with the
    smallest keys. Cosines that only ``rejected_share`` of these fall below
    are the limits of rejection. Without any row there is no model.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    total, found = document_frequencies(rows)
    if total == 0:
        return None
    idf = np.log((1 + total) / (1 + found)).astype(np.float32) + np.float32(1)
    by_key = Window.partitionBy("lang").orderBy(tables.text_key(F.col("text")))
    sample = (
        rows.withColumn("place", F.dense_rank().over(by_key))
        .where(F.col("place") <= texts_per_language)
        .groupBy("lang", "place")
        .agg(F.any_value("text").alias("text"))
    )

    def fit(batch: pd.DataFrame) -> pd.DataFrame:
        own = vectors(batch.sort_values("place")["text"].tolist(), idf)
        centroids = cluster(own, clusters)
        cosines = own @ centroids.T
        nearest, best = np.argmax(cosines, axis=1), np.max(cosines, axis=1)
        limits = [
            float(np.quantile(best[nearest == c], rejected_share)) if np.any(nearest == c) else 1.0
            for c in range(len(centroids))
        ]
        return pd.DataFrame({"lang": batch["lang"].iloc[0], "least": limits, "centroid": list(centroids)})

    fitted = sample.groupBy("lang").applyInPandas(fit, "lang string, least double, centroid array<float>")
    centroids = sorted(fitted.collect(), key=lambda row: (row["lang"], row["centroid"]))
    return LanguageModel(
        idf,
        [row["lang"] for row in centroids],
        np.array([row["centroid"] for row in centroids], np.float32),
        np.array([row["least"] for row in centroids]),
    )


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """row, lang_pred, score, accepted: the language of every whole text.

    ``row`` is the document's own row. ``accepted`` is false for a text that is
    too far from the nearest centroid. A null text, one without a letter, and
    every text when there is no model, is ``und`` with score 0, not accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "accepted": False}, index=range(len(texts)))
        known = [i for i, own in enumerate(texts) if shared.value and own and any(map(str.isalpha, own))]
        langs, scores, accepted = [], [], []
        for at in range(0, len(known), TEXTS_AT_ONCE):
            found = shared.value.predict([texts.iloc[i] for i in known[at : at + TEXTS_AT_ONCE]])
            for column, values in zip((langs, scores, accepted), found, strict=True):
                column.extend(values)
        if known:
            out["lang_pred"] = pd.Series(langs, index=known).reindex(out.index, fill_value=UNDETERMINED)
            out["score"] = pd.Series(scores, index=known).reindex(out.index, fill_value=0.0)
            out["accepted"] = pd.Series(accepted, index=known).reindex(out.index, fill_value=False).astype(bool)
        return out

    predicted = F.pandas_udf(predict, "lang_pred string, score double, accepted boolean")(F.col(text))
    return docs.select(F.struct("*").alias("row"), predicted.alias("found")).select("row", "found.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    The rest, chosen by a checksum of the id, is held out to measure accuracy.
    """
    docs = tables.documents(spark, data_dir).select(
        "doc_id",
        "text",
        "lang",
        F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)).alias("held_out"),
    )
    model = train(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).select(
        "row.doc_id", "row.held_out", "lang_pred", "score", "accepted"
    )
