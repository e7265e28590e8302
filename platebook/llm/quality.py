"""Quality rules: per-text counts, and documents depleted by lines their site repeats.

The base rules look at one text: enough words, and not mostly repeated
phrases. The cross-document rule counts in how many documents of a site each
normalised line occurs, removes lines that reach a fixed count and rejects a
document of which too little is left. The count is the same for a site of any
size, so a passage copied often goes however small its share of the site is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platebook.llm import site_lines, tables

BLANKS = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which the text holds more than once."""
    n = len(words)
    if n < 4:
        return 0
    codes = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
    pairs = pd.factorize(codes[:-1] * n + codes[1:])[0].astype(np.int64)
    windows = pd.factorize(pairs[:-1] * n + codes[2:])[0]
    again = np.bincount(windows)[windows] > 1
    covered = np.zeros(n, dtype=bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= again
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The values named in COUNTS; a null text counts as empty."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def counts_of_texts(texts: pd.Series) -> pd.DataFrame:
    names = [field.split()[0] for field in COUNTS.split(", ")]
    return pd.DataFrame([text_counts(text) for text in texts], columns=names, dtype="int64")


def fails_base_rules(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )


def judged(
    docs: DataFrame,
    site: str = "source",
    text: str = "text",
    min_documents: int = 20,
    min_left: float = 0.3,
) -> DataFrame:
    """row, counts, base_failed, kept, text: the verdict on every document.

    ``row`` is the document's own row, so its columns cannot clash with these.
    ``text`` is the text without the lines that at least ``min_documents``
    distinct documents of the site contain. A document is kept if it passes the
    base rules and at least ``min_left`` of its characters remain. A null or empty text fails
    the base rules. A document without a site is judged by the base rules
    alone.
    """
    marked = site_lines.with_shared_lines(docs, site, text, min_documents)
    kept = F.filter("lines", lambda line: ~site_lines.is_shared(line))
    chars = lambda lines: F.aggregate(lines, F.lit(0), lambda total, line: total + F.length(line["line"]))
    enough = F.when(F.col("shared").isNull(), True).otherwise(chars(kept) >= min_left * chars(F.col("lines")))
    return marked.select(
        "row",
        F.pandas_udf(counts_of_texts, COUNTS)(F.col("row")[text]).alias("counts"),
        enough.alias("enough"),
        F.when(F.col("shared").isNull(), F.col("row")[text])
        .otherwise(F.array_join(F.transform(kept, lambda line: line["line"]), "\n"))
        .alias("text"),
    ).select(
        "row",
        "counts",
        fails_base_rules(F.col("counts")).alias("base_failed"),
        (~fails_base_rules(F.col("counts")) & F.col("enough")).alias("kept"),
        "text",
    )


def documents_of_quality(docs: DataFrame, site: str = "source", text: str = "text", **limits) -> DataFrame:
    """The documents that are kept, with their own columns and the site's repeated lines removed."""
    verdicts = judged(docs, site, text, **limits).where("kept")
    return verdicts.select(
        [F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns]
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its counts, whether the base rules reject it, and whether it is kept."""
    docs = tables.documents(spark, data_dir).select("doc_id", "source", "text")
    return judged(docs).select(F.col("row.doc_id").alias("doc_id"), "counts.*", "base_failed", "kept")
