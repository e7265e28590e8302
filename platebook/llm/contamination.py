"""Finding passages of evaluation items in training documents by winnowing.

Of every ten neighbouring words, the smallest hash of the five-word grams
among them is a fingerprint. Two texts that share ten words in a row share
those grams and so a fingerprint: no shared span of ten words is missed, and
only a third of the grams is joined. Documents with a fingerprint of an item
are then compared window by window.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platebook.llm import tables

WINDOW = 10
GRAM = 5
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
"""Digits, letters and everything beyond ASCII; applied to lower-case text."""


def lower_ascii(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def word_hashes(text: Column) -> Column:
    words = F.regexp_extract_all(lower_ascii(text), F.lit(WORD), F.lit(0))
    return F.transform(words, lambda word: F.xxhash64(word))


def runs(hashes: Column, length: int) -> Column:
    """A hash of every ``length`` neighbouring elements, in order."""
    hashed = F.transform(
        hashes, lambda _, i: F.xxhash64(F.lit(length), *[F.get(hashes, i + k) for k in range(length)])
    )
    return F.slice(hashed, 1, F.greatest(F.size(hashes) - (length - 1), F.lit(0)))


def fingerprints(grams: Column) -> Column:
    """The smallest of each WINDOW words' grams."""
    smallest = F.transform(grams, lambda _, i: F.least(*[F.get(grams, i + k) for k in range(WINDOW - GRAM + 1)]))
    return F.array_distinct(smallest)


def winnowed(texts: DataFrame, short: list[int]) -> DataFrame:
    """The other columns of ``texts`` (with a column ``words`` of hashes) by fingerprint.

    ``short`` lists the lengths of items below WINDOW words. A window that
    short need not contain a fingerprint, so all runs of such a length count.
    """
    others = [c for c in texts.columns if c != "words"]
    found = texts.select(*others, "words", runs(F.col("words"), GRAM).alias("grams")).select(
        *others, F.concat(fingerprints(F.col("grams")), *[runs(F.col("words"), n) for n in short]).alias("prints")
    )
    # For an inner explode, Spark would compute all of the above a second time, to filter on the array's size.
    return found.select(*others, F.explode_outer("prints").alias("print"))


def windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """The other columns of ``texts`` by window: its position, length and hash."""
    others = [c for c in texts.columns if c != "words"]
    by_length = F.array(*[F.struct(F.lit(n).alias("length"), runs(F.col("words"), n).alias("hashes")) for n in lengths])
    return (
        texts.select(*others, F.explode_outer(by_length).alias("run"))
        .select(*others, "run.length", F.posexplode_outer("run.hashes").alias("at", "window"))
    )


def item_windows(items: DataFrame) -> DataFrame:
    """item_id, length, window: all windows of WINDOW words, or a shorter item as a whole."""
    sized = items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW))).where("length > 0")
    lengths = list(range(1, WINDOW + 1))
    return windows(sized.withColumnRenamed("length", "own"), lengths).where("length = own").select(
        "item_id", "length", "window"
    ).distinct()


def hits_by_text(texts: DataFrame, items: DataFrame) -> DataFrame:
    """page, n_hit, items: for every text that holds a window of an item.

    ``texts`` has (page, text) and may repeat pages; ``items`` has (item_id, text).
    """
    benchmark = tables.saved(items.select("item_id", word_hashes(F.col("text")).alias("words")), "item-words")
    size = F.size("words")
    short = [n for (n,) in benchmark.where((size > 0) & (size < WINDOW)).select(size).distinct().collect()]
    known = winnowed(benchmark.where(size >= WINDOW).select("words"), [])
    for n in short:
        known = known.union(benchmark.where(size == n).select(F.explode(runs(F.col("words"), n))))
    suspects = (
        winnowed(texts.select("page", word_hashes(F.col("text")).alias("words")), short)
        .join(known.distinct(), "print", "left_semi")
        .select("page")
        .distinct()
    )
    suspected = (
        texts.join(tables.saved(suspects, "suspects"), "page", "left_semi")
        .groupBy("page")
        .agg(F.any_value("text").alias("text"))
        .select("page", word_hashes(F.col("text")).alias("words"))
    )
    hits = tables.saved(
        windows(suspected, [*short, WINDOW]).join(item_windows(benchmark), ["length", "window"]).select(
            "page", "at", "length", "item_id"
        ),
        "hits",
    )
    # Words covered by overlapping windows count once.
    end = F.col("at") + F.col("length")
    before = Window.partitionBy("page").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        hits.groupBy("page", "at")
        .agg(F.max("length").alias("length"))
        .withColumn("reached", F.max(end).over(before))
        .groupBy("page")
        .agg(F.sum(F.greatest(end - F.greatest("at", F.coalesce("reached", "at")), F.lit(0))).alias("n_hit"))
    )
    found = hits.groupBy("page").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    return covered.join(found, "page")


def contaminated(
    docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """row, n_words, n_hit, items: every document with the items it holds a window of.

    ``row`` has the document's columns but for the text, which stays where it is.
    A null or empty text has no words and no hits; an item without words or
    an empty item table matches nothing. Repeated rows get the same result.
    """
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c != text]).alias("row"),
        tables.text_key(F.col(text)).alias("page"),
        F.regexp_count(lower_ascii(F.col(text)), F.lit(WORD)).cast("long").alias("n_words"),
    )
    texts = docs.select(tables.text_key(F.col(text)).alias("page"), F.col(text).alias("text"))
    hits = hits_by_text(texts, items.select(F.col(item).alias("item_id"), F.col(item_text).alias("text")))
    return rows.join(hits, "page", "left").select(
        "row",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents that share no WINDOW words in a row with any item.

    Items shorter than that are common phrases as often as leaks, so they drop nothing.
    """
    items = items.where(F.size(word_hashes(F.col("text"))) >= WINDOW).select("item_id", "text")
    texts = docs.select(tables.text_key(F.col(text)).alias("page"), F.col(text).alias("text"))
    hits = tables.saved(hits_by_text(texts, items).select("page"), "contaminated-pages")
    rows = docs.select(F.struct("*").alias("row"), tables.text_key(F.col(text)).alias("page"))
    return rows.join(hits, "page", "left_anti").select("row.*")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its words, those inside benchmark windows, and the items they belong to."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    return contaminated(docs, tables.benchmark(spark, data_dir)).select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
