"""Lines that many pages of one site share.

A page is a distinct text of a site: copies of one text count once, so a page
that was crawled a thousand times does not turn its own lines into
boilerplate. Lines are compared without case and with white space squeezed;
blank lines never count. One page of the site, the one with the smallest text
key, keeps each shared line, so no sentence vanishes from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platebook.llm.tables import text_key


def line_key(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"\s+", " "))))


def lines_of(text: Column) -> Column:
    """The text's lines in order, each with its text and key."""
    return F.transform(
        F.split(text, "\n"), lambda line: F.struct(line.alias("line"), line_key(line).alias("key"))
    )


def shared_lines(docs: DataFrame, site: str, text: str, min_pages: int, max_share: float | None = None) -> DataFrame:
    """site, page, shared: for each page, the keys of the lines it has to drop.

    A line is shared when at least ``min_pages`` pages of the site contain it
    and, if ``max_share`` is given, they are more than that share of the site's
    pages. Pages without such lines have no row.
    """
    pages = docs.where(F.col(site).isNotNull() & F.col(text).isNotNull()).select(
        F.col(site).alias("site"), text_key(F.col(text)).alias("page"), F.col(text).alias("text")
    )
    lines = pages.select(
        "site",
        "page",
        F.explode_outer(
            F.array_remove(F.transform(F.split("text", "\n"), line_key), F.xxhash64(F.lit("")))
        ).alias("key"),
    ).where("key IS NOT NULL").distinct()
    common = (
        lines.groupBy("site", "key")
        .agg(F.count(F.lit(1)).alias("pages"), F.min("page").alias("keeper"))
        .where(F.col("pages") >= min_pages)
    )
    if max_share is not None:
        totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("site_pages"))
        common = common.join(totals, "site").where(F.col("pages") > max_share * F.col("site_pages"))
    return (
        lines.join(common.select("site", "key", "keeper"), ["site", "key"])
        .where(F.col("page") != F.col("keeper"))
        .groupBy("site", "page")
        .agg(F.collect_set("key").alias("shared"))
    )


def with_shared_lines(
    docs: DataFrame, site: str, text: str, min_pages: int, max_share: float | None = None
) -> DataFrame:
    """row, lines, shared: each document as a struct, its lines, and the keys of those to drop.

    ``shared`` is null for a document that keeps all lines; ``lines`` is null
    for a null text.
    """
    marked = shared_lines(docs, site, text, min_pages, max_share)
    return (
        docs.select(
            F.struct("*").alias("row"),
            F.col(site).alias("site"),
            text_key(F.col(text)).alias("page"),
        )
        .join(marked, ["site", "page"], "left")
        .select("row", lines_of(F.col("row")[text]).alias("lines"), "shared")
    )


def is_shared(line: Column) -> Column:
    return F.coalesce(F.array_contains("shared", line["key"]), F.lit(False))
