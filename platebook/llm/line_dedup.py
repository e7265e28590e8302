"""Removing a site's boilerplate lines by their frequency relative to the site.

For each site, the number of pages that contain a line is divided by the
site's number of pages; lines above the ratio are menus, footers and notices
rather than text, and are dropped from all pages but one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platebook.llm import site_lines, tables


def drop_boilerplate_lines(
    docs: DataFrame,
    site: str = "source",
    text: str = "text",
    max_ratio: float = 0.1,
    min_pages: int = 3,
    dropped: str | None = None,
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``.

    The ratio holds for sites of any size. ``min_pages`` only keeps a line that
    two pages happen to share from being a large share of a tiny site.
    Every row and column stays; repeated rows get the same result. Documents
    with a null site or text are unchanged, and a text whose lines are all
    boilerplate becomes empty. ``dropped`` names an extra column for the
    number of lines removed; it replaces a column of that name.
    """
    marked = site_lines.with_shared_lines(docs, site, text, min_pages, max_ratio)
    kept = F.filter("lines", lambda line: ~site_lines.is_shared(line))
    cleaned = F.when(F.col("shared").isNull(), F.col("row")[text]).otherwise(
        F.array_join(F.transform(kept, lambda line: line["line"]), "\n")
    )
    columns = [
        cleaned.alias(name) if name == text else F.col("row")[name].alias(name)
        for name in docs.columns
        if name != dropped
    ]
    if dropped:
        lost = F.when(F.col("shared").isNull(), 0).otherwise(F.size("lines") - F.size(kept))
        columns.append(lost.alias(dropped))
    return marked.select(columns)


def lines_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, source, text, n_dropped_lines: every document without its site's boilerplate."""
    docs = tables.documents(spark, data_dir).select("doc_id", "source", "text")
    return drop_boilerplate_lines(docs, dropped="n_dropped_lines")
