"""Profiles of whole tables: length, columns and types, and how complete and varied each column is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_profile(table: DataFrame) -> DataFrame:
    """position, column_name, data_type, row_count, null_count, distinct_count: one row per column.

    Each column is counted by value, on its own: the scan reads only that column,
    and equal values are combined before they are shuffled. Any column type
    will do; values that Spark cannot compare are compared as text. A table
    without rows has zero counts, and one without columns has no profile.
    """

    def profile(position: int) -> DataFrame:
        field = table.schema[position]
        renamed = table.toDF(*[f"c{i}" for i in range(len(table.columns))]).select(F.col(f"c{position}").alias("value"))
        if any(kind in field.dataType.simpleString() for kind in ("variant", "interval")):
            renamed = renamed.select(F.col("value").cast("string").alias("value"))
        values = renamed.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
        rows = F.coalesce(F.sum("rows"), F.lit(0))
        return values.agg(
            rows.alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
        ).select(
            F.lit(position).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            "row_count",
            "null_count",
            "distinct_count",
        )

    return reduce(DataFrame.union, map(profile, range(len(table.columns))))


def profiles_of_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name and the columns of :func:`table_profile` for several named tables."""
    return reduce(
        DataFrame.union,
        [table_profile(table).select(F.lit(name).alias("table_name"), "*") for name, table in tables.items()],
    )
