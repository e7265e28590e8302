"""Per-group ranking that stays balanced when one group is huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group, numbered 1..n in ``rank_col``.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so each map task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n).withColumn(rank_col, F.col(rank_col).cast("int"))


def positions_within(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[Column],
    position_col: str = "position",
) -> DataFrame:
    """Number every row of each group 1, 2, ... in ``order_cols`` order.

    A plain window would sort a whole group in one task. Instead the rows are
    range-partitioned on (group, order) so a large group spreads over many
    tasks; each task numbers its rows locally, and a small table of per-task
    counts gives every (group, task) slice its offset. The numbered rows are
    checkpointed so the offsets and the rows come from one execution.
    """
    spark = df.sparkSession
    from platebook.session import checkpoint_dir

    checkpoint_dir(spark)
    keyed = df.repartitionByRange(F.col(group_col), *order_cols).sortWithinPartitions(
        F.col(group_col), *order_cols
    )
    indexed = keyed.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - (F.col("_pid").cast("long") * F.lit(1 << 33))
    ).checkpoint(eager=True)
    slices = indexed.groupBy(group_col, "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = indexed.join(slices.drop("_n"), [group_col, "_pid"])
    return numbered.withColumn(
        position_col, (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("int")
    ).drop("_pid", "_local", "_first", "_offset")


def running_totals(
    df: DataFrame,
    order_cols: Sequence[Column],
    value_col: str,
    total_col: str = "before",
) -> DataFrame:
    """Add ``total_col``: the sum of ``value_col`` over all rows before each row in ``order_cols`` order.

    The rows are range-partitioned on the order, so every task holds a slice
    of it; each task sums its slice, and the small table of per-task sums
    (one row per task) gives every slice its offset. The order must be total
    (break ties with a key) so the result is deterministic.
    """
    spark = df.sparkSession
    from platebook.session import checkpoint_dir

    checkpoint_dir(spark)
    keyed = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    indexed = keyed.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id()
    ).checkpoint(eager=True)
    within = Window.partitionBy("_pid").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    local = indexed.withColumn("_within", F.coalesce(F.sum(value_col).over(within), F.lit(0)))
    slices = indexed.groupBy("_pid").agg(F.sum(value_col).alias("_slice"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("_pid", F.coalesce(F.sum("_slice").over(earlier), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, "_pid")
        .withColumn(total_col, F.col("_offset") + F.col("_within"))
        .drop("_pid", "_local", "_within", "_offset")
    )
