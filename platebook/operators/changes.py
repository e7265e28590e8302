"""What a newer export tells differently about orders that an older one already held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platebook.functions.money import amount

COMPARED = (
    "restaurant_id",
    "order_time",
    "order_status",
    "item_name",
    "item_quantity",
    "customizations",
    "special_instructions",
    "order_price",
    "currency",
)

ADDED_LATER = ("order_status", "currency")
"""Columns that older export files lack, so a missing value says nothing."""


def _export_sequences(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """account_id, sequence: each account's exports by delivery, unknown times first, with their neighbours."""
    delivered = exports.groupBy("export_id").agg(F.max("delivered_at").alias("delivered_at"))
    by_delivery = Window.partitionBy("account_id").orderBy(F.asc_nulls_first("delivered_at"), "export_id")
    present = lines.select("account_id", "export_id").distinct().join(delivered, "export_id", "left")
    neighbours = present.select(
        "account_id",
        "export_id",
        F.lag("export_id").over(by_delivery).alias("previous"),
        F.lead("export_id").over(by_delivery).alias("next"),
    )
    return neighbours.groupBy("account_id").agg(
        F.collect_list(F.struct("export_id", "previous", "next")).alias("sequence")
    )


def _differs(column: str) -> Column:
    newer, older = F.col(f"newer.{column}"), F.col(f"older.{column}")
    if column in ADDED_LATER:
        return (newer != older) & (F.size(newer) > 0) & (F.size(older) > 0)
    return newer != older


def export_changes(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """account_id, export_id, previous_export_id, order_id, change, changed_columns.

    Compares each export with the account's export before it. ``change`` is
    'added', 'missing' or 'changed'; an order that both tell alike has no row.
    A column differs when the order's lines hold another set of values; nulls
    and empty texts are no values, and prices compare as amounts. Lines
    without an order id are left out.

    Every order takes part twice, as its export's own and as what the next
    export is compared with, so one grouping by order finds all differences.
    Lines move once, to their account's partition; all groupings happen there,
    and accounts with a single export leave before any.
    """
    known = lines.where("order_id IS NOT NULL")
    sequences = _export_sequences(known, exports).where(F.size("sequence") > 1)
    compared = known.select("account_id", "export_id", "order_id", *COMPARED).join(
        sequences.select("account_id"), "account_id", "left_semi"
    )
    values = {c: F.when(F.col(c) != "", F.col(c)) for c in COMPARED} | {"order_price": amount("order_price")}
    orders = compared.repartition("account_id").groupBy("account_id", "export_id", "order_id").agg(
        *[F.sort_array(F.collect_set(value)).alias(column) for column, value in values.items()]
    )
    place = F.filter("sequence", lambda export: export["export_id"] == F.col("export_id"))[0]
    told = orders.join(sequences, "account_id").select(
        "account_id", "export_id", "order_id", F.struct(*COMPARED).alias("told"), place.alias("place")
    ).select("*", "place.previous", "place.next")
    own = F.struct(F.col("export_id").alias("at"), F.col("previous").alias("before"), F.lit(True).alias("is_newer"))
    as_before = F.struct(F.col("next").alias("at"), F.col("export_id").alias("before"), F.lit(False).alias("is_newer"))
    roles = told.select("account_id", "order_id", "told", F.inline(F.array(own, as_before)))
    pairs = (
        roles.where("at IS NOT NULL AND before IS NOT NULL")
        .groupBy("account_id", "at", "before", "order_id")
        .agg(
            F.max(F.when(F.col("is_newer"), F.col("told"))).alias("newer"),
            F.max(F.when(~F.col("is_newer"), F.col("told"))).alias("older"),
        )
    )
    both = F.col("newer").isNotNull() & F.col("older").isNotNull()
    changed = F.array_compact(F.array(*[F.when(both & _differs(c), F.lit(c)) for c in COMPARED]))
    change = F.when(F.col("older").isNull(), "added").when(F.col("newer").isNull(), "missing").otherwise("changed")
    return (
        pairs.withColumn("changed_columns", changed)
        .where(~both | (F.size("changed_columns") > 0))
        .select(
            "account_id",
            F.col("at").alias("export_id"),
            F.col("before").alias("previous_export_id"),
            "order_id",
            change.alias("change"),
            "changed_columns",
        )
    )
