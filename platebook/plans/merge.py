"""Keep curated tables current: latest-export upsert and chart refresh.

A curated table is an ordinary Parquet table of the session's catalog,
partitioned by ``_bucket``, a hash of its key (``account_id`` or ``export_id``).
A merge reads only the partitions that its keys fall into, writes their rows to
a new folder and then points each partition to its new files. All rows of a key
lie in one partition, so they change in one step, and files that readers may
still use are never touched. A merge that stops halfway is completed by running
it again: merging the same input twice leaves the rows unchanged. One job at a
time may merge into a table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platebook.operators import habits, restaurants, spending
from platebook.operators.delivery import delivery_by_distance, delivery_time_chart
from platebook.operators.vocabulary import favorite_products_cloud
from platebook.plans.commits import names_in
from platebook.session import checkpoint_dir

BUCKETS = 64
"""Partitions of a new table, unless its first merge names another number."""


def bucket_of(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _bucket_count(spark: SparkSession, table: str) -> int:
    return int(spark.sql(f"SHOW TBLPROPERTIES {table} ('buckets')").first()["value"])


def _touched(keys: DataFrame, key: str, buckets: int) -> list[int]:
    """The buckets that hold ``keys``, one number each."""
    return sorted(row[0] for row in keys.select(bucket_of(key, buckets)).distinct().collect())


def read_curated(spark: SparkSession, table: str, keys: DataFrame | None = None) -> DataFrame | None:
    """The table's rows, or None before its first merge.

    With ``keys``, a table of one column, only the partitions that hold them are read.
    """
    if not spark.catalog.tableExists(table):
        return None
    rows = spark.table(table)
    if keys is not None:
        rows = rows.where(F.col("_bucket").isin(_touched(keys, keys.columns[0], _bucket_count(spark, table))))
    return rows.drop("_bucket")


def _point_to(spark: SparkSession, table: str, written: str, touched: list[int]) -> None:
    """Let each touched partition show its files in ``written``, or vanish if it has none."""

    def location(name: str) -> str:
        path = os.path.join(written, name).replace("\\", "\\\\").replace("'", "\\'")
        return f"LOCATION '{path}'"

    filled = set(names_in(spark, written))
    present = {row[0] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    added = []
    for bucket in touched:
        name, partition = f"_bucket={bucket}", f"PARTITION (_bucket = {bucket})"
        if name in filled and name in present:
            spark.sql(f"ALTER TABLE {table} {partition} SET {location(name)}")
        elif name in filled:
            added.append(f"{partition} {location(name)}")
        elif name in present:
            # The table is external: only the catalog's entry goes.
            spark.sql(f"ALTER TABLE {table} DROP {partition}")
    if added:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(added)}")


def replace_keys(
    spark: SparkSession,
    table: str,
    folder: str,
    new_rows: DataFrame,
    key: str,
    replaced_keys: DataFrame | None = None,
    buckets: int = BUCKETS,
) -> None:
    """Make ``table`` hold ``new_rows`` for every key in ``replaced_keys``.

    A replaced key without new rows disappears; other keys keep their rows.
    ``replaced_keys`` defaults to the keys present in ``new_rows``. New files go
    below ``folder``. The first merge creates the table with ``buckets``
    partitions; a gigabyte each is a good size.
    """
    if not spark.catalog.tableExists(table):
        empty = spark.createDataFrame([], new_rows.schema).withColumn("_bucket", F.lit(0))
        writer = empty.writeTo(table).using("parquet").partitionedBy("_bucket")
        writer.tableProperty("buckets", str(buckets)).option("path", os.path.join(folder, "table")).create()
    buckets = _bucket_count(spark, table)
    keys = (new_rows if replaced_keys is None else replaced_keys).select(key).distinct()
    touched = _touched(keys, key, buckets)
    replaced = keys.select(F.col(key).alias("_replaced"))
    kept = spark.table(table).where(F.col("_bucket").isin(touched)).drop("_bucket")
    kept = kept.join(replaced, F.col(key).eqNullSafe(F.col("_replaced")), "left_anti")
    written = os.path.join(folder, f"merge-{uuid.uuid4().hex}")
    (
        # Rows of one bucket go to few tasks, so a bucket is a few files, not one per task;
        # adaptive execution still splits a bucket that holds a large share of the rows.
        new_rows.unionByName(kept)
        .withColumn("_bucket", bucket_of(key, buckets))
        .hint("rebalance", "_bucket")
        .write.partitionBy("_bucket")
        .parquet(written)
    )
    _point_to(spark, table, written, touched)


def latest_export_rows(
    curated: DataFrame | None, incoming: DataFrame, exports: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(rows of each account's newest export, accounts touched by ``incoming``).

    Newest by ``data_exports.delivered_at``, then export id, among the
    exports that have rows in the curated table or the incoming rows. An
    export present in ``incoming`` takes its rows from there only, so merging
    the same rows again changes nothing.
    """
    combined = incoming
    if curated is not None:
        # Incoming rows of an export replace that export's curated rows whole.
        delivered = incoming.select("export_id").distinct()
        rest = curated.select(*incoming.columns).join(delivered, "export_id", "left_anti")
        combined = incoming.unionByName(rest)
    present = combined.select("account_id", "export_id").distinct()
    dated = present.join(exports.select("export_id", "delivered_at"), "export_id", "left")
    latest = dated.groupBy("account_id").agg(
        F.max(F.struct("delivered_at", "export_id"))["export_id"].alias("export_id")
    )
    touched = incoming.select("account_id").distinct()
    latest = latest.join(touched, "account_id", "left_semi")
    rows = combined.join(latest, ["account_id", "export_id"], "left_semi")
    return rows, touched


def merge_latest_exports(
    spark: SparkSession, table: str, folder: str, incoming: DataFrame, exports: DataFrame
) -> None:
    """Upsert order rows so each account keeps only the rows of its newest export."""
    curated = read_curated(spark, table, keys=incoming.select("account_id"))
    rows, touched = latest_export_rows(curated, incoming, exports)
    replace_keys(spark, table, folder, rows, "account_id", replaced_keys=touched)


# Dashboard refresh --------------------------------------------------------

def export_fingerprints(lines: DataFrame, names: DataFrame, trips: DataFrame) -> DataFrame:
    """export_id, fingerprint: an order-independent hash of all of an export's rows."""

    def per_export(df: DataFrame, tag: str) -> DataFrame:
        h = F.xxhash64(F.lit(tag), *[x for c in df.columns for x in (F.col(c), F.col(c).isNull())])
        return df.groupBy("export_id").agg(
            F.sum(h.cast("decimal(38,0)")).alias("s"), F.count(F.lit(1)).alias("n")
        )

    parts = per_export(lines, "o").unionByName(per_export(names, "n")).unionByName(per_export(trips, "t"))
    return parts.groupBy("export_id").agg(
        F.xxhash64(F.sort_array(F.collect_list(F.struct("s", "n")))).alias("fingerprint")
    )


CHART_TABLES = (
    "spending_tiles",
    "delivery_time_chart",
    "delivery_by_distance",
    "order_frequency_chart",
    "eating_hours_chart",
    "favorite_restaurants_chart",
    "favorite_products_cloud",
)


def refresh_dashboards(
    spark: SparkSession,
    prefix: str,
    folder: str,
    lines: DataFrame,
    names: DataFrame,
    trips: DataFrame,
    stop_words: DataFrame,
) -> DataFrame:
    """Recompute and write the chart tables of every new or changed export.

    The tables are named ``<prefix>_<chart>`` and keep their files below ``folder``.
    Returns export_id, fingerprint of the exports refreshed by this call.
    """
    prints = export_fingerprints(lines, names, trips)
    known = read_curated(spark, f"{prefix}_fingerprints")
    changed = prints if known is None else prints.join(known, ["export_id", "fingerprint"], "left_anti")
    checkpoint_dir(spark)
    changed = changed.checkpoint(eager=True)
    if changed.limit(1).count() == 0:
        return changed
    ids = changed.select("export_id")

    def only(df: DataFrame) -> DataFrame:
        return df.join(ids, "export_id", "left_semi")

    sel_lines, sel_names, sel_trips = only(lines), only(names), only(trips)
    charts = {
        "spending_tiles": spending.spending_dashboard(sel_lines),
        "delivery_time_chart": delivery_time_chart(sel_trips),
        "delivery_by_distance": delivery_by_distance(sel_trips),
        "order_frequency_chart": habits.order_frequency_chart(sel_lines),
        "eating_hours_chart": habits.eating_hours_chart(sel_lines),
        "favorite_restaurants_chart": restaurants.favorite_restaurants_chart(sel_names),
        "favorite_products_cloud": favorite_products_cloud(sel_lines, stop_words),
    }
    # Fingerprints come last, so a refresh that stopped is done again.
    for name, df in (charts | {"fingerprints": changed}).items():
        replace_keys(spark, f"{prefix}_{name}", os.path.join(folder, name), df, "export_id", replaced_keys=ids)
    return changed
