"""Latest-export upsert and incremental dashboard refresh."""

import uuid

import pytest
from pyspark.sql import functions as F

from datadirs import data_dir
from platebook.operators.joins import rows_of_latest_exports
from platebook.plans import merge
from platebook.sources import tables as T


def new_table():
    return f"t_{uuid.uuid4().hex}"


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_keeps_only_newest_export_and_is_idempotent(spark, scratch):
    folder = data_dir("sf0.01")
    lines, exports = T.order_lines(spark, folder), T.exports(spark, folder)
    table = new_table()
    old = lines.where(F.col("exported_at") < "2021-01-01")
    merge.merge_latest_exports(spark, table, scratch, old, exports)
    merge.merge_latest_exports(spark, table, scratch, lines, exports)
    once = merge.read_curated(spark, table).checkpoint()
    merge.merge_latest_exports(spark, table, scratch, lines, exports)
    twice = merge.read_curated(spark, table)
    want = rows_of_latest_exports(lines, exports)
    assert same(once, want)
    assert same(twice, want)
    per_account = once.groupBy("account_id").agg(F.count_distinct("export_id").alias("n"))
    assert per_account.where("n > 1").count() == 0


def rows_of(spark, table):
    return sorted(tuple(row) for row in merge.read_curated(spark, table).collect())


def test_a_merge_that_stops_changes_nothing_and_can_run_again(spark, scratch, monkeypatch):
    table = new_table()
    before = [(k, f"old {k}") for k in range(200)]
    merge.replace_keys(spark, table, scratch, spark.createDataFrame(before, "k long, v string"), "k")
    changed = spark.createDataFrame([(k, f"new {k}") for k in range(100)], "k long, v string")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(merge, "_point_to", stop)
        with pytest.raises(KeyboardInterrupt):
            merge.replace_keys(spark, table, scratch, changed, "k")
    assert rows_of(spark, table) == before
    merge.replace_keys(spark, table, scratch, changed, "k")
    assert rows_of(spark, table) == [(k, f"{'new' if k < 100 else 'old'} {k}") for k in range(200)]


def test_keys_can_lose_all_rows(spark, scratch):
    table = new_table()
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k long, v string")
    merge.replace_keys(spark, table, scratch, rows, "k")
    merge.replace_keys(spark, table, scratch, rows.limit(0), "k", replaced_keys=rows.where("k = 1"))
    assert sorted(r.v for r in merge.read_curated(spark, table).collect()) == ["b", "c"]
    merge.replace_keys(spark, table, scratch, rows.limit(0), "k", replaced_keys=rows)
    assert rows_of(spark, table) == []
    merge.replace_keys(spark, table, scratch, rows.where("k = 2"), "k")
    assert rows_of(spark, table) == [(2, "b")]


def test_a_merge_leaves_other_partitions_and_old_files(spark, scratch):
    table = new_table()
    merge.replace_keys(spark, table, scratch, spark.range(500).withColumnRenamed("id", "k"), "k", buckets=8)
    before = set(spark.table(table).inputFiles())
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 8
    merge.replace_keys(spark, table, scratch, spark.range(500, 501).withColumnRenamed("id", "k"), "k")
    after = set(spark.table(table).inputFiles())
    assert len({f.split("/")[-2] for f in before - after}) == 1
    assert spark.read.parquet(*before).count() == 500
    assert rows_of(spark, table) == [(k,) for k in range(501)]


def test_a_value_moved_between_columns_changes_the_fingerprint(spark):
    schema = "export_id long, a string, b string"
    none = spark.createDataFrame([], schema)
    one, other = (
        merge.export_fingerprints(spark.createDataFrame([row], schema), none, none).first()["fingerprint"]
        for row in ((1, "x", None), (1, None, "x"))
    )
    assert one != other
