"""Streaming tables end equal to their batch counterparts, across restarts and replays."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from datadirs import data_dir
from platebook.plans import ingest
from platebook.sources import tables as T
from platebook.streaming import ingest as stream_ingest


def split_by(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order (arrival order)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))
    return folder


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(folder)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streaming_ingest_equals_batch_ingest(spark, scratch):
    folder = data_dir("sf0.01")
    lines, exports = T.upload_lines(spark, folder), T.exports(spark, folder)
    src = split_by(lines, "received_at", 5, os.path.join(scratch, "src"))
    got = stream_ingest.run_upload_ingest(
        spark, stream_of(spark, src, lines.schema), exports, f"{scratch}/out", f"{scratch}/ck"
    )
    batch = os.path.join(scratch, "batch")
    ingest.ingest_uploads(spark, lines, exports, batch)
    assert same(got, ingest.read_ingested(spark, batch, "orders"))


def test_streaming_ingest_waits_until_a_file_has_no_gap(spark, scratch):
    exports = T.exports(spark, data_dir("sf0.01"))
    schema = T.upload_lines(spark, data_dir("sf0.01")).schema
    lines = ["Order ID,Item Name", "o1,Soupe", "o2,Pain", "o3", "o4,Tarte", "o5,Riz", "o6,Thé", "o7,Eau"]

    def arrive(batch, *numbers):
        rows = [(1, 1, "eats_order_details.csv", i, lines[i], None) for i in numbers]
        file = spark.createDataFrame(rows, "file_id long, export_id long, file_name string, line_no int, line string, received_at timestamp")
        file.select(*[F.col(f.name).cast(f.dataType) for f in schema]).coalesce(1).write.parquet(f"{scratch}/src/{batch}")
        found = stream_ingest.run_upload_ingest(
            spark, stream_of(spark, f"{scratch}/src", schema), exports, f"{scratch}/out", f"{scratch}/ck"
        )
        return sorted(r.order_id for r in found.collect())

    assert arrive("a", 1, 2, 5) == []
    assert arrive("b", 0, 1) == []
    assert arrive("c", 4, 3, 5) == ["o1", "o2", "o4", "o5"]
    assert arrive("d", 7, 2) == ["o1", "o2", "o4", "o5"]
    assert arrive("e", 6, 0) == ["o1", "o2", "o4", "o5", "o6", "o7"]
    rejected = spark.read.parquet(f"{scratch}/out/quarantine").select("line_no", "reason", "line").collect()
    assert rejected == [(3, "field_count", "o3")]
