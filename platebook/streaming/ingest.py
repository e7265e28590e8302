"""Ingest uploaded order-detail files while their lines arrive.

A file's lines wait until all of them are there: the header, and no gap up to the
last line that has arrived. Then its rows and rejected lines are written, and only
the header and the number of the next line are remembered. Lines that come
later continue the file in the same way, and a second delivery of a line is
below that number. So a batch reads its own lines, those that wait and one row
for each file, however long the stream has run.

Each micro-batch (``foreachBatch``) reads only what earlier batches wrote, so
replaying one after a stop rewrites the same folders with the same rows:
nothing is lost or emitted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platebook.operators.uploads import ingest_rows, rejected_with_text
from platebook.plans.commits import path_exists
from platebook.sources.uploads import ORDER_FILE, parsed_files
from platebook.streaming.changelog import batch_folder, run_to_end


def _known_files(spark: SparkSession, folder: str, batch_id: int, columns: list[str]) -> DataFrame | None:
    """next_line and the header's own columns, for each file of which an earlier batch wrote rows."""
    if not path_exists(spark, folder):
        return None
    files = spark.read.parquet(folder).where(F.col("batch") < batch_id)
    newest = F.max_by(F.struct("next_line", *columns), "batch").alias("file")
    return files.groupBy("file_id").agg(newest).select("file.*")


def start_upload_ingest(
    spark: SparkSession,
    upload_stream: DataFrame,
    exports: DataFrame,
    out_dir: str,
    checkpoint: str,
    file_name: str = ORDER_FILE,
    available_now: bool = True,
):
    """Start the ingest; accepted rows go to ``out_dir/rows``, rejections to ``out_dir/quarantine``."""
    lines_dir, files_dir, rows_dir, quarantine_dir = (
        os.path.join(out_dir, name) for name in ("lines", "files", "rows", "quarantine")
    )
    columns = upload_stream.columns

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("file_name") == file_name)
        waiting = batch_folder(lines_dir, batch_id - 1)
        if path_exists(spark, waiting):
            lines = lines.union(spark.read.parquet(waiting).where("NOT complete").select(*columns))
        lines = lines.dropDuplicates(["file_id", "line_no"])
        known = _known_files(spark, files_dir, batch_id, columns)
        if known is None:
            lines = lines.withColumn("next_line", F.lit(0))
        else:
            lines = lines.join(known.select("file_id", "next_line"), "file_id", "left")
            lines = lines.withColumn("next_line", F.coalesce("next_line", F.lit(0))).where("line_no >= next_line")
        lines = lines.select(*columns, "next_line")
        without_gap = (F.count(F.lit(1)) == F.max("line_no") - F.first("next_line") + 1).alias("complete")
        complete = lines.groupBy("file_id").agg(without_gap)
        lines.join(complete, "file_id").write.mode("overwrite").parquet(batch_folder(lines_dir, batch_id))

        ready = spark.read.parquet(batch_folder(lines_dir, batch_id)).where("complete")
        candidates = ready.select(*columns)
        if known is not None:
            # The headers of files that continue.
            continued = ready.where("next_line > 0").select("file_id").distinct()
            candidates = candidates.union(known.join(continued, "file_id", "left_semi").select(*columns))
        parsed = parsed_files(spark, candidates).checkpoint(eager=True)
        ingest_rows(parsed, exports, file_name).write.mode("overwrite").parquet(batch_folder(rows_dir, batch_id))
        rejected_with_text(candidates, parsed).write.mode("overwrite").parquet(batch_folder(quarantine_dir, batch_id))
        ends = ready.groupBy("file_id").agg((F.max("line_no") + 1).alias("next_line"))
        headers = candidates.where("line_no = 0").join(ends, "file_id").select("next_line", *columns)
        headers.write.mode("overwrite").parquet(batch_folder(files_dir, batch_id))

    writer = upload_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_upload_ingest(
    spark: SparkSession, upload_stream: DataFrame, exports: DataFrame, out_dir: str, checkpoint: str
) -> DataFrame:
    """Run the ingest to the end of the input and return the accepted rows."""
    run_to_end(start_upload_ingest(spark, upload_stream, exports, out_dir, checkpoint))
    return spark.read.parquet(os.path.join(out_dir, "rows")).drop("batch")
