"""Reading CSV files by path, each with its own header.

The files of a data export differ in their headers: older ones lack columns,
and the order of columns changes. So one schema cannot read a folder of them.
:func:`file_lines` gives their lines as rows shaped like ``upload_lines``, and
everything that works on uploaded lines works on files too. A person's own
table with one header is read by :func:`read_delimited`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platebook.session import fresh_work_dir, setting
from platebook.sources.uploads import USER_SEPARATOR

FILE_NAME = r"([^/=]+\.[cC][sS][vV])(?:/[^/]*)?$"
"""The last part of a path that names a CSV file; Spark writes such a file as a folder of parts."""


def file_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """file_id, export_id, file_name, line_no, line, received_at, path: every line of the files below ``paths``.

    ``line_no`` counts from 0, the header. The files of one folder are one export;
    its id is the number in a folder name ``export_id=<number>``, or else a hash of the
    folder's path. The lines are written once to the shared checkpoint folder.
    """
    # Otherwise each folder is listed by a task of its own, up to 10,000 of them.
    with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", "200"):
        text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(paths)
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    stored = fresh_work_dir(spark, "file-lines")
    numbered_text = text.select(
        path.alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
    )
    # Otherwise a task takes some 32 small files and then writes a file of its own.
    with setting(spark, "spark.sql.files.openCostInBytes", "64k"):
        numbered_text.write.parquet(stored)
    lines = spark.read.parquet(stored)
    # A task reads a block's lines one after the other; a large file has many blocks.
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    folder = F.regexp_replace("path", r"/[^/]*\.[cC][sS][vV](/[^/]*)?$", "")
    numbered = F.regexp_extract("path", r"/export_id=(\d+)/", 1)
    blocks = (
        lines.groupBy("path", "block")
        .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
        .select(
            "path",
            "block",
            "first",
            F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("before"),
            F.xxhash64("path").alias("file_id"),
            F.when(numbered != "", numbered).otherwise(F.xxhash64(folder).cast("string")).cast("long").alias("export_id"),
            F.regexp_extract("path", FILE_NAME, 1).alias("file_name"),
        )
    )
    return lines.join(blocks, ["path", "block"]).select(
        "file_id",
        "export_id",
        "file_name",
        (F.col("before") + F.col("at") - F.col("first")).cast("int").alias("line_no"),
        "line",
        "received_at",
        "path",
    )


def read_delimited(spark: SparkSession, paths: str | Sequence[str], separator: str = USER_SEPARATOR) -> DataFrame:
    """The rows of files that share one header, with column types inferred from all values.

    ``NA`` and empty fields are null. Spaces in column names become underscores.
    """
    table = (
        spark.read.options(header=True, sep=separator, quote='"', escape='"', inferSchema=True, nullValue="NA")
        .csv(paths)
    )
    return table.toDF(*[name.replace(" ", "_") for name in table.columns])
