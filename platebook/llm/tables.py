"""Tables of the text corpus, and intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platebook.session import fresh_work_dir
from platebook.sources.tables import read_table

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars: one row per document."""
    return read_table(spark, data_dir, "documents")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """item_id, text: evaluation items that training text must not contain."""
    return read_table(spark, data_dir, "benchmark")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back.

    Later steps then start from files that outlive any executor, and the work
    behind them is done once. What the work shuffled is removed from the
    executors' disks as soon as the files are written.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, purpose)
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """A 64-bit key of a whole text, the same for equal texts; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
