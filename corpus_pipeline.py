"""From raw documents to packed training sequences.

Each stage takes all documents that the one before kept, and its result is
written before the next begins. A stage is a function of
(spark, docs, data_dir); all but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from platebook.llm import contamination, line_dedup, near_duplicates, packing, quality, tables


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject short, repetitive and depleted documents."""
    return quality.documents_of_quality(docs)


def boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out the lines that a site repeats on many of its pages."""
    return line_dedup.drop_boilerplate_lines(docs)


def near_duplicate_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.one_of_each_group(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with an evaluation item."""
    return contamination.without_contaminated(docs, tables.benchmark(spark, data_dir))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in sequences of 1024, one row for each piece of a document."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(docs, tokenizer_file, end_id=2)


STAGES = [
    ("quality_rules", quality_rules),
    ("boilerplate_lines", boilerplate_lines),
    ("near_duplicate_texts", near_duplicate_texts),
    ("benchmark_passages", benchmark_passages),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = tables.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = tables.saved(stage(spark, docs, data_dir), name)
    return docs
