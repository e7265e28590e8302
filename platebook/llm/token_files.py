"""Token ids as Parquet lists, with encodings and page sizes chosen for selective reads.

The ids are dictionary-encoded: few distinct values, about two bytes each
before compression. The other columns ascend within a file and are
delta-encoded. Small pages with column and offset indexes let a reader fetch
one document's ids, or only the lengths, without reading the rest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platebook.llm import tables, tokens
from platebook.session import fresh_work_dir, setting

FIELDS = "id long, part int, part_start long, n_tokens long, ids array<int>"
WRITER = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
}


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text and write FIELDS to ``path``, files and rows in ascending order of ``id``.

    Each file holds one part of the order; ``part_start`` counts the ids
    before a document within its part. A null text has the end id only. Rows
    with equal ids stay neighbours, ordered by text; a null id sorts first.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokens.read_definition(tokenizer_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, offsets, ids in tokens.encoder(definition.value).encode(batch["text"], end_id):
                rows = len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(first, rows),
                        pa.array(np.full(rows, part, np.int32)),
                        pa.array(before + offsets[:-1]),
                        pa.array(np.diff(offsets)),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32))),
                    ],
                    names=["id", "part", "part_start", "n_tokens", "ids"],
                )
                before += int(offsets[-1])

    ordered = (
        docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    with setting(docs.sparkSession, *tokens.SMALL_BATCHES):
        ordered.mapInArrow(encode, FIELDS).write.options(**WRITER).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """id, start, n_tokens, ids of the files; ``start`` counts the ids of all documents before.

    Selecting only some columns reads only those.
    """
    files = spark.read.schema(FIELDS).parquet(path)
    # One row for each file: the only data that is ordered as a whole.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens")).select(
        "part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("tokens_before")
    )
    return files.join(parts, "part").select(
        "id", (F.col("tokens_before") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def ids_crc32(ids: pd.Series) -> pd.Series:
    """Checksums of lists of ids, taken as little-endian unsigned 32-bit integers."""
    return ids.map(lambda own: crc32(np.asarray(own).astype("<u4").tobytes())).astype("int64")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document's token ids, read the files back, and return where each document's ids lie.

    ``tokenizer_file`` defaults to the byte-level BPE in the folder that
    TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = fresh_work_dir(spark, "tokens")
    write_tokens(tables.documents(spark, data_dir), path, tokenizer_file, end_id=2)
    checked = read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.pandas_udf(ids_crc32, "long")("ids").alias("ids_crc32")
    )
    with setting(spark, *tokens.SMALL_BATCHES):
        return tables.saved(checked, "token-checksums")
