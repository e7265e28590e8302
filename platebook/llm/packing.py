"""Packing tokenised documents into sequences of a fixed number of tokens.

Only documents longer than a sequence are cut, and all their pieces but the
first are full. The pieces are written once, each numbered among those of its
length in its partition. The packing is then solved on the number of pieces
of each length, a table that does not grow with the corpus, and every piece
finds its place from its length and number. The tokens never move.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platebook.llm import bins, tables, tokens
from platebook.llm.token_files import ids_crc32
from platebook.session import setting

PIECES = "id long, piece int, start long, length int, part int, nth long, ids array<int>"


def cut_points(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For documents of these lengths: each piece's document, number and length."""
    pieces = -(-lengths // capacity)
    document = np.repeat(np.arange(len(lengths)), pieces)
    number = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = lengths - (pieces - 1) * capacity
    return document, number, np.where(number == 0, first[document], capacity)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """PIECES: every document's tokens with ``end_id`` behind, cut into pieces, written once.

    ``nth`` numbers the pieces of one length within the partition ``part``.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokens.read_definition(tokenizer_file))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first, offsets, ids in tokens.encoder(definition.value).encode(batch["text"], end_id):
                document, number, length = cut_points(np.diff(offsets), capacity)
                ends = np.cumsum(length)
                nth = seen[length] + pd.Series(length).groupby(length).cumcount().to_numpy()
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].take(pa.array(first + document)),
                        pa.array(number, pa.int32()),
                        pa.array(ends - length - offsets[document]),
                        pa.array(length, pa.int32()),
                        pa.array(np.full(len(length), part, np.int32)),
                        pa.array(nth),
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids.view(np.int32))
                        ),
                    ],
                    names=[field.split()[0] for field in PIECES.split(", ")],
                )

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    with setting(docs.sparkSession, *tokens.SMALL_BATCHES):
        return tables.saved(rows.mapInArrow(cut, PIECES), "token-pieces")


def places(fillings: list[bins.Filling]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, the ranges of piece numbers that a filling takes.

    As arrays: first piece number, first sequence, pieces in each sequence,
    and the offset of the first of them.
    """
    ranges, used, sequence = defaultdict(list), defaultdict(int), 0
    for filling in fillings:
        own, offset = np.unique(filling.lengths, return_counts=True), 0
        for length, times in zip(*(x.tolist() for x in own), strict=True):
            ranges[length].append((used[length], sequence, times, offset))
            used[length] += times * filling.bins
            offset += length * times
        sequence += filling.bins
    return {length: tuple(np.array(column) for column in zip(*rows, strict=True)) for length, rows in ranges.items()}


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 1024,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """id, piece, start, length, sequence_id, offset, ids: every piece and its place in a sequence.

    ``start`` counts the document's tokens before the piece. A null or empty
    text is a piece of the end id alone. Repeated rows are packed one by one.
    An empty table gives no rows.
    """
    pieces = token_pieces(docs, tokenizer_file, end_id, capacity, id, text)
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("pieces"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, number in by_part.groupBy("length").agg(F.sum("pieces")).collect():
        counts[length] = number
    table = docs.sparkSession.sparkContext.broadcast(places(bins.complete_bins(counts, capacity)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    numbered = pieces.join(
        by_part.select("length", "part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("before")),
        ["length", "part"],
    )

    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"sequence_id": 0, "offset": 0}, index=length.index, dtype="int64")
        for own, numbers in number.groupby(length):
            first, sequence, times, offset = table.value[own]
            at = np.searchsorted(first, numbers, side="right") - 1
            beyond = numbers.to_numpy() - first[at]
            out.loc[numbers.index, "sequence_id"] = sequence[at] + beyond // times[at]
            out.loc[numbers.index, "offset"] = offset[at] + beyond % times[at] * own
        return out

    placed = F.pandas_udf(place, "sequence_id long, offset long")(F.col("length"), F.col("before") + F.col("nth"))
    return numbered.withColumn("place", placed).select(
        F.col("id").alias(id), "piece", "start", "length", "place.sequence_id", "place.offset", "ids"
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids.

    ``tokenizer_file`` defaults to the byte-level BPE in the folder that
    TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack(tables.documents(spark, data_dir), tokenizer_file, end_id=2)
    return packed.select(
        "doc_id",
        "piece",
        "start",
        F.col("length").cast("long").alias("length"),
        F.pandas_udf(ids_crc32, "long")("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )
