"""Dealing documents to shards of nearly equal bytes by histogram sort.

Documents are ordered by a key whose high bits come from the text and whose
low bits come from the document id, so copies of a text lie side by side and a
group of copies larger than a shard can still be cut. The shard boundaries
are found by counting the exact bytes below a few candidate keys, again and
again in ever narrower intervals. Then the rows move once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platebook.llm import tables

ID_BITS = 20
KEY_END = 2**63 - 1
PROBES = 16


@dataclass
class Splitters:
    """Ascending keys at which parts begin, with the rows that lie below each."""

    keys: list[int]
    rows_below: list[int]


def counts_below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each probe."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(probes, batch["key"].to_numpy(), side="right")
            np.add.at(size, at, batch["size"].to_numpy())
            rows += np.bincount(at, minlength=len(rows))
        yield pd.DataFrame({"at": np.arange(len(rows)), "size": size, "rows": rows})

    found = (
        keys.select("key", "size")
        .mapInPandas(count, "at long, size long, rows long")
        .groupBy("at")
        .agg(F.sum("size").alias("size"), F.sum("rows").alias("rows"))
        .toPandas()
        .set_index("at")
        .reindex(range(len(probes) + 1), fill_value=0)
    )
    return found["size"].cumsum().to_numpy()[:-1], found["rows"].cumsum().to_numpy()[:-1]


def find_splitters(keys: DataFrame, parts: int, tolerance: float) -> Splitters:
    """Keys that cut (key, size) rows into ``parts`` parts of nearly equal size.

    A splitter is settled when the bytes below it differ from its target by at
    most ``tolerance`` of a part, or when no row lies between its bounds. A
    boundary between two texts is preferred to one within a group of copies.
    """
    total = int(keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0])
    targets = np.array([total * part // parts for part in range(1, parts)], dtype=np.int64)
    slack = tolerance * total / parts
    low, high = np.zeros(parts - 1, np.int64), np.full(parts - 1, KEY_END, np.int64)
    low_size, high_size = np.zeros(parts - 1, np.int64), np.full(parts - 1, total, np.int64)
    low_rows, high_rows = np.zeros(parts - 1, np.int64), np.full(parts - 1, keys.count(), np.int64)
    open_ = np.ones(parts - 1, bool)
    while open_.any():
        probes = set()
        for a, b in set(zip(low[open_].tolist(), high[open_].tolist(), strict=True)):
            # Many splitters share the first interval; each gets its own probes.
            n = PROBES * (int(np.sum((low == a) & (high == b))) + 1)
            probes |= {a + (b - a) * i // n for i in range(1, n)} - {a}
        probes = np.array(sorted(probes), dtype=np.int64)
        if len(probes) == 0:
            break
        size, rows = counts_below(keys, probes)
        for j in np.flatnonzero(open_):
            inside = np.flatnonzero((probes > low[j]) & (probes < high[j]))
            below = inside[size[inside] <= targets[j]]
            above = inside[size[inside] > targets[j]]
            if len(below):
                i = below[-1]
                low[j], low_size[j], low_rows[j] = probes[i], size[i], rows[i]
            if len(above):
                i = above[0]
                high[j], high_size[j], high_rows[j] = probes[i], size[i], rows[i]
        miss = np.minimum(targets - low_size, high_size - targets)
        open_ = (miss > slack) & (high_rows - low_rows > 1) & (high - low > 1)
    nearer = np.where(targets - low_size <= high_size - targets, low, high)
    return between_texts(keys, np.sort(nearer), targets, slack)


def between_texts(keys: DataFrame, splitters: np.ndarray, targets: np.ndarray, slack: float) -> Splitters:
    """The splitters, each moved to the start or end of its group of copies where ``slack`` allows."""
    if len(splitters) == 0:
        return Splitters([], [])
    starts = (splitters >> ID_BITS) << ID_BITS
    ends = np.where(starts < KEY_END - 2**ID_BITS, starts + 2**ID_BITS, splitters)
    probes = np.unique(np.concatenate([splitters, starts, ends]))
    size, rows = counts_below(keys, probes)
    at = {int(key): i for i, key in enumerate(probes)}
    chosen = []
    for key, start, end, target in zip(splitters, starts, ends, targets, strict=True):
        reach = max(slack, abs(int(size[at[int(key)]]) - int(target)))
        edges = [e for e in (int(start), int(end)) if abs(int(size[at[e]]) - int(target)) <= reach]
        chosen.append(min(edges, key=lambda e: abs(int(size[at[e]]) - int(target))) if edges else int(key))
    chosen.sort()
    return Splitters(chosen, [int(rows[at[key]]) for key in chosen])


def deal_to_shards(
    docs: DataFrame,
    shards: int,
    id: str = "doc_id",
    text: str = "text",
    row_bytes: int = 8,
    tolerance: float = 0.005,
    pieces: int = 8,
) -> DataFrame:
    """row, size, shard, slot: every document with its shard and its place there.

    ``size`` is the text's UTF-8 bytes plus ``row_bytes``; a null text has
    none. Slots count from 0 without gaps. A shard is sorted in ``pieces``
    pieces, so no task holds a whole shard. Repeated rows take one slot each.
    An empty table gives no rows.
    """
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.shiftleft(F.shiftrightunsigned(tables.text_key(F.col(text)), ID_BITS + 1), ID_BITS)
        .bitwiseOR(F.xxhash64(F.col(id)).bitwiseAND(F.lit(2**ID_BITS - 1)))
        .alias("key"),
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + row_bytes).alias("size"),
    )
    keys = tables.saved(keyed.select("key", "size"), "shard-keys")
    splitters = find_splitters(keys, shards * pieces, tolerance)
    piece = sum((F.when(F.col("key") >= F.lit(key), 1).otherwise(0) for key in splitters.keys), F.lit(0))
    first_rows = [0, *splitters.rows_below]
    rows_before = [first_rows[i] - first_rows[i - i % pieces] for i in range(shards * pieces)]
    within = Window.partitionBy("piece").orderBy("key", F.col(f"row.{id}"))
    return keyed.withColumn("piece", piece).select(
        "row",
        "size",
        F.floor(F.col("piece") / pieces).cast("int").alias("shard"),
        (
            F.element_at(F.array(*[F.lit(n).cast("long") for n in rows_before]), F.col("piece") + 1)
            + F.row_number().over(within)
            - 1
        ).alias("slot"),
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Per document its size, checksum, shard and slot; shards are nearly equal in bytes."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    return deal_to_shards(docs, shards).select(
        F.col("row.doc_id").alias("doc_id"),
        "size",
        F.crc32(F.coalesce(F.col("row.text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
