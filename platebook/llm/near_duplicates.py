"""Groups of near-duplicate texts by minimum hashing.

The elements of a text are its distinct windows of five words. Each element
arrives at random times, at a rate of its weight, and claims a random register
each time; the first to arrive keeps it. Arrivals later than the latest first
arrival change nothing, so the process stops early. Two texts agree in a
register with their probability Jaccard similarity. Every window weighs the
same here, which makes that the similarity of the sets of windows. Registers
are banded, texts that share a band are compared by their exact sets, and links
are joined into groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platebook.llm import tables
from platebook.operators.graph import connected_labels

WINDOW = 5
BANDS = 36
ROWS = 7
"""36 bands of 7 registers miss a pair of similarity 0.8 once in 4,800 times."""

MARGIN = 0.2
"""Eight standard deviations of the estimate at a similarity of 0.8."""

STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct windows of words as hashes, and how often each occurs.

    Words are compared without case. A text of fewer than five words is one window.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(WINDOW, len(words))
    windows = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        windows = mixed(windows + STEP) + codes[i : len(words) - width + 1 + i]
    return np.unique(mixed(windows), return_counts=True)


def registers(elements: np.ndarray, weights: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The element that arrives first in each of ``size`` registers."""
    first, owner = np.full(size, np.inf), np.zeros(size, np.uint64)
    elapsed, turn = np.zeros(len(elements)), 0
    while len(elements):
        # A few elements get many arrivals at a time.
        turns = np.arange(turn, turn + max(1, 3 * size // len(elements)), dtype=np.uint64)
        turn += len(turns)
        random = mixed(elements[:, None] + turns * STEP)
        waits = -np.log(((random >> np.uint64(11)).astype(float) + 0.5) / 2.0**53)
        times = elapsed[:, None] + np.cumsum(waits, axis=1) / weights[:, None]
        order = np.argsort(-times, axis=None)
        register = (mixed(random).ravel() % np.uint64(size)).astype(np.int64)[order]
        # Of several values for one register the last, the earliest arrival, stays.
        soonest, source = np.full(size, np.inf), np.zeros(size, np.int64)
        soonest[register], source[register] = times.ravel()[order], order // len(turns)
        better = soonest < first
        first[better], owner[better] = soonest[better], elements[source[better]]
        elapsed = times[:, -1]
        going = elapsed < first.max()
        elements, weights, elapsed = elements[going], weights[going], elapsed[going]
    return owner


def signature(text: str, weight: Callable[[np.ndarray], np.ndarray] = np.ones_like) -> tuple[np.ndarray, bytes]:
    """One key for each band, and two bytes of each register; empty without a word.

    Texts with an equal key are candidates. ``weight`` gives the weights of
    windows by how often they occur. Groups need the default: with others, a
    passage repeated in one text only would hide that two sets are similar.
    """
    elements, counts = word_windows(text)
    if len(elements) == 0:
        return np.zeros(0, np.int64), b""
    owner = registers(elements, weight(counts))
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in owner.reshape(BANDS, ROWS).T:
        keys = mixed(keys + STEP) + column
    return mixed(keys).view(np.int64), owner.astype("<u2").tobytes()


def estimates(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated similarities of pairs of texts: the shares of registers that agree."""
    own, other = (np.frombuffer(b"".join(x), "<u2").reshape(len(x), BANDS * ROWS) for x in (a, b))
    return pd.Series((own == other).mean(axis=1))


def window_lists(texts: pd.Series) -> pd.Series:
    """The distinct word windows of each text."""
    return texts.map(lambda text: word_windows(text)[0].view(np.int64))


def similar_pairs(pairs: DataFrame, signatures: DataFrame, windows: DataFrame, threshold: float) -> DataFrame:
    """The (a, b) of ``pairs`` whose sets of windows have a Jaccard similarity of the threshold or more.

    The sets are only read for pairs whose estimate comes within MARGIN of the threshold.
    """

    def with_both(some: DataFrame, table: DataFrame, column: str) -> DataFrame:
        return some.join(table.select(F.col("node").alias("a"), F.col(column).alias("of_a")), "a").join(
            table.select(F.col("node").alias("b"), F.col(column).alias("of_b")), "b"
        )

    estimate = F.pandas_udf(estimates, "double")
    near = with_both(pairs, signatures, "registers").where(estimate("of_a", "of_b") >= threshold - MARGIN)
    common = F.size(F.array_intersect("of_a", "of_b"))
    all_windows = F.size("of_a") + F.size("of_b") - common
    return with_both(near.select("a", "b"), windows, "windows").where(common >= threshold * all_windows).select("a", "b")


def groups_of_links(links: DataFrame) -> DataFrame:
    """node, label: the connected components of (a, b) links."""
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("key")).union(links.select("b", "b"))
    return connected_labels(ends, ends.select("node"))


def rare_windows(texts: DataFrame, threshold: float) -> DataFrame:
    """node, label, place, key: windows of (node, label, windows), one of which any similar text of another label shares.

    Of a text of n windows, a similar one has at least threshold * n. So it has
    one of any n - threshold * n + 1 of them, and the rarest are taken. Texts
    that only have a common passage between them share none of these.
    ``place`` numbers the text's windows from the rarest, in one order for all
    texts. Also returned are how many windows of the text are ``known`` to
    other labels, and how many are its ``own``.
    """
    windows = texts.select("node", "label", F.size("windows").alias("size"), F.explode("windows").alias("window"))
    crossing = (
        windows.groupBy("window")
        .agg(F.count(F.lit(1)).alias("texts"), F.min("label").alias("first"), F.max("label").alias("last"))
        .where(F.col("first") != F.col("last"))
        .select("window", "texts")
    )
    # Windows within one group are the rarest of all and pair nothing, so only the others are listed.
    needed = F.ceil(threshold * F.col("size") - 1e-6)
    return (
        windows.join(crossing, "window")
        .groupBy("node", "label", "size")
        .agg(F.sort_array(F.collect_list(F.struct("texts", "window"))).alias("known"))
        .where(F.size("known") >= needed)
        .select(
            "node",
            "label",
            F.size("known").alias("known"),
            (F.col("size") - F.size("known")).alias("own"),
            F.posexplode(F.slice("known.window", F.lit(1), (F.size("known") - needed + 1).cast("int"))).alias(
                "place", "key"
            ),
        )
    )


def pairs_across_groups(rare: DataFrame, threshold: float) -> DataFrame:
    """a, b: texts of different labels that share a rare window and may be similar enough.

    After the rarest window that two texts share, they have at most the rest of
    their known windows in common, and neither has any of the other's own. A
    similar pair therefore passes at its rarest shared window; other pairs
    rarely pass at all.
    """

    def side(name: str) -> DataFrame:
        return rare.select("key", *[F.col(c).alias(f"{c}_{name}") for c in ("node", "label", "place", "known", "own")])

    common = F.least(F.col("known_a") - F.col("place_a"), F.col("known_b") - F.col("place_b"))
    all_windows = F.col("known_a") + F.col("own_a") + F.col("known_b") + F.col("own_b") - common
    possible = common >= threshold * all_windows - 1e-6
    pairs = side("a").join(side("b"), "key").where((F.col("label_a") < F.col("label_b")) & possible)
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def text_groups(texts: DataFrame, threshold: float) -> DataFrame:
    """node, label: similar texts share a label; texts without a similar one are missing.

    ``texts`` has (node, text), with one node for each distinct text. In each
    band all texts are first compared with one leader. Texts of groups that
    still meet in a band are then compared if they have a rare window in
    common, so no link is lost, while the members of a group are never
    compared with each other.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bands, owners = zip(*map(signature, batch["text"]), strict=True) if len(batch) else ((), ())
            yield pd.DataFrame({"node": batch["node"], "bands": bands, "registers": owners})

    signed = texts.mapInPandas(sign, "node long, bands array<long>, registers binary").dropDuplicates(["node"])
    signatures = tables.saved(signed, "signatures")
    members = signatures.select("node", F.explode("bands").alias("band"))
    leaders = (
        members.groupBy("band")
        .agg(F.min("node").alias("leader"), F.max("node").alias("last"))
        .where(F.col("leader") != F.col("last"))
        .select("band", "leader")
    )
    shared = tables.saved(members.join(leaders, "band"), "shared-bands")
    compared = tables.saved(
        texts.join(shared.select("node").distinct(), "node", "left_semi")
        .groupBy("node")
        .agg(F.any_value("text").alias("text"))
        .select("node", F.pandas_udf(window_lists, "array<long>")("text").alias("windows")),
        "compared-windows",
    )
    star = shared.where(F.col("node") != F.col("leader")).select(F.col("node").alias("a"), F.col("leader").alias("b"))
    links = tables.saved(similar_pairs(star.distinct(), signatures, compared, threshold), "links")
    labels = groups_of_links(links)

    placed = shared.join(labels, "node", "left").select("band", "node", F.coalesce("label", "node").alias("label"))
    meeting = placed.groupBy("band").agg(F.min("label").alias("first"), F.max("label").alias("last"))
    meeting = placed.join(meeting.where(F.col("first") != F.col("last")), "band").select("node", "label").distinct()
    rare = tables.saved(rare_windows(compared.join(meeting, "node"), threshold), "rare-windows")
    apart = pairs_across_groups(rare, threshold)
    more = tables.saved(similar_pairs(apart, signatures, compared, threshold), "more-links")
    return labels if more.isEmpty() else groups_of_links(links.union(more))


def grouped(docs: DataFrame, id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """row, class_id, class_size: every document with the smallest id of its group.

    ``row`` has the document's columns but for the text, which no join moves.
    Equal texts are one group; null and empty texts are equal. A text without
    similar ones is a group of its own. ``class_id`` is null if no document
    of the group has an id.
    """
    node = tables.text_key(F.col(text)).alias("node")
    rows = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("row"), node)
    texts = docs.select(node, F.coalesce(text, F.lit("")).alias("text"))
    labelled = rows.join(text_groups(texts, threshold), "node", "left").select(
        "row", F.coalesce("label", "node").alias("label")
    )
    classes = labelled.groupBy("label").agg(
        F.min(F.col("row")[id]).alias("class_id"), F.count(F.lit(1)).alias("class_size")
    )
    return labelled.join(classes, "label")


def one_of_each_group(docs: DataFrame, id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """The documents without near-duplicates: of each group, the row with the smallest id.

    If several rows of a group have that id, one with the smallest text key stays.
    """
    node = tables.text_key(F.col(text)).alias("node")
    labels = text_groups(docs.select(node, F.coalesce(text, F.lit("")).alias("text")), threshold)
    # Ids and text keys tell which documents go. The texts only meet the list of those, the smaller part.
    pair = [F.xxhash64(id, node).alias("key"), node]
    members = docs.select(F.col(id).alias("id"), *pair).groupBy("id", "key", "node").agg(F.count(F.lit(1)).alias("rows"))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "node", "key")).alias("first")
    winners = members.join(labels, "node", "left").groupBy(F.coalesce("label", "node")).agg(first)
    winners = winners.select("first.key", "first.node", F.lit(True).alias("won"))
    others = tables.saved(
        members.join(winners, ["key", "node"], "left")
        .where("won IS NULL OR rows > 1")
        .select("key", "node", F.coalesce("won", F.lit(False)).alias("won")),
        "other-documents",
    )
    rows = docs.select(F.struct("*").alias("row"), *pair)
    kept = rows.join(others, ["key", "node"], "left_anti")
    repeated = others.where("won")
    if not repeated.isEmpty():
        kept = kept.union(rows.join(repeated, ["key", "node"], "left_semi").dropDuplicates(["key", "node"]))
    return kept.select("row.*")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the smallest doc_id of its group of near-duplicates, and the group's size."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    return grouped(docs).select("row.doc_id", "class_id", "class_size")
