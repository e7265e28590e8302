"""Merkle trees over a dataset's rows, with a proof for every row.

The rows of each group, in order, are the leaves of a tree; the groups' roots
are the leaves of one more tree, whose root stands for the whole dataset.
Whoever knows that root can check a single row with its proof: the digests of
the siblings on the way up.

Proofs are built by pointer jumping. Every node starts with its own sibling and
a pointer to its parent. Joining the nodes with those they point to appends the
siblings found there and doubles the distance, so a tree of a billion leaves
takes five joins. Only levels that later joins point to are kept, and those
shrink quickly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platebook.llm import tables

LEVELS = 10
"""Levels built at a time, from blocks of 1,024 neighbouring nodes."""

STEPS = "array<struct<left: boolean, digest: binary>>"
"""A proof: for each level the sibling and whether it stands on the left; an only child has none.

Digests are bytes while they are sorted and joined, and text before and after.
"""


def digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*fields: Column | str) -> Column:
    """The digest of a row's fields, each with its length so that no two rows read the same; null is ``-``."""

    def framed(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(F.concat(*map(framed, fields)))


def as_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``."""

    def parent(node: Column, step: Column) -> Column:
        sibling = F.coalesce(step["digest"], F.lit(""))
        return digest(F.when(step["left"], F.concat(sibling, node)).otherwise(F.concat(node, sibling)))

    return F.aggregate(proof, leaf, parent)


def placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their place in ``part``, from 0 in the given order, and the part's height.

    Sorted slices are numbered by their tasks, so a part of any size spreads over many.
    """
    by_order = leaves.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
    kept = tables.saved(by_order.withColumn("at", F.monotonically_increasing_id()), "leaves")
    kept = kept.withColumn("task", F.shiftright("at", 33))
    part = Window.partitionBy("part")
    before = part.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        kept.groupBy("part", "task")
        .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
        .withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
        .withColumn("height", F.length(F.bin(F.sum("rows").over(part) - 1)))
        .withColumn("height", F.when(F.sum("rows").over(part) > 1, F.col("height")).otherwise(0))
    )
    return kept.join(slices, ["part", "task"]).select(
        *leaves.columns, (F.col("before") + F.col("at") - F.col("first")).alias("place"), "height"
    )


def parents(nodes: Column) -> Column:
    """The digests one level up: of every two neighbours, or of the last one alone."""
    pairs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int"))

    def parent(i: Column) -> Column:
        second = F.coalesce(as_text(F.get(nodes, 2 * i + 1)), F.lit(""))
        return F.unhex(digest(F.concat(as_text(F.get(nodes, 2 * i)), second)))

    return F.transform(pairs, parent)


def blocks(nodes: DataFrame, base: int) -> DataFrame:
    """part, height, block, level0 to level10: the nodes above (part, height, place, digest) of level ``base``.

    Levels above a root repeat it.
    """
    built = nodes.groupBy("part", "height", F.shiftright("place", LEVELS).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("level0")
    )
    for level in range(LEVELS):
        below = F.col(f"level{level}")
        built = built.withColumn(
            f"level{level + 1}", F.when(F.col("height") > base + level, parents(below)).otherwise(below)
        )
    return built


def siblings(built: DataFrame, base: int, levels: range) -> DataFrame:
    """part, level, place, proof: the nodes of some levels of ``built``, each with its sibling as its first step."""

    def with_siblings(level: int) -> Column:
        nodes = F.col(f"level{level}")

        def node(_: Column, i: Column) -> Column:
            left = i % 2 == 1
            sibling = F.get(nodes, F.when(left, i - 1).otherwise(i + 1))
            return F.struct(
                F.lit(base + level).alias("level"),
                (F.shiftleft("block", LEVELS - level) + i).alias("place"),
                F.array(F.struct(left.alias("left"), sibling.alias("digest"))).cast(STEPS).alias("proof"),
            )

        # A root has no sibling, nor do the copies of it above.
        return F.when(F.col("height") > base + level, F.transform(nodes, node))

    found = F.flatten(F.array_compact(F.array(*map(with_siblings, levels))))
    return built.select("part", F.explode_outer(found).alias("node")).where("node IS NOT NULL").select("part", "node.*")


def jumped(near: DataFrame, far: DataFrame, span: int) -> DataFrame:
    """The ``near`` nodes, each proof followed by that of the node ``span`` levels above, if there is one."""
    above = far.select(
        "part", (F.col("level") - span).alias("level"), F.col("place").alias("above"), F.col("proof").alias("rest")
    )
    return (
        near.withColumn("above", F.shiftright("place", span))
        .join(above, ["part", "level", "above"], "left")
        .select(
            "part",
            "level",
            "place",
            F.when(F.col("rest").isNull(), F.col("proof")).otherwise(F.concat("proof", "rest")).alias("proof"),
        )
    )


def trees(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """``leaves`` (part, digest and others) with ``proof``, and each part's root digest."""
    leaves = placed(tables.saved(leaves, "unordered-leaves"), order)
    height = leaves.agg(F.coalesce(F.max("height"), F.lit(0))).first()[0]
    nodes, built = leaves.select("part", "height", "place", "digest"), []
    for base in range(0, max(height, 1), LEVELS):
        built.append(tables.saved(blocks(nodes, base), "tree-levels"))
        tops = built[-1].select(
            "part", "height", F.col("block").alias("place"), F.col(f"level{LEVELS}")[0].alias("digest")
        )
        done, nodes = tops.where(F.col("height") <= base + LEVELS), tops.where(F.col("height") > base + LEVELS)
        roots = done if base == 0 else roots.union(done)

    proofs = siblings(built[0], 0, range(1))
    upper = siblings(built[0], 0, range(1, LEVELS))
    for i, higher in enumerate(built[1:], 1):
        upper = upper.union(siblings(higher, i * LEVELS, range(LEVELS)))
    span = 1
    while span < height:
        # ``upper`` has the levels that are multiples of ``span``, with proofs that reach ``span`` levels up.
        upper = tables.saved(upper, "proofs")
        proofs = jumped(proofs, upper.where(F.col("level") == span), span)
        turn = F.col("level") % (2 * span)
        upper = jumped(upper.where(turn == 0), upper.where(turn == span), span)
        span *= 2
    proven = leaves.join(proofs.select("part", "place", "proof"), ["part", "place"], "left")
    return proven.withColumn("proof", F.coalesce("proof", F.array().cast(STEPS))), roots.select("part", "digest")


def manifest(rows: DataFrame, group: str, id: str, leaf: str) -> DataFrame:
    """row, subroot, root, proof: every row with its group's root, the dataset's root and its proof.

    ``leaf`` holds the row's digest as hexadecimal text. Within a group, rows ascend by ``id``,
    null first, then by digest, so equal rows get different places but one
    leaf. Groups ascend by the text of ``group``, null first, and null is a group of
    its own. A group of one row has that leaf as its root, and a dataset of one
    group has the group's root. An empty table gives no rows. ``row`` is the
    row with all its columns, so their names cannot clash with these.
    """
    part = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(
        F.struct("*").alias("row"), part.alias("part"), F.col(id).alias("id"), F.unhex(leaf).alias("digest")
    )
    inner, subroots = trees(leaves, ["id", "digest"])
    groups, roots = trees(subroots.select(F.lit("").alias("part"), F.col("part").alias("group"), "digest"), ["group"])
    upper = groups.join(roots.select("part", F.col("digest").alias("root")), "part").select(
        F.col("group").alias("part"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("rest")
    )
    proof = F.transform(
        F.concat("proof", "rest"), lambda step: F.struct(step["left"], as_text(step["digest"]).alias("digest"))
    )
    return inner.join(upper, "part").select(
        "row", as_text(F.col("subroot")).alias("subroot"), as_text(F.col("root")).alias("root"), proof.alias("proof")
    )
