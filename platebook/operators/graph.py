"""Restaurant ids linked through shared cleaned names, as connected components.

The graph is bipartite: restaurant ids on one side, name keys on the other.
Labels start as the id itself and spread by alternating minimum
aggregations (id -> name -> id) until no label changes. Each round is a pair
of aggregations with map-side combine, so a chain name carried by many ids
never forms one hot task, followed by one pointer-jumping step (a node takes
its label's label), so a long chain of ids needs about logarithmically many
rounds. Each round's labels are checkpointed to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.operators.ranking import running_totals
from platebook.operators.restaurants import keyed_name_counts
from platebook.session import checkpoint_dir


def _numbered_edges(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """node, key: the edges with numbers for both; a key becomes the smallest node that has it.

    Keys of one node link nothing and are left out.
    """
    numbered = edges.select("node", "key").distinct().join(ids, "node").select("number", "key")
    firsts = numbered.groupBy("key").agg(F.min("number").alias("first"))
    links = numbered.join(firsts, "key").where("number != first")
    first = F.col("first").alias("key")
    ends = F.array(F.struct(F.col("number").alias("node"), first), F.struct(F.col("first").alias("node"), first))
    return links.select(F.inline(ends)).distinct()


def connected_labels(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """node, label: the smallest node reachable through shared keys.

    ``edges`` has columns (node, key); ``nodes`` has (node) and may include
    nodes without edges. The rounds move numbers in the order of the nodes, not
    their texts, and only nodes that share a key take part.
    """
    checkpoint_dir(edges.sparkSession)
    distinct = nodes.select("node").distinct().withColumn("one", F.lit(1).cast("long"))
    ids = running_totals(distinct, [F.col("node")], "one", "number").select("node", "number").checkpoint()
    edges = _numbered_edges(edges, ids).checkpoint()
    labels = edges.groupBy("node").agg(F.min("key").alias("label")).checkpoint()
    changed = True
    while changed:
        key_label = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("label"))
        reached = edges.join(key_label, "key").select("node", "label", F.lit(None).cast("long").alias("old"))
        propagated = (
            labels.select("node", "label", F.col("label").alias("old"))
            .union(reached)
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.max("old").alias("old"))
        )
        # Pointer jumping: a label is itself a node of the same component, so
        # taking that node's label too halves the distance still to travel.
        further = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        updated = (
            propagated.join(further, "label", "left")
            .select("node", F.least("label", "further").alias("label"), "old")
            .checkpoint()
        )
        changed = not updated.where("label != old").isEmpty()
        labels = updated.select("node", "label")
    of_all = ids.join(labels.withColumnRenamed("node", "number"), "number", "left").select(
        "node", F.coalesce("label", "number").alias("number")
    )
    return of_all.join(ids.withColumnRenamed("node", "label"), "number").select("node", "label")


def restaurant_entity_groups(names: DataFrame) -> DataFrame:
    """restaurant_id, group_id, group_size.

    group_id is the smallest id of the component in code-point order; ids
    without a usable name form groups of their own.
    """
    keyed = keyed_name_counts(names, ["restaurant_id"])
    edges = keyed.select(F.col("restaurant_id").alias("node"), F.col("name_key").alias("key"))
    nodes = names.where("restaurant_id IS NOT NULL").select(F.col("restaurant_id").alias("node"))
    labels = connected_labels(edges, nodes)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("restaurant_id"), F.col("label").alias("group_id"), "group_size"
    )
