"""Dishes across orders: which are ordered together more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.functions.names import clean_name_struct
from platebook.session import checkpoint_dir


def order_dishes(lines: DataFrame) -> DataFrame:
    """order_id, dish: the distinct dishes of every order, over all exports that tell of it.

    A dish is the item name in Unicode NFC with white space squeezed, in lower
    case. Names are cleaned once each, however many lines carry them.
    """
    names = lines.select("item_name").distinct()
    dishes = names.select("item_name", clean_name_struct("item_name")["name_key"].alias("dish")).where("dish IS NOT NULL")
    return lines.select("order_id", "item_name").distinct().join(dishes, "item_name").select("order_id", "dish").distinct()


def dishes_ordered_together(lines: DataFrame) -> DataFrame:
    """dish_a, dish_b, orders, lift: pairs of dishes that at least one order holds both of.

    ``lift`` is how many times more orders hold both than if dishes were
    chosen independently; 1 means no more than chance. ``dish_a`` comes before
    ``dish_b`` in code-point order. Each dish brings its own number of orders
    along, so the pairs are counted and rated in one aggregation.
    """
    checkpoint_dir(lines.sparkSession)
    baskets = order_dishes(lines).checkpoint()
    orders = baskets.select("order_id").distinct().count()
    known = baskets.groupBy("dish").agg(F.count(F.lit(1)).alias("n"))
    counted = baskets.join(known, "dish")
    a, b = (counted.select("order_id", F.col("dish").alias(f"dish_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    pairs = a.join(b, "order_id").where(F.col("dish_a") < F.col("dish_b"))
    together = F.count(F.lit(1))
    return pairs.groupBy("dish_a", "dish_b").agg(
        together.alias("orders"),
        (together * orders / (F.any_value("n_a").cast("double") * F.any_value("n_b"))).alias("lift"),
    )
