"""Restaurants: name counts, favourites, spend, name resolution and chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.functions.export_time import wall_clock
from platebook.functions.money import amount, money
from platebook.functions.names import clean_name_struct, is_usable_name
from platebook.operators.ranking import positions_within, top_n_per_group


def restaurant_counts(names: DataFrame) -> DataFrame:
    """export_id, restaurant_name, order_count: rows per exact name; NULL and empty names left out."""
    return (
        names.where(is_usable_name("restaurant_name"))
        .groupBy("export_id", "restaurant_name")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def favorite_restaurants_chart(names: DataFrame, n: int = 20) -> DataFrame:
    """export_id, rank, restaurant_name, order_count: the ``n`` most frequent names per export.

    Ties are broken by name in code-point order.
    """
    return favorites_of_counts(restaurant_counts(names), n)


def favorites_of_counts(counts: DataFrame, n: int = 20) -> DataFrame:
    """The favourites chart from rows of :func:`restaurant_counts`."""
    top = top_n_per_group(
        counts, ["export_id"], [F.desc("order_count"), F.asc("restaurant_name")], n
    )
    return top.select("export_id", "rank", "restaurant_name", "order_count")


def most_frequent_name(names: DataFrame, keys: list[str]) -> DataFrame:
    """keys + name, name_rows: the most frequent usable name, ties to the smallest."""
    counts = (
        names.where(is_usable_name("restaurant_name"))
        .groupBy(*keys, "restaurant_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy(*keys).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("restaurant_name").alias("name"))).alias("b"),
        F.count(F.lit(1)).alias("variants"),
    )
    return best.select(
        *keys,
        F.col("b.name").alias("name"),
        (-F.col("b.neg")).alias("name_rows"),
        "variants",
    )


def spend_by_restaurant(lines: DataFrame, names: DataFrame) -> DataFrame:
    """export_id, restaurant_id, restaurant_name, orders, spend.

    The name is the one the same export's names file shows most often for the
    id; spend sums the distinct (order, price text) pairs of the restaurant.
    """
    pairs = lines.select("export_id", "restaurant_id", "order_id", "order_price").distinct()
    per_restaurant = pairs.groupBy("export_id", "restaurant_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum(amount("order_price")).alias("total"),
    )
    named = most_frequent_name(names, ["export_id", "restaurant_id"])
    joined = per_restaurant.join(
        named.select("export_id", "restaurant_id", F.col("name").alias("restaurant_name")),
        ["export_id", "restaurant_id"],
        "left",
    )
    return joined.select(
        "export_id", "restaurant_id", "restaurant_name", "orders", money(F.col("total")).alias("spend")
    )


def restaurant_name_resolution(names: DataFrame) -> DataFrame:
    """restaurant_id, name, name_rows, variants, rows across all exports."""
    rows = names.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("rows"))
    best = most_frequent_name(names, ["restaurant_id"])
    joined = rows.join(best, "restaurant_id", "left")
    return joined.select(
        "restaurant_id",
        "name",
        "name_rows",
        F.coalesce("variants", F.lit(0)).alias("variants"),
        "rows",
    )


def restaurant_name_cleanup(names: DataFrame) -> DataFrame:
    """restaurant_name, clean, name_key for every distinct non-NULL raw name."""
    distinct = names.where(F.col("restaurant_name").isNotNull()).select("restaurant_name").distinct()
    return distinct.select("restaurant_name", clean_name_struct("restaurant_name").alias("c")).select(
        "restaurant_name", "c.clean", "c.name_key"
    )


def keyed_name_counts(names: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per (keys, raw name), pre-aggregated, with the cleaned ``name_key``.

    The NFC clean-up runs once per aggregated row rather than once per input row.
    """
    counts = (
        names.where(F.col("restaurant_name").isNotNull())
        .groupBy(*keys, "restaurant_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keyed = counts.withColumn("name_key", clean_name_struct("restaurant_name")["name_key"])
    return keyed.where(F.col("name_key").isNotNull())


def chain_outlet_counts(names: DataFrame) -> DataFrame:
    """name_key, outlets, accounts, rows: restaurant ids and accounts sharing a cleaned name."""
    keyed = keyed_name_counts(names, ["restaurant_id", "account_id"])
    return keyed.groupBy("name_key").agg(
        F.count_distinct("restaurant_id").alias("outlets"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum("rows").alias("rows"),
    )


def orders_without_restaurant_name(lines: DataFrame, names: DataFrame) -> DataFrame:
    """export_id, order_id, restaurant_id of orders whose restaurant has no usable name in the same export."""
    orders = lines.select("export_id", "order_id", "restaurant_id").distinct()
    named = (
        names.where(is_usable_name("restaurant_name"))
        .select("export_id", "restaurant_id")
        .distinct()
    )
    return orders.join(named, ["export_id", "restaurant_id"], "left_anti").select(
        "export_id", "order_id", "restaurant_id"
    )


def restaurant_reach(lines: DataFrame) -> DataFrame:
    """restaurant_id, accounts, exports, orders: distinct counts over all exports."""
    keys = lines.select("restaurant_id", "account_id", "export_id", "order_id").distinct()
    return keys.groupBy("restaurant_id").agg(
        F.count_distinct("account_id").alias("accounts"),
        F.count_distinct("export_id").alias("exports"),
        F.count_distinct("order_id").alias("orders"),
    )


def home_city(exports: DataFrame) -> DataFrame:
    """export_id, city: home city trimmed and lower-cased so spellings merge."""
    return exports.select("export_id", F.lower(F.trim("home_city")).alias("city"))


def popular_restaurants_by_city(names: DataFrame, exports: DataFrame, n: int = 20) -> DataFrame:
    """city, rank, name_key, accounts, rows: per home city, the names most accounts order from."""
    per_export = names.groupBy("export_id", "account_id", "restaurant_name").agg(
        F.count(F.lit(1)).alias("rows")
    )
    with_city = per_export.join(home_city(exports), "export_id", "left")
    keyed = _keyed_with_city(with_city)
    per_name = keyed.groupBy("city", "name_key").agg(
        F.count_distinct("account_id").alias("accounts"), F.sum("rows").alias("rows")
    )
    top = top_n_per_group(
        per_name,
        ["city"],
        [F.desc("accounts"), F.desc("rows"), F.asc("name_key")],
        n,
    )
    return top.select("city", "rank", "name_key", "accounts", "rows")


def _keyed_with_city(with_city: DataFrame) -> DataFrame:
    counts = (
        with_city.where(F.col("restaurant_name").isNotNull())
        .groupBy("city", "account_id", "restaurant_name")
        .agg(F.sum("rows").alias("rows"))
    )
    keyed = counts.withColumn("name_key", clean_name_struct("restaurant_name")["name_key"])
    return keyed.where(F.col("name_key").isNotNull())


def restaurant_loyalty_streaks(lines: DataFrame) -> DataFrame:
    """export_id, restaurant_id, longest_streak: most orders in a row at the same restaurant.

    Within one streak, an order's position among all orders of the export and
    among those at its restaurant grow alike, so their difference names the
    streak. Positions are counted in slices; no task holds a whole export.
    """
    orders = (
        lines.groupBy("export_id", "order_id")
        .agg(F.min(wall_clock("order_time")).alias("t"), F.min("restaurant_id").alias("restaurant_id"))
        .where(F.col("t").isNotNull())
        .withColumn("place", F.struct("export_id", "restaurant_id"))
    )
    in_order = [F.col("t"), F.col("order_id")]
    placed = positions_within(orders, "export_id", in_order, "of_all")
    placed = positions_within(placed, "place", in_order, "of_restaurant")
    streaks = placed.groupBy("export_id", "restaurant_id", F.col("of_all") - F.col("of_restaurant")).count()
    return streaks.groupBy("export_id", "restaurant_id").agg(F.max("count").alias("longest_streak"))
