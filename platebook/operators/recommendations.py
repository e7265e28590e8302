"""Restaurant recommendations learned from the orders of all accounts.

Collaborative filtering: alternating least squares (Spark ML) on how often each
account ordered from each restaurant. Every account's newest discovery is held
out, to measure whether the model would have found it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platebook.functions.export_time import wall_clock
from platebook.operators.ranking import running_totals, top_n_per_group
from platebook.session import checkpoint_dir

log = logging.getLogger(__name__)

LONGEST = (4096, 65536)
"""How many restaurants, those with the longest factors first, are scored before all are."""

SCORES_AT_ONCE = 1 << 22

ROUNDING = 1.00001
"""Allows for the rounding of scores."""


def discoveries(lines: DataFrame) -> DataFrame:
    """account_id, restaurant_id, orders, held_out: the pairs of all accounts.

    Of an account with two restaurants or more, the one it ordered from for the
    first time last is held out; undated pairs are the oldest, and ties go to the greatest id.
    """
    orders = lines.groupBy("account_id", "restaurant_id", "order_id").agg(F.min(wall_clock("order_time")).alias("since"))
    pairs = orders.groupBy("account_id", "restaurant_id").agg(
        F.min("since").alias("since"), F.count(F.lit(1)).alias("orders")
    )
    newest = pairs.groupBy("account_id").agg(
        F.max(F.struct("since", "restaurant_id"))["restaurant_id"].alias("newest"), F.count(F.lit(1)).alias("tried")
    )
    return pairs.join(newest, "account_id").select(
        "account_id",
        "restaurant_id",
        "orders",
        ((F.col("tried") > 1) & (F.col("restaurant_id") == F.col("newest"))).alias("held_out"),
    )


def numbered(table: DataFrame, column: str, number: str) -> DataFrame:
    """``column``, ``number``: the distinct values numbered from 0, as the model only takes such ids."""
    values = table.select(column).distinct().withColumn("one", F.lit(1).cast("long"))
    return running_totals(values, [F.col(column)], "one", number).select(column, F.col(number).cast("int"))


def _best_of_all(model: ALSModel, learned: DataFrame, n: int) -> DataFrame:
    """user, item, rating: the ``n`` best untried restaurants of each user, by scoring all.

    A user with t tried restaurants needs the model's best n + t. Users are asked for in classes of
    like t, each class four times the one before, so few users get long lists.
    """
    tried = learned.groupBy("user").agg(F.count(F.lit(1)).alias("tried")).checkpoint()
    most, least, bound, found = tried.agg(F.max("tried")).first()[0] or 0, 0, 16, []
    while least < most:
        users = tried.where((F.col("tried") > least) & (F.col("tried") <= bound)).select("user")
        best = model.recommendForUserSubset(users, n + min(bound, most))
        found.append(best.select("user", F.inline("recommendations")))
        least, bound = bound, 4 * bound
    candidates = found[0]
    for more in found[1:]:
        candidates = candidates.union(more)
    new = candidates.join(learned.select("user", "item"), ["user", "item"], "left_anti")
    return top_n_per_group(new, ["user"], [F.desc("rating"), F.asc("item")], n).drop("rank")


def _best_of_longest(users: DataFrame, items: np.ndarray, factors: np.ndarray, beyond: float, n: int) -> DataFrame:
    """user, sure, best: the ``n`` best untried among the given items, and whether no other item can be better.

    ``beyond`` is the greatest length of any other item's factors; a score is never more than the
    product of both lengths.
    """

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at_once = max(1, SCORES_AT_ONCE // len(items))
        for batch in batches:
            for at in range(0, len(batch), at_once):
                some = batch.iloc[at : at + at_once]
                own = np.stack(some["features"].to_numpy())
                scores, found, sure = own @ factors.T, [], []
                for row, tried, length in zip(scores, some["tried"], np.linalg.norm(own, axis=1), strict=True):
                    row[np.isin(items, tried)] = -np.inf
                    top = np.flatnonzero(row >= np.partition(row, -n)[-n]) if len(row) > n else np.arange(len(row))
                    top = top[np.lexsort((items[top], -row[top]))][:n]
                    top = top[row[top] > -np.inf]
                    found.append([{"item": int(items[i]), "rating": float(row[i])} for i in top])
                    sure.append(beyond < 0 or (len(top) == n and row[top[-1]] > length * beyond * ROUNDING))
                yield pd.DataFrame({"user": some["user"], "sure": sure, "best": found})

    return users.mapInPandas(best, "user int, sure boolean, best array<struct<item int, rating float>>")


def untried(model: ALSModel, learned: DataFrame, n: int) -> DataFrame:
    """user, item, rating, rank: the ``n`` best restaurants that each user has not tried.

    Restaurants with long factors are scored first. For most users the lengths then prove that
    no other restaurant scores better; only the rest go on to more restaurants, and in the end to all.
    """
    lengths = model.itemFactors.withColumn(
        "length", F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    ).checkpoint()
    tried = learned.groupBy("user").agg(F.collect_set("item").alias("tried"))
    users = model.userFactors.withColumnRenamed("id", "user").join(tried, "user").checkpoint()
    found = []
    for count in LONGEST:
        longest = lengths.orderBy(F.desc("length"), "id").limit(count + 1).collect()
        beyond = longest[count]["length"] if len(longest) > count else -1.0
        items = np.array([row["id"] for row in longest[:count]])
        factors = np.array([row["features"] for row in longest[:count]], np.float32)
        scored = _best_of_longest(users, items, factors, beyond, n).checkpoint()
        found.append(scored.where("sure").select("user", F.inline("best")))
        users = users.join(scored.where("NOT sure"), "user", "left_semi").checkpoint()
        if users.isEmpty():
            break
    else:
        found.append(_best_of_all(model, learned.join(users, "user", "left_semi"), n))
    return top_n_per_group(reduce(DataFrame.union, found), ["user"], [F.desc("rating"), F.asc("item")], n)


def restaurant_recommendations(lines: DataFrame, n: int = 10, factors: int = 4, seed: int = 7) -> DataFrame:
    """account_id, rank, restaurant_id, score: per account the ``n`` restaurants that suit it best among those it has not tried.

    Most accounts know only a few restaurants, which tell few ``factors`` apart; give more for
    richer histories. The model never sees the held-out pairs; the share of them that it finds is logged beside the
    share that as many random restaurants would find.
    """
    checkpoint_dir(lines.sparkSession)
    pairs = discoveries(lines).checkpoint()
    known = pairs.where("NOT held_out")
    users, items = numbered(known, "account_id", "user").checkpoint(), numbered(known, "restaurant_id", "item").checkpoint()
    learned = known.join(users, "account_id").join(items, "restaurant_id").select("user", "item", "orders").checkpoint()
    if learned.isEmpty():
        return known.select("account_id", F.lit(1).alias("rank"), "restaurant_id", F.lit(0.0).alias("score"))
    als = ALS(
        userCol="user", itemCol="item", ratingCol="orders", implicitPrefs=True, rank=factors, alpha=1.0, seed=seed
    )
    chosen = untried(als.fit(learned), learned, n).join(users, "user").join(items, "item").select(
        "account_id", "rank", "restaurant_id", F.col("rating").cast("double").alias("score")
    ).checkpoint()
    test = pairs.where("held_out")
    found = test.join(chosen, ["account_id", "restaurant_id"], "left_semi").count()
    log.info("found %d of %d held-out restaurants; random choice finds %.4f of them", found, test.count(), n / items.count())
    return chosen
