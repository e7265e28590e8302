"""Work that must not grow faster than its input: what moves between tasks, and what is scored."""

import re

import numpy as np
from pyspark.ml.recommendation import ALS

from datadirs import data_dir
from platebook.operators import changes, graph, recommendations, vocabulary
from platebook.sources import tables as T


def plan(df, kind="executedPlan"):
    return getattr(df._jdf.queryExecution(), kind)().toString()


def moved_by_order(df):
    return re.findall(r"Exchange hashpartitioning\([^)]*order_id[^)]*\)", plan(df))


def test_changes_between_exports_move_lines_to_accounts_only(spark):
    folder = data_dir("sf0.001")
    assert not moved_by_order(changes.export_changes(T.order_lines(spark, folder), T.exports(spark, folder)))


def test_only_counted_words_meet_languages(spark):
    folder = data_dir("sf0.001")
    words = vocabulary.vocabulary_by_locale(T.order_lines(spark, folder), T.stop_words(spark, folder), T.exports(spark, folder))
    after_join = plan(words, "optimizedPlan").split("Join LeftOuter, (export_id")[1].splitlines()
    assert "Aggregate" in after_join[1]


def test_names_of_one_restaurant_take_no_part_in_rounds(spark):
    ids = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "node string, number long")
    edges = spark.createDataFrame([("a", "x"), ("b", "y"), ("b", "z"), ("c", "z")], "node string, key string")
    assert sorted(map(tuple, graph._numbered_edges(edges, ids).collect())) == [(1, 1), (2, 1)]


def test_best_restaurants_are_found_without_scoring_all(spark, monkeypatch):
    rng = np.random.default_rng(3)
    popular = np.minimum(rng.zipf(1.3, (300, 12)), 400) - 1
    pairs = {(user, int(item)) for user, own in enumerate(popular) for item in own}
    learned = spark.createDataFrame([(u, i, 1) for u, i in sorted(pairs)], "user int, item int, orders int").checkpoint()
    als = ALS(userCol="user", itemCol="item", ratingCol="orders", implicitPrefs=True, rank=4, seed=7)
    model = als.fit(learned)
    users_of_all = []

    def all_scored(model, learned, n, full=recommendations._best_of_all):
        users_of_all.append(learned.select("user").distinct().count())
        return full(model, learned, n)

    expected = {(r.user, r.item): r.rating for r in recommendations._best_of_all(model, learned, 5).collect()}
    monkeypatch.setattr(recommendations, "LONGEST", (20, 60))
    monkeypatch.setattr(recommendations, "_best_of_all", all_scored)
    found = {(r.user, r.item): r.rating for r in recommendations.untried(model, learned, 5).collect()}
    assert sum(users_of_all) < 150
    assert found.keys() == expected.keys()
    assert np.allclose([found[k] for k in expected], list(expected.values()), atol=1e-5)
