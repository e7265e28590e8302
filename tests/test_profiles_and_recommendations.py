"""Table profiles for any column type, and recommendations that find held-out restaurants."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

import tables as rows
from platebook.operators.profiles import table_profile
from platebook.operators.recommendations import discoveries, restaurant_recommendations


def test_profile_of_every_kind_of_column(spark):
    day = dt.date(2021, 1, 5)
    values = [(1, "a", day, 0.5, [1], {"k": 1}, (1, None), True), (1, "A", day, -0.0, [1], {"k": 1}, (1, None), None)]
    values += [(2, "", None, 0.0, None, {}, (1, 2), None), (2, None, None, None, [], None, None, None)]
    schema = "`a b` int, t string, d date, x double, l array<int>, m map<string,int>, s struct<p:int,q:int>, b boolean"
    table = spark.createDataFrame(values, schema).withColumn("v", F.parse_json(F.lit("[1]")))
    found = [tuple(r) for r in table_profile(table).orderBy("position").collect()]
    expected = [(0, 2), (1, 3), (2, 1), (1, 2), (1, 2), (1, 2), (1, 2), (3, 1), (0, 1)]
    assert found == [
        (i, name, kind, 4, *counts) for i, ((name, kind), counts) in enumerate(zip(table.dtypes, expected, strict=True))
    ]
    none = table_profile(table.where("t = 'none'"))
    assert none.count() == 9 and none.where("row_count + null_count + distinct_count > 0").count() == 0


def order_lines(spark):
    """Two circles of accounts, each with its own 30 restaurants."""
    rng, lines = np.random.default_rng(1), []
    for account in range(160):
        places = rng.choice(30, 1 if account == 0 else 8, replace=False)
        for i, place in enumerate(places):
            own = (f"r{account % 2}-{place}", f"o{account}-{i}", f"2021-01-{i + 1:02d} 12:00:00 +0000 UTC", "Soupe", "9")
            lines += rows.order_rows(account, [own], account_id=account)
    return spark.createDataFrame(lines, rows.ORDER_SCHEMA)


def test_recommendations_are_new_and_find_held_out_restaurants(spark):
    lines = order_lines(spark)
    pairs = discoveries(lines).collect()
    held_out = {p.account_id: p.restaurant_id for p in pairs if p.held_out}
    newest = lines.where("order_id LIKE 'o%-7'").select("account_id", "restaurant_id").collect()
    assert held_out == dict(map(tuple, newest)) and len(held_out) == 159
    learned = {(p.account_id, p.restaurant_id) for p in pairs if not p.held_out}
    found = {}
    for r in restaurant_recommendations(lines).orderBy("account_id", "rank").collect():
        found.setdefault(r.account_id, []).append(r)
    assert len(found) == 160
    for account, own in found.items():
        assert [r.rank for r in own] == list(range(1, 11))
        assert [r.score for r in own] == sorted((r.score for r in own), reverse=True)
        assert len({r.restaurant_id for r in own}) == 10
        assert learned.isdisjoint((account, r.restaurant_id) for r in own)
    hits = sum(held_out[a] in {r.restaurant_id for r in own} for a, own in found.items() if a in held_out)
    assert hits / len(held_out) >= 2 * 10 / 60
