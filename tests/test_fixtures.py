"""Small histories with hand-derived answers."""

from decimal import Decimal

import pytest

from platebook.operators import delivery, ledger, restaurants, vocabulary
from tables import (
    DIRTY,
    FRENCH_STOP_WORDS,
    NAMES_SCHEMA,
    ORDER_SCHEMA,
    TRIP_SCHEMA,
    WELL_FORMED,
    order_rows,
)


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(order_rows(1, WELL_FORMED), ORDER_SCHEMA)


@pytest.fixture(scope="module")
def dirty(spark):
    return spark.createDataFrame(order_rows(2, DIRTY), ORDER_SCHEMA)


@pytest.fixture(scope="module")
def stops(spark):
    return spark.createDataFrame([("fr", w) for w in FRENCH_STOP_WORDS] + [("en", "the")], "lang string, word string")


def as_dict(df, key, value):
    return {tuple(r[k] for k in key) if isinstance(key, list) else r[key]: r[value] for r in df.collect()}


def test_ledger_keeps_price_text_and_calendar_position(lines):
    rows = ledger.order_ledger(lines).collect()
    assert len(rows) == 8
    by_order = {r["order_id"]: r for r in rows}
    o1, o6 = by_order["o1"], by_order["o6"]
    assert (o1.year, o1.month, o1.week, o1.iso_year) == (2019, 12, 1, 2020)
    assert (o6.year, o6.month, o6.week, o6.iso_year) == (2021, 1, 53, 2020)


def test_tokens(spark, lines):
    got = as_dict(vocabulary.tokenize_items(lines), "item_name", "tokens")
    assert got["Crème brûlée"] == ["cr", "me", "br", "l", "e"]
    assert got["Big_Mac"] == ["big_mac"]
    counts = [len(got[r[3]]) for r in WELL_FORMED]
    assert counts == [2, 3, 3, 5, 3, 2, 3, 2, 1, 4]
    empty = spark.createDataFrame(order_rows(3, [("r", "x", None, "", "1"), ("r", "y", None, "!!", "1")]), lines.schema)
    assert {r["item_name"]: r["token_count"] for r in vocabulary.tokenize_items(empty).collect()} == {"": 0, "!!": 0}


def test_stop_words_keep_order_and_repeats(spark, stops):
    df = spark.createDataFrame(order_rows(4, [("r", "x", None, "Pizza pour pizza avec", "1")]), ORDER_SCHEMA)
    row = vocabulary.remove_stop_words(df, stops).first()
    assert row["filtered_tokens"] == ["pizza", "pizza"] and row["filtered_count"] == 2


def test_cloud_words_and_top_terms(lines, stops):
    cloud = as_dict(vocabulary.favorite_products_cloud(lines, stops), "token", "occurrences")
    assert sorted(cloud) == sorted(
        "big_mac burger coca cola deux frites fromages menu pizza reine saumon sushi tarien".split()
    )
    top = vocabulary.top_terms(lines, stops, n=3).orderBy("rank").collect()
    assert [(r["token"], round(r["weight"], 4)) for r in top] == [
        ("pizza", 1.0),
        ("burger", round(2 / 3, 4)),
        ("reine", round(2 / 3, 4)),
    ]
    counts = as_dict(vocabulary.token_counts(lines, stops), "token", "occurrences")
    assert (counts["pizza"], counts["burger"], counts["reine"], counts["33cl"]) == (3, 2, 2, 1)
    assert "avec" not in counts and "pour" not in counts


def test_restaurant_counts_merge_ids_and_keep_case(spark):
    rows = [
        ("r1", "Pizza Nord"), ("r1", "Pizza Nord"), ("r9", "Pizza Nord"), ("r3", "Sushi Est"), ("r3", "Sushi Est"),
        ("r2", "Burger Sud"), ("r2", "Burger Sud"), ("r4", "pizza nord"), ("r5", ""), ("r6", None),
    ]
    names = spark.createDataFrame([(1, 1, r, n) for r, n in rows], NAMES_SCHEMA)
    got = as_dict(restaurants.restaurant_counts(names), "restaurant_name", "order_count")
    assert got == {"Pizza Nord": 3, "Burger Sud": 2, "Sushi Est": 2, "pizza nord": 1}
    top = restaurants.favorite_restaurants_chart(names, n=2).orderBy("rank").collect()
    assert [r["restaurant_name"] for r in top] == ["Pizza Nord", "Burger Sud"]


def test_trip_minutes_truncate_toward_zero(spark):
    trips = [
        ("2021-03-10 18:00:00 +0000 UTC", "2021-03-10 18:25:59 +0000 UTC", "2.5"),
        ("2021-03-11 23:50:00 +0000 UTC", "2021-03-12 00:20:00 +0000 UTC", "10.2"),
        ("2021-03-28 01:50:00 +0100 UTC", "2021-03-28 03:10:00 +0200 UTC", "2.5"),
        ("2021-04-01 12:00:59 +0000 UTC", "2021-04-01 12:01:00 +0000 UTC", "0.4"),
        ("2021-04-02 12:01:30 +0000 UTC", "2021-04-02 12:00:00 +0000 UTC", "1.0"),
    ]
    df = spark.createDataFrame(
        [(1, 1, "C", "Delivery", "COMPLETED", a, None, None, None, b, None, None, d, None, None) for a, b, d in trips],
        TRIP_SCHEMA,
    )
    chart = delivery.delivery_time_chart(df).orderBy("position").collect()
    assert [(r["distance_miles"], r["minutes"]) for r in chart] == [
        (0.4, 0), (1.0, -1), (2.5, 20), (2.5, 25), (10.2, 30)
    ]
    stats = {r["distance_miles"]: r for r in delivery.delivery_by_distance(df).collect()}
    s = stats[2.5]
    assert (s["trip_count"], s["min_minutes"], s["max_minutes"], s["avg_minutes"]) == (2, 20, 25, 22.5)
