"""Hand-made rows in the shape of the export tables, for small exact tests."""

from __future__ import annotations

import datetime as dt

ORDER_SCHEMA = (
    "account_id bigint, export_id bigint, restaurant_id string, order_id string, order_time string, "
    "order_status string, item_name string, item_quantity string, customizations string, "
    "special_instructions string, order_price string, currency string, exported_at timestamp"
)
NAMES_SCHEMA = "account_id bigint, export_id bigint, restaurant_id string, restaurant_name string"
TRIP_SCHEMA = (
    "account_id bigint, export_id bigint, city string, product_type string, trip_status string, "
    "request_time string, begin_trip_time string, begin_trip_lat string, begin_trip_lng string, "
    "dropoff_time string, dropoff_lat string, dropoff_lng string, distance_miles string, "
    "fare_amount string, fare_currency string"
)
EXPORTED = dt.datetime(2022, 1, 1)


def order_rows(export_id: int, rows: list[tuple], account_id: int = 1, exported_at=EXPORTED) -> list[tuple]:
    """rows of (restaurant_id, order_id, order_time, item_name, order_price)."""
    return [
        (account_id, export_id, r, o, t, "completed", item, "1", None, None, price, "EUR", exported_at)
        for r, o, t, item, price in rows
    ]


# A well-formed history: multi-line orders, two orders with one price, every
# daypart edge, an offset that would change the year in UTC, ISO weeks across
# year ends, month gaps, a missing price, accents and stop words.
WELL_FORMED = [
    ("r1", "o1", "2019-12-30 05:59:59 +0000 UTC", "Pizza Reine", "20.00"),
    ("r1", "o1", "2019-12-30 05:59:59 +0000 UTC", "Coca-Cola 33cl", "20.00"),
    ("r2", "o2", "2019-01-02 06:00:00 +0000 UTC", "Burger avec frites", "30.00"),
    ("r2", "o3", "2020-06-15 11:59:59 +0000 UTC", "Crème brûlée", "25.50"),
    ("r3", "o4", "2020-06-15 12:00:00 +0000 UTC", "Menu pour deux", "25.50"),
    ("r3", "o4", "2020-06-15 12:00:00 +0000 UTC", "Sushi saumon", "25.50"),
    ("r1", "o5", "2020-11-30 17:59:59 +0000 UTC", "PIZZA 4 fromages", "24.00"),
    ("r1", "o6", "2021-01-01 00:30:00 +0200 UTC", "Pizza Reine", "10.00"),
    ("r2", "o7", "2021-03-10 18:00:00 +0000 UTC", "Big_Mac", "15.00"),
    ("r2", "o8", "2021-03-11 23:59:59 +0000 UTC", "Burger Végétarien", None),
]

# Dirty rows: two spellings of one price, a decimal comma, an empty item, a
# zero-priced month and an unparseable time.
DIRTY = [
    ("r1", "d1", "2021-01-05 12:00:00 +0000 UTC", "Soupe", "12.5"),
    ("r1", "d1", "2021-01-05 12:00:00 +0000 UTC", "Pain", "12.50"),
    ("r1", "d2", "2021-01-06 12:00:00 +0000 UTC", 'Pizza 12", large', "12,50"),
    ("r1", "d3", "2021-02-01 12:00:00 +0000 UTC", None, "0.00"),
    ("r1", "d4", "2021-03-01 12:00:00 +0000 UTC", "Salade", "8.00"),
    ("r1", "d5", "not a time", "Tarte", "5.00"),
]

FRENCH_STOP_WORDS = ["avec", "me", "l", "pour", "de", "la", "le"]
