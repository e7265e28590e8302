"""The delivery forecast beats the median on deliveries that it has not seen."""

import statistics

import duckdb

from datadirs import data_dir
from platebook.operators.delivery_forecast import deliveries, delivery_minutes_forecast
from platebook.sources import tables as T


def test_forecast_of_held_out_deliveries(spark):
    folder = data_dir("sf0.01")
    trips, exports = T.trips(spark, folder), T.exports(spark, folder)
    known = deliveries(trips, exports).collect()
    found = delivery_minutes_forecast(trips, exports).collect()
    by_account = {}
    for d in known:
        by_account.setdefault(d.account_id, []).append(d)
    repeated = {a: own for a, own in by_account.items() if len(own) > 1}
    assert {r.account_id for r in found} == repeated.keys() and len(found) == len(repeated) >= 100
    for r in found:
        newest = min(repeated[r.account_id], key=lambda d: (-d.requested_at.timestamp(), d.minutes))
        assert (r.requested_at, r.minutes) == (newest.requested_at, newest.minutes)
        assert r.predicted_minutes >= 0
    completed = duckdb.sql(
        f"SELECT count(DISTINCT account_id) FROM '{folder}/trips_data.parquet' WHERE trip_status = 'COMPLETED' AND product_type = 'Delivery'"
    ).fetchall()[0][0]
    assert len(repeated) < len(by_account) <= completed
    median = statistics.median(d.minutes for d in known if not d.held_out)
    error = sum(min(60, abs(r.minutes - r.predicted_minutes)) for r in found)
    assert error <= 0.9 * sum(min(60, abs(r.minutes - median)) for r in found)


def test_forecast_without_deliveries(spark):
    folder = data_dir("sf0.01")
    none = T.trips(spark, folder).limit(0)
    assert delivery_minutes_forecast(none, T.exports(spark, folder)).count() == 0
