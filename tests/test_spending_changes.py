"""Percentage changes are rounded once, and forecasts use an account's own history."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from platebook.functions.money import percent_change
from platebook.operators.models import next_month_spend_forecast
from tables import ORDER_SCHEMA, order_rows


@pytest.mark.parametrize(
    ("current", "previous", "expected"),
    [
        ("134.03", "129.83", 3.23),
        ("167.85", "297.58", -43.59),
        ("10", "0", None),
        ("10", None, None),
        ("5", "5", 0.0),
        ("-5", "-10", -50.0),
    ],
)
def test_percent_change_rounds_once(spark, current, previous, expected):
    row = (Decimal(current), previous and Decimal(previous))
    df = spark.createDataFrame([row], "current decimal(28,4), previous decimal(28,4)")
    assert df.select(percent_change(F.col("current"), F.col("previous"))).first()[0] == expected


def test_forecast_of_a_single_order_is_that_order(spark):
    rows = order_rows(1, [("r", "o", "2021-03-10 18:00:00 +0000 UTC", "Pizza", "60.00")], exported_at=dt.datetime(2022, 1, 1))
    found = next_month_spend_forecast(spark.createDataFrame(rows, ORDER_SCHEMA)).first()
    assert (found.months_used, found.recent_avg, found.trend_forecast) == (1, 60, 60)
    assert (found.forecast_year, found.forecast_month) == (2021, 4)
