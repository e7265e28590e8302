"""Approximate counts and quantiles for dashboards over very large pools.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``): each
task builds a fixed-size sketch per group and only sketches are shuffled.
While a sketch holds few values it keeps them as exact coupons, so small
counts come out exact. Quantiles use Spark's ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.functions.export_time import wall_clock
from platebook.operators.delivery import completed_trips

REACH_LG_K = 14
"""log2 of sketch buckets for per-restaurant reach: about 0.8% standard error."""

MONTHLY_LG_K = 16
"""log2 of sketch buckets for monthly actives: about 0.4% standard error."""

QUANTILE_ACCURACY = 10_000
"""``percentile_approx`` accuracy: rank error at most trips / 10 000."""


def approx_restaurant_reach(lines: DataFrame, lg_k: int = REACH_LG_K) -> DataFrame:
    """restaurant_id, accounts_estimate, rows."""
    per_restaurant = lines.groupBy("restaurant_id").agg(
        F.hll_sketch_agg("account_id", lg_k).alias("sketch"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_restaurant.select(
        "restaurant_id",
        F.hll_sketch_estimate("sketch").alias("accounts_estimate"),
        "rows",
    )


def approx_monthly_active_accounts(lines: DataFrame, lg_k: int = MONTHLY_LG_K) -> DataFrame:
    """year, month, accounts_estimate over every export."""
    wall = wall_clock("order_time")
    per_month = (
        lines.where(wall.isNotNull())
        .groupBy(F.year(wall).alias("year"), F.month(wall).alias("month"))
        .agg(F.hll_sketch_agg("account_id", lg_k).alias("sketch"))
    )
    return per_month.select("year", "month", F.hll_sketch_estimate("sketch").alias("accounts_estimate"))


def approx_delivery_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """product_type, trips, p50, p90, p99 of completed-trip minutes (approximate)."""
    per_type = completed_trips(trips).groupBy("product_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return per_type.select(
        "product_type",
        "trips",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )
