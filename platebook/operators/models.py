"""Models over account histories: habit clusters and next-month spend forecasts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.functions.export_time import DAYPART_LABELS, daypart
from platebook.functions.money import money
from platebook.operators.joins import rows_of_latest_exports
from platebook.operators.ledger import order_ledger, order_times

WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def habit_features(lines: DataFrame) -> DataFrame:
    """account_id, orders and the share of dated orders in each daypart and weekday."""
    latest = rows_of_latest_exports(lines)
    orders = order_times(latest, ["account_id"]).where(F.col("order_local").isNotNull())
    band = daypart(F.hour("order_local"))
    weekday = F.weekday("order_local")
    n = F.count(F.lit(1))
    return orders.groupBy("account_id").agg(
        n.alias("orders"),
        *[(F.count_if(band == label) / n).alias(f"daypart_{i}") for i, label in enumerate(DAYPART_LABELS)],
        *[(F.count_if(weekday == i) / n).alias(f"weekday_{d}") for i, d in enumerate(WEEKDAYS)],
    )


def account_habit_clusters(lines: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """account_id, cluster, orders and the eleven shares: accounts grouped by k-means.

    The shares of dayparts and weekdays each sum to one, so every account
    weighs the same whatever its number of orders. Distributed k-means
    (k-means||) from Spark ML; the model is fitted on the features as given.
    """
    features = habit_features(lines)
    share_cols = [f"daypart_{i}" for i in range(len(DAYPART_LABELS))] + [f"weekday_{d}" for d in WEEKDAYS]
    vectors = VectorAssembler(inputCols=share_cols, outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select(
        "account_id", F.col("cluster").cast("int").alias("cluster"), "orders", *share_cols
    )


def next_month_spend_forecast(lines: DataFrame) -> DataFrame:
    """account_id, export_id, forecast_year, forecast_month, months_used, recent_avg, trend_forecast.

    From the account's newest export, spend per calendar month from the month
    of its first order to that of its last (months without orders between them
    count as zero). recent_avg is the mean of the last three of those months,
    or of all if there are fewer; trend_forecast extends a least-squares line
    through all of them by one month, floored at zero. With a single month the
    trend is that month's spend.
    """
    latest = rows_of_latest_exports(lines)
    ledger = order_ledger(latest, ["account_id"]).where(F.col("year").isNotNull())
    monthly = ledger.groupBy("account_id", "export_id", "year", "month").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("spend")
    ).withColumn("m", F.col("year") * 12 + F.col("month") - 1)
    last = monthly.groupBy("account_id", "export_id").agg(F.min("m").alias("first_m"), F.max("m").alias("last_m"))
    grid = last.select(
        "account_id",
        "export_id",
        "last_m",
        F.explode(F.sequence("first_m", "last_m")).alias("m"),
    )
    filled = grid.join(monthly.select("account_id", "m", "spend"), ["account_id", "m"], "left").withColumn(
        "spend", F.coalesce("spend", F.lit(0)).cast("double")
    )
    t = (F.col("m") - F.col("last_m")).cast("double")
    fit = filled.groupBy("account_id", "export_id", "last_m").agg(
        F.avg(F.when(t >= -2, F.col("spend"))).alias("recent_avg"),
        F.covar_pop(t, F.col("spend")).alias("cov"),
        F.var_pop(t).alias("var"),
        F.avg(t).alias("mt"),
        F.avg("spend").alias("ms"),
        F.count(F.lit(1)).alias("months_used"),
    )
    slope = F.coalesce(F.try_divide("cov", "var"), F.lit(0.0))
    trend = F.greatest(F.col("ms") + slope * (F.lit(1.0) - F.col("mt")), F.lit(0.0))
    nxt = F.col("last_m") + 1
    return fit.select(
        "account_id",
        "export_id",
        (nxt / 12).cast("int").alias("forecast_year"),
        (nxt % 12 + 1).cast("int").alias("forecast_month"),
        F.col("months_used").cast("int").alias("months_used"),
        money(F.col("recent_avg").cast("decimal(28,6)")).alias("recent_avg"),
        money(trend.cast("decimal(28,6)")).alias("trend_forecast"),
    )


