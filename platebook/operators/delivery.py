"""Delivery times of trips: per-trip minutes, distance statistics and pooled views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.functions.export_time import wall_clock, whole_minutes_between
from platebook.operators.ranking import positions_within

# A plain decimal distance such as 2.5; '2,5' and empty text are not numbers.
PLAIN_NUMBER_REGEX = r"^[+-]?[0-9]+(?:\.[0-9]+)?\z"


def distance_miles(c: str = "distance_miles") -> F.Column:
    col = F.col(c)
    return F.when(col.rlike(PLAIN_NUMBER_REGEX), col.try_cast("double"))


def trip_minutes(trips: DataFrame) -> DataFrame:
    """Trips with ``distance`` (double) and ``minutes`` (request to drop-off, truncated)."""
    return trips.withColumn("distance", distance_miles()).withColumn(
        "minutes", whole_minutes_between("request_time", "dropoff_time")
    )


def delivery_time_chart(trips: DataFrame) -> DataFrame:
    """export_id, position, distance_miles, minutes: every trip ordered by distance, then minutes.

    NULLs sort last; positions count from 1 within each export.
    """
    points = trip_minutes(trips).select(
        "export_id", F.col("distance").alias("distance_miles"), "minutes"
    )
    numbered = positions_within(
        points,
        "export_id",
        [F.col("distance_miles").asc_nulls_last(), F.col("minutes").asc_nulls_last()],
    )
    return numbered.select("export_id", "position", "distance_miles", "minutes")


def delivery_by_distance(trips: DataFrame) -> DataFrame:
    """export_id, distance_miles, trip_count, min/max/avg_minutes per export and distance."""
    points = trip_minutes(trips)
    return points.groupBy("export_id", F.col("distance").alias("distance_miles")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.min("minutes").alias("min_minutes"),
        F.max("minutes").alias("max_minutes"),
        F.avg("minutes").alias("avg_minutes"),
    )


def completed_trips(trips: DataFrame) -> DataFrame:
    """Completed trips with non-negative, known minutes."""
    points = trip_minutes(trips)
    # ``minutes >= 0`` is false for unknown minutes too; one reference keeps
    # the time parsing from being evaluated again in the pushed-down filter.
    return points.where((F.col("trip_status") == "COMPLETED") & (F.col("minutes") >= 0))


def delivery_minutes_by_city(trips: DataFrame) -> DataFrame:
    """city, product_type, trips, avg_minutes, max_minutes over completed trips."""
    return completed_trips(trips).groupBy("city", "product_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("minutes").alias("avg_minutes"),
        F.max("minutes").alias("max_minutes"),
    )


def delivery_minutes_percentiles(trips: DataFrame, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """product_type, trips, p50, p90, p99: exact nearest-rank percentiles of minutes.

    Minutes take few distinct values, so the trips are first counted per
    (product type, minutes); the cumulative counts then run over that small
    table and the smallest minutes reaching ``q * trips`` is the percentile.
    """
    from pyspark.sql import Window

    counts = completed_trips(trips).groupBy("product_type", "minutes").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("product_type")
    upto = w.orderBy("minutes").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("cum", F.sum("n").over(upto)).withColumn("total", F.sum("n").over(w))
    aggs = [
        F.min(F.when(F.col("cum") * 100 >= F.col("total") * p, F.col("minutes"))).alias(f"p{p}")
        for p in percents
    ]
    return cum.groupBy("product_type").agg(F.max("total").alias("trips"), *aggs)


def delivery_minutes_by_hour(trips: DataFrame) -> DataFrame:
    """hour, trips, avg_minutes, max_minutes of completed deliveries by the request's local hour."""
    deliveries = completed_trips(trips).where(F.col("product_type") == "Delivery")
    hour = F.hour(wall_clock("request_time"))
    return (
        deliveries.where(hour.isNotNull())
        .groupBy(hour.alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("minutes").alias("avg_minutes"),
            F.max("minutes").alias("max_minutes"),
        )
    )


def delivery_time_trend(trips: DataFrame) -> DataFrame:
    """city, n, slope, intercept, r2: least-squares line of minutes on distance per city.

    Only completed deliveries with known distance and non-negative minutes;
    cities need two points with different distances. Uses Spark's streaming
    (co)variance aggregates, so a city of any size is one pass.
    """
    points = completed_trips(trips).where(
        (F.col("product_type") == "Delivery") & F.col("distance").isNotNull()
    )
    x, y = F.col("distance"), F.col("minutes").cast("double")
    stats = points.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.min(x).alias("lo"),
        F.max(x).alias("hi"),
    )
    fit = stats.where((F.col("n") >= 2) & (F.col("lo") < F.col("hi")))
    slope = F.col("cxy") / F.col("vx")
    r2 = F.when(F.col("vy") == 0, F.lit(1.0)).otherwise(
        F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))
    )
    return fit.select(
        "city",
        "n",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        r2.alias("r2"),
    )
