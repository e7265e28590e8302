"""How long a delivery will take, learned from the deliveries of all accounts."""

from __future__ import annotations

import logging

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.functions.export_time import DAYPART_LABELS, daypart, instant, instant_micros, wall_clock
from platebook.operators.delivery import trip_minutes
from platebook.operators.joins import rows_of_latest_exports
from platebook.session import checkpoint_dir

log = logging.getLogger(__name__)

DAYPARTS = [f"daypart_{i}" for i in range(1, len(DAYPART_LABELS))]
KNOWN_AT_REQUEST = ["miles", "no_distance", "weekend", *DAYPARTS]


def deliveries(trips: DataFrame, exports: DataFrame) -> DataFrame:
    """account_id, requested_at, minutes, held_out and what is known at the request.

    The distinct completed deliveries of each account's newest export. Of an
    account with two or more, the one requested last is held out (ties: the
    fastest, then the smallest in all columns).
    """
    latest = rows_of_latest_exports(trips, exports).distinct()
    completed = trip_minutes(latest.where("trip_status = 'COMPLETED' AND product_type = 'Delivery'")).where("minutes >= 0")
    ranked = completed.withColumn(
        "recency", F.struct(-instant_micros("request_time"), F.col("minutes"), F.struct(*trips.columns))
    )
    newest = ranked.groupBy("account_id").agg(F.min("recency").alias("newest"), F.count(F.lit(1)).alias("of"))
    local = wall_clock("request_time")
    band = daypart(F.hour(local))
    return ranked.join(newest, "account_id").select(
        "account_id",
        instant("request_time").alias("requested_at"),
        "minutes",
        ((F.col("of") > 1) & F.col("recency").eqNullSafe(F.col("newest"))).alias("held_out"),
        F.coalesce("distance", F.lit(0.0)).alias("miles"),
        F.col("distance").isNull().cast("double").alias("no_distance"),
        (F.weekday(local) >= 5).cast("double").alias("weekend"),
        *[(band == label).cast("double").alias(name) for name, label in zip(DAYPARTS, DAYPART_LABELS[1:], strict=True)],
    )


def delivery_minutes_forecast(trips: DataFrame, exports: DataFrame) -> DataFrame:
    """account_id, requested_at, minutes, predicted_minutes of each held-out delivery.

    A linear model with Huber's loss, which a few very late deliveries do not
    bend. It sees distance, time of day and weekend, never the times of pick-up
    and drop-off or the fare. The mean absolute error is logged beside that of always answering the
    median of the deliveries it learned from.
    """
    checkpoint_dir(trips.sparkSession)
    table = VectorAssembler(inputCols=KNOWN_AT_REQUEST, outputCol="features").transform(deliveries(trips, exports)).checkpoint()
    learned, test = table.where("NOT held_out"), table.where("held_out")
    if learned.isEmpty():
        return test.select("account_id", "requested_at", "minutes", F.lit(0.0).alias("predicted_minutes"))
    regression = LinearRegression(labelCol="minutes", predictionCol="prediction", loss="huber")
    predicted = regression.fit(learned).transform(test).select(
        "account_id", "requested_at", "minutes", F.greatest("prediction", F.lit(0.0)).alias("predicted_minutes")
    ).checkpoint()
    median = learned.agg(F.percentile_approx("minutes", 0.5)).first()[0]
    error, plain = predicted.agg(
        F.avg(F.abs(F.col("minutes") - F.col("predicted_minutes"))), F.avg(F.abs(F.col("minutes") - median))
    ).first()
    log.info("mean absolute error %s minutes; always answering the median %s gives %s", error, median, plain)
    return predicted
