"""From the CSV files that people download to the data of their dashboard page."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platebook.operators import delivery, habits, restaurants, spending, vocabulary
from platebook.operators.uploads import NAME_COLUMNS, ORDER_COLUMNS, TRIP_COLUMNS, shaped_rows
from platebook.session import checkpoint_dir, setting
from platebook.sources.files import file_lines
from platebook.sources.uploads import NAMES_FILE, ORDER_FILE, TRIPS_FILE, parsed_files


@dataclass
class ExportFiles:
    """The rows of export files by kind, all columns as text, each with its file_id, line_no and export_id."""

    orders: DataFrame
    names: DataFrame
    trips: DataFrame
    rejected: DataFrame
    """path, line_no, reason, line: lines with an open quote or with more or fewer fields than the header."""


def read_export_files(spark: SparkSession, paths: str | Sequence[str]) -> ExportFiles:
    """Read order, restaurant-name and trip files below ``paths``.

    Columns are found by each file's own header; those it lacks are null. Other
    files are left out. See :func:`platebook.sources.files.file_lines` for how files form exports.
    """
    checkpoint_dir(spark)
    lines = file_lines(spark, paths)
    # Stored lines take far less room than in memory; taken for a small table, all of them would be broadcast.
    with setting(spark, "spark.sql.sources.fileCompressionFactor", "30"):
        parsed = parsed_files(spark, lines).checkpoint()
    rejected = parsed.where("reason IS NOT NULL").select("file_id", "line_no", "reason")
    return ExportFiles(
        shaped_rows(parsed, ORDER_FILE, ORDER_COLUMNS),
        shaped_rows(parsed, NAMES_FILE, NAME_COLUMNS),
        shaped_rows(parsed, TRIPS_FILE, TRIP_COLUMNS),
        lines.join(rejected, ["file_id", "line_no"]).select("path", "line_no", "reason", "line"),
    )


def dashboard_page(files: ExportFiles, stop_words: DataFrame) -> DataFrame:
    """export_id, chart, label, distance_miles, value, delta_pct: the spending tiles and the data of the five charts.

    An export without one of the files lacks that file's charts only.
    """

    def chart(name: str, rows: DataFrame, label: str | None, value: str, *others: str) -> DataFrame:
        given = {column: F.col(column) for column in others}
        return rows.select(
            "export_id",
            F.lit(name).alias("chart"),
            (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
            given.get("distance_miles", F.lit(None)).cast("double").alias("distance_miles"),
            F.col(value).cast("decimal(38,2)").alias("value"),
            given.get("delta_pct", F.lit(None)).cast("double").alias("delta_pct"),
        )

    trips = delivery.trip_minutes(files.trips).select("export_id", F.col("distance").alias("distance_miles"), "minutes")
    charts = [
        chart("spending", spending.spending_dashboard(files.orders), "label", "spend", "delta_pct"),
        chart("delivery", trips, None, "minutes", "distance_miles"),
        chart("frequency", habits.order_frequency_chart(files.orders), "period", "order_count"),
        chart("hours", habits.eating_hours_chart(files.orders), "daypart", "item_count"),
        chart("restaurants", restaurants.favorite_restaurants_chart(files.names), "restaurant_name", "order_count"),
        chart("products", vocabulary.favorite_products_cloud(files.orders, stop_words), "token", "occurrences"),
    ]
    return reduce(DataFrame.union, charts)
