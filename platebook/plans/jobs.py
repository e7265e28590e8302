"""One job per analysis: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the export tables as Parquet (see
:mod:`platebook.sources.tables`). Jobs are lazy unless noted: the caller runs
an action or writes the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from platebook.operators import (
    approx,
    breakdowns,
    changes,
    delivery,
    delivery_forecast,
    dishes,
    graph,
    habits,
    ledger,
    models,
    pooled,
    profiles,
    quality,
    recommendations,
    restaurants,
    reviews,
    sampling,
    spending,
    uploads,
    vocabulary,
)
from platebook.operators.joins import rows_of_latest_exports
from platebook.plans import ingest, merge
from platebook.session import fresh_work_dir
from platebook.streaming import changelog as stream_charts_log
from platebook.streaming import charts as stream_charts
from platebook.streaming import ingest as stream_ingest
from platebook.sources import tables as T


# Spending -----------------------------------------------------------------

def order_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.order_ledger(T.order_lines(spark, data_dir))


def total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.total_spend(T.order_lines(spark, data_dir))


def yearly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.yearly_spend(T.order_lines(spark, data_dir))


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.monthly_spend(T.order_lines(spark, data_dir))


def weekly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.weekly_spend(T.order_lines(spark, data_dir))


def yearly_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.yearly_delta(T.order_lines(spark, data_dir))


def monthly_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.monthly_delta(T.order_lines(spark, data_dir))


def period_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.period_at(T.order_lines(spark, data_dir), position=2)


def spending_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.spending_dashboard(T.order_lines(spark, data_dir))


def rolling_three_month_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.rolling_three_month_spend(T.order_lines(spark, data_dir))


def same_month_last_year_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.same_month_last_year_delta(T.order_lines(spark, data_dir))


def spend_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.spend_by_currency(T.order_lines(spark, data_dir))


def monthly_spend_in_euros(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.monthly_spend_in_euros(T.order_lines(spark, data_dir), T.exchange_rates(spark, data_dir))


def order_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.order_status_breakdown(T.order_lines(spark, data_dir))


def trip_fare_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.trip_fare_by_city(T.trips(spark, data_dir), T.exports(spark, data_dir))


def restaurant_loyalty_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs Spark jobs when called, to number the orders."""
    return restaurants.restaurant_loyalty_streaks(T.order_lines(spark, data_dir))


# Habits -------------------------------------------------------------------

def order_frequency_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return habits.order_frequency_chart(T.order_lines(spark, data_dir))


def eating_hours_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return habits.eating_hours_chart(T.order_lines(spark, data_dir))


def daypart_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return habits.daypart_spend(T.order_lines(spark, data_dir))


def weekday_hour_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return habits.weekday_hour_orders(T.order_lines(spark, data_dir))


def basket_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return habits.basket_size_stats(T.order_lines(spark, data_dir))


def order_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return habits.order_gap_days(T.order_lines(spark, data_dir))


def repeat_restaurant_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return habits.repeat_restaurant_share(T.order_lines(spark, data_dir))


# Restaurants --------------------------------------------------------------

def restaurant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants.restaurant_counts(T.restaurant_names(spark, data_dir))


def favorite_restaurants_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants.favorite_restaurants_chart(T.restaurant_names(spark, data_dir))


def spend_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants.spend_by_restaurant(
        T.order_lines(spark, data_dir), T.restaurant_names(spark, data_dir)
    )


def restaurant_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants.restaurant_name_resolution(T.restaurant_names(spark, data_dir))


def restaurant_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants.restaurant_name_cleanup(T.restaurant_names(spark, data_dir))


def chain_outlet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants.chain_outlet_counts(T.restaurant_names(spark, data_dir))


def orders_without_restaurant_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants.orders_without_restaurant_name(
        T.order_lines(spark, data_dir), T.restaurant_names(spark, data_dir)
    )


def restaurant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants.restaurant_reach(T.order_lines(spark, data_dir))


def popular_restaurants_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants.popular_restaurants_by_city(
        T.restaurant_names(spark, data_dir), T.exports(spark, data_dir)
    )


def restaurant_entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the label-propagation rounds eagerly; returns the final labels."""
    return graph.restaurant_entity_groups(T.restaurant_names(spark, data_dir))


def year_in_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.year_in_review(T.order_lines(spark, data_dir), T.restaurant_names(spark, data_dir))


def restaurant_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the model eagerly; returns ten untried restaurants per account."""
    return recommendations.restaurant_recommendations(T.order_lines(spark, data_dir))


def dishes_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return dishes.dishes_ordered_together(T.order_lines(spark, data_dir))


# Delivery -----------------------------------------------------------------

def _latest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows_of_latest_exports(T.trips(spark, data_dir), T.exports(spark, data_dir))


def delivery_time_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_time_chart(T.trips(spark, data_dir))


def delivery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_by_distance(T.trips(spark, data_dir))


def delivery_minutes_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_minutes_by_city(_latest_trips(spark, data_dir))


def delivery_minutes_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_minutes_percentiles(_latest_trips(spark, data_dir))


def delivery_minutes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_minutes_by_hour(_latest_trips(spark, data_dir))


def delivery_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_time_trend(_latest_trips(spark, data_dir))


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_delivery_quantiles(_latest_trips(spark, data_dir))


def delivery_minutes_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the model eagerly; returns its answers for each account's newest delivery."""
    return delivery_forecast.delivery_minutes_forecast(T.trips(spark, data_dir), T.exports(spark, data_dir))


# Words --------------------------------------------------------------------

def tokenize_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.tokenize_items(T.order_lines(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.remove_stop_words(T.order_lines(spark, data_dir), T.stop_words(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.token_counts(T.order_lines(spark, data_dir), T.stop_words(spark, data_dir))


def favorite_products_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.favorite_products_cloud(T.order_lines(spark, data_dir), T.stop_words(spark, data_dir))


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.top_terms(T.order_lines(spark, data_dir), T.stop_words(spark, data_dir))


def token_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = rows_of_latest_exports(T.order_lines(spark, data_dir))
    return vocabulary.token_trend_by_month(lines, T.stop_words(spark, data_dir))


def token_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = rows_of_latest_exports(T.order_lines(spark, data_dir))
    return vocabulary.token_pairs(lines, T.stop_words(spark, data_dir))


def distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.distinctive_terms(T.order_lines(spark, data_dir), T.stop_words(spark, data_dir))


def vocabulary_by_locale(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.vocabulary_by_locale(
        T.order_lines(spark, data_dir), T.stop_words(spark, data_dir), T.exports(spark, data_dir)
    )


def approx_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = rows_of_latest_exports(T.order_lines(spark, data_dir))
    return vocabulary.approx_top_tokens(lines, T.stop_words(spark, data_dir))


# Across accounts ----------------------------------------------------------

def account_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooled.account_activity_summary(T.order_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooled.cohort_retention(T.order_lines(spark, data_dir))


def pooled_monthly_spend_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooled.pooled_monthly_spend_by_city(T.order_lines(spark, data_dir), T.exports(spark, data_dir))


def monthly_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooled.monthly_active_accounts(T.order_lines(spark, data_dir))


def pooled_eating_hours_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooled.pooled_eating_hours_by_city(T.order_lines(spark, data_dir), T.exports(spark, data_dir))


def approx_restaurant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_restaurant_reach(T.order_lines(spark, data_dir))


def approx_monthly_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_active_accounts(T.order_lines(spark, data_dir))


def sampled_orders_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.sampled_orders_per_account(T.order_lines(spark, data_dir))


def account_habit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the clustering model eagerly; returns each account's cluster."""
    return models.account_habit_clusters(T.order_lines(spark, data_dir))


def next_month_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.next_month_spend_forecast(T.order_lines(spark, data_dir))


# Data quality -------------------------------------------------------------

def parse_export_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.parse_export_times(T.order_lines(spark, data_dir), T.trips(spark, data_dir))


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.order_calendar(T.order_lines(spark, data_dir))


def order_lines_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.order_lines_typed(T.order_lines(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, columns and types of the seven tables, and how complete and varied each column is."""
    names = (T.ORDER_LINES, T.RESTAURANT_NAMES, T.TRIPS, T.EXPORTS, T.UPLOAD_LINES, T.STOP_WORDS, T.EXCHANGE_RATES)
    return profiles.profiles_of_tables({name: T.read_table(spark, data_dir, name) for name in names})


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_report(T.order_lines(spark, data_dir))


# Uploaded files -----------------------------------------------------------
# These jobs materialise text or write tables below a fresh folder inside the
# session's checkpoint folder (``spark.checkpoint.dir``) and return lazy
# DataFrames over what was written.

def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = fresh_work_dir(spark, "csv-scan")
    return uploads.csv_scan(spark, T.upload_lines(spark, data_dir), folder)


def delimited_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = fresh_work_dir(spark, "delimited-scan")
    return uploads.delimited_scan(spark, T.upload_lines(spark, data_dir), folder)


def file_profile_service(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = fresh_work_dir(spark, "file-profile")
    return uploads.file_profile(spark, T.upload_lines(spark, data_dir), folder)


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.normalize_columns(T.upload_lines(spark, data_dir))


def upload_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_file_catalog(T.upload_lines(spark, data_dir), T.exports(spark, data_dir))


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = fresh_work_dir(spark, "quarantine")
    return uploads.quarantined_lines(spark, T.upload_lines(spark, data_dir), folder)


def _ingested(spark: SparkSession, data_dir: str, table: str, runs: int | None = None) -> DataFrame:
    out = fresh_work_dir(spark, "ingest")
    ingest.ingest_uploads(spark, T.upload_lines(spark, data_dir), T.exports(spark, data_dir), out, runs=runs)
    return ingest.read_ingested(spark, out, table)


def export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingests all uploads into a fresh folder; returns the curated order rows."""
    return _ingested(spark, data_dir, "orders")


def upload_names_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingested(spark, data_dir, "names")


def upload_trips_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingested(spark, data_dir, "trips")


RESUME_RUNS = 8
"""Committed runs of the restartable ingest: a stop loses at most about an eighth of the work."""


def export_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest as about eight committed runs of equal line counts, files in arrival order."""
    return _ingested(spark, data_dir, "orders", runs=RESUME_RUNS)


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingests all uploads, then compares each account's exports, uploaded ones included."""
    lines = T.order_lines(spark, data_dir)
    uploaded = export_ingest(spark, data_dir).select(*lines.columns)
    return changes.export_changes(lines.unionByName(uploaded), T.exports(spark, data_dir))


def _fresh_table(folder: str) -> str:
    """A table name as new as the work folder that will hold its files."""
    return os.path.basename(folder).replace("-", "_")


def export_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the export table and the ingested uploads into a fresh curated table."""
    exports = T.exports(spark, data_dir)
    ingested = export_ingest(spark, data_dir).drop("file_id", "line_no")
    folder = fresh_work_dir(spark, "curated-orders")
    table = _fresh_table(folder)
    lines = T.order_lines(spark, data_dir)
    merge.merge_latest_exports(spark, table, folder, lines, exports)
    merge.merge_latest_exports(spark, table, folder, ingested.select(*lines.columns), exports)
    return merge.read_curated(spark, table)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes every chart table in a fresh folder; returns the spending tiles written."""
    folder = fresh_work_dir(spark, "dashboards")
    prefix = _fresh_table(folder)
    merge.refresh_dashboards(
        spark,
        prefix,
        folder,
        T.order_lines(spark, data_dir),
        T.restaurant_names(spark, data_dir),
        T.trips(spark, data_dir),
        T.stop_words(spark, data_dir),
    )
    return merge.read_curated(spark, f"{prefix}_spending_tiles")


# Streaming ----------------------------------------------------------------
# The export table is read as a stream of its Parquet files (a folder that
# receives new files keeps the tables current); each job runs the stream to
# the end of the files present and returns the maintained table.

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_work_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def streaming_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream-monthly-spend")
    lines = stream_charts_log.table_stream(spark, data_dir, f"{T.ORDER_LINES}.parquet")
    return stream_charts.run_monthly_spend(spark, lines, out, ck)


def streaming_order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream-order-frequency")
    lines = stream_charts_log.table_stream(spark, data_dir, f"{T.ORDER_LINES}.parquet")
    return stream_charts.run_order_frequency(spark, lines, out, ck)


def streaming_daypart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream-dayparts")
    lines = stream_charts_log.table_stream(spark, data_dir, f"{T.ORDER_LINES}.parquet")
    return stream_charts.run_daypart_counts(spark, lines, out, ck)


def streaming_delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream-delivery")
    trips = stream_charts_log.table_stream(spark, data_dir, f"{T.TRIPS}.parquet")
    return stream_charts.run_delivery_stats(spark, trips, out, ck)


def streaming_favorite_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream-favorites")
    names = stream_charts_log.table_stream(spark, data_dir, f"{T.RESTAURANT_NAMES}.parquet")
    return stream_charts.run_favorite_restaurants(spark, names, out, ck)


def streaming_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream-current-orders")
    lines = stream_charts_log.table_stream(spark, data_dir, f"{T.ORDER_LINES}.parquet")
    return stream_charts.run_current_orders(spark, lines, out, ck)


def streaming_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream-ingest")
    uploads_stream = stream_charts_log.table_stream(spark, data_dir, f"{T.UPLOAD_LINES}.parquet")
    return stream_ingest.run_upload_ingest(spark, uploads_stream, T.exports(spark, data_dir), out, ck)
