"""Readers for the pooled export tables stored as Parquet.

Each reader takes the folder holding the tables and returns a lazy DataFrame;
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "eats_order_details"
RESTAURANT_NAMES = "eats_restaurant_names"
TRIPS = "trips_data"
EXPORTS = "data_exports"
UPLOAD_LINES = "upload_lines"
STOP_WORDS = "stop_words"
EXCHANGE_RATES = "exchange_rates"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDER_LINES)


def restaurant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RESTAURANT_NAMES)


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRIPS)


def exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORTS)


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPLOAD_LINES)


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STOP_WORDS)


def exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """currency, day, rate: euros for one unit of the currency."""
    return read_table(spark, data_dir, EXCHANGE_RATES)
