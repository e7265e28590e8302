"""CSV files by path: headers in any order, bad lines, folders of parts, and the dashboard page."""

import os

import pytest
from pyspark.sql import functions as F

import tables as rows
from platebook.plans.export_files import read_export_files
from platebook.sources.files import file_lines, read_delimited

# Made-up export files for the tests.
ORDERS = """﻿Order Time,Restaurant ID,Item Name,Order ID,Order Price
2021-01-05 12:00:00 +0000 UTC,r1,"Pizza 12"", large",o1,12.50\r
2021-01-05 12:00:00 +0000 UTC,r1,Soupe,o1,12.50

2021-02-06 19:00:00 +0000 UTC,r2,"Open,o2,8.00
2021-02-06 19:00:00 +0000 UTC,r2,Salade,o2
2021-02-06 19:00:00 +0000 UTC,r2,,o2,8.00
"""
NAMES = "Restaurant Name,Restaurant ID\nChez Léa,r1\nChez Léa,r1\n"
TRIPS = """Distance (miles),City,Trip or Order Status,Request Time,Begin Trip Time,Dropoff Time
2.5,Paris,COMPLETED,2021-01-05 12:00:00 +0000 UTC,2021-01-05 12:10:00 +0000 UTC,2021-01-05 12:31:30 +0000 UTC
"""


@pytest.fixture
def folder(scratch):
    for export, files in {"me": (ORDERS, NAMES, TRIPS), "export_id=7": (ORDERS.split("\n")[0] + "\n", NAMES)}.items():
        os.makedirs(os.path.join(scratch, export))
        for name, text in zip(("eats_order_details.csv", "eats_restaurant_names.csv", "trips_data.csv"), files, strict=False):
            with open(os.path.join(scratch, export, name), "w", encoding="utf-8", newline="") as file:
                file.write(text)
    return scratch


def test_headers_map_to_columns_and_bad_lines_are_reported(spark, folder):
    files = read_export_files(spark, folder)
    found = files.orders.select("line_no", "restaurant_id", "order_id", "item_name", "order_price", "currency")
    assert sorted(found.collect()) == [
        (1, "r1", "o1", 'Pizza 12", large', "12.50", None),
        (2, "r1", "o1", "Soupe", "12.50", None),
        (6, "r2", "o2", None, "8.00", None),
    ]
    assert files.names.groupBy("restaurant_id", "restaurant_name").count().collect() == [("r1", "Chez Léa", 4)]
    assert files.names.where("export_id = 7").count() == 2
    assert files.trips.select("city", "trip_status", "distance_miles").collect() == [("Paris", "COMPLETED", "2.5")]
    rejected = files.rejected.select(F.regexp_extract("path", "[^/]+/[^/]+$", 0), "line_no", "reason").collect()
    assert sorted(rejected) == [
        ("me/eats_order_details.csv", 4, "unclosed_quote"),
        ("me/eats_order_details.csv", 5, "field_count"),
    ]


def test_lines_keep_their_numbers_when_a_file_is_read_in_blocks(spark, scratch):
    with open(os.path.join(scratch, "big + 1.csv"), "w") as file:
        file.writelines(f"{i};{'x' * (i % 50)}\n" for i in range(20_000))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        lines = file_lines(spark, scratch)
        assert lines.rdd.getNumPartitions() >= 1 and lines.select("path").distinct().count() == 1
        assert lines.where(F.split("line", ";")[0].cast("int") == F.col("line_no")).count() == 20_000
        assert lines.first().file_name == "big + 1.csv"
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_small_files_are_stored_together(spark, scratch):
    for i in range(400):
        with open(os.path.join(scratch, f"{i}.csv"), "w") as file:
            file.write(f"number\n{i}\n")
    lines = file_lines(spark, scratch)
    assert lines.where(F.concat("line", F.lit(".csv")) == F.col("file_name")).where("line_no = 1").count() == 400
    assert len(lines.inputFiles()) < 8


def test_a_delimited_file_gets_its_types(spark, scratch):
    path = os.path.join(scratch, "own.csv")
    with open(path, "w") as file:
        file.write("visit day;guests;mean price;note\n2021-01-05;2;12.5;a\nNA;;8;\n2021-02-01;3;NA;\"b;c\"\n")
    table = read_delimited(spark, path)
    assert table.dtypes == [("visit_day", "date"), ("guests", "int"), ("mean_price", "double"), ("note", "string")]
    assert table.where("guests IS NULL AND visit_day IS NULL AND mean_price = 8 AND note IS NULL").count() == 1
    assert table.where("note = 'b;c'").count() == 1
