"""Differences between consecutive exports, against a plain-Python comparison."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

import tables as rows
from datadirs import data_dir
from platebook.operators.changes import ADDED_LATER, COMPARED, export_changes
from platebook.sources import tables as T


def price(text):
    try:
        return Decimal(text.strip()) if text.strip().lstrip("+-").replace(".", "", 1).isdigit() else None
    except ArithmeticError:
        return None


def compared_in_python(folder):
    def read(columns, table):
        return duckdb.sql(f"SELECT {columns} FROM '{folder}/{table}.parquet'").fetchall()

    delivered = dict(read("export_id, epoch_us(delivered_at)", "data_exports"))
    told = {}
    for account, export, order, *values in read(f"account_id, export_id, order_id, {', '.join(COMPARED)}", "eats_order_details"):
        sets = told.setdefault(account, {}).setdefault(export, {}).setdefault(order, {c: set() for c in COMPARED})
        for column, value in zip(COMPARED, values, strict=True):
            if value and column == "order_price":
                value = price(value)
            if value not in (None, ""):
                sets[column].add(value)
    found = set()
    for account, exports in told.items():
        ordered = sorted(exports, key=lambda e: (delivered.get(e) is not None, delivered.get(e) or 0, e))
        for before, now in zip(ordered, ordered[1:]):
            for order in exports[before].keys() | exports[now].keys():
                old, new = exports[before].get(order), exports[now].get(order)
                if old is None or new is None:
                    found.add((account, now, before, order, "added" if old is None else "missing", ()))
                    continue
                columns = tuple(
                    c for c in COMPARED if old[c] != new[c] and (c not in ADDED_LATER or (old[c] and new[c]))
                )
                if columns:
                    found.add((account, now, before, order, "changed", columns))
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_changes_equal_a_plain_comparison(spark, name):
    folder = data_dir(name)
    if not os.path.isdir(folder):
        pytest.skip("no such copy of the tables")
    found = export_changes(T.order_lines(spark, folder), T.exports(spark, folder)).collect()
    expected = compared_in_python(folder)
    assert len(found) == len(expected) > 0
    assert {(*r[:5], tuple(r.changed_columns)) for r in found} == expected


def test_kinds_of_change(spark):
    at = "2021-01-05 12:00:00 +0000 UTC"
    first = [("r1", "same", at, "Soupe", "12.5"), ("r1", "gone", at, "Pain", "3"), ("r1", "dearer", at, "Riz", "9")]
    second = [("r1", "same", at, "Soupe", "12.50"), ("r1", "same", at, "", "12.50"), ("r1", "new", at, "Pain", "3")]
    second += [("r1", "dearer", at, "Riz", "9"), ("r1", "dearer", at, "Thé", "11"), ("r1", None, at, "Thé", "2")]
    lines = spark.createDataFrame(rows.order_rows(8, first) + rows.order_rows(3, second), rows.ORDER_SCHEMA)
    exports = spark.createDataFrame([(3, dt.datetime(2022, 1, 1))], "export_id long, delivered_at timestamp")
    found = sorted(tuple(r)[1:] for r in export_changes(lines, exports).collect())
    assert found == [
        (3, 8, "dearer", "changed", ["item_name", "order_price"]),
        (3, 8, "gone", "missing", []),
        (3, 8, "new", "added", []),
    ]
