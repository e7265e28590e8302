"""Uploaded files: parsing, quarantine, profiling and restartable ingest."""

import os

import pytest
from pyspark.sql import functions as F

import brute
from datadirs import data_dir
from platebook.functions.delimited import field_count, split_fields, unclosed_quote
from platebook.operators import uploads
from platebook.plans import ingest
from platebook.sources import tables as T
from platebook.sources.uploads import parsed_files


def test_field_checks_agree_with_a_character_scanner(spark):
    samples = [
        "a,b,c", "a,,c", ",", "", '"x,y",z', '"d""q",e', '"open,q', 'a,"b', 'ab"c,d', '"a""",b',
        '"",x', 'x,""', '"abc"def,g', '"ab""', "a;b,c",
    ]
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    got = df.select(
        "line",
        field_count(F.col("line"), ",").alias("n"),
        unclosed_quote(F.col("line"), ",").alias("open"),
        split_fields(F.col("line"), ",").alias("fields"),
    ).collect()
    for r in got:
        fields, unclosed = brute.split_line(r["line"], ",")
        assert r["open"] == unclosed, r["line"]
        if not unclosed:
            assert r["n"] == len(fields), r["line"]
            assert r["fields"] == fields, r["line"]


def test_well_quoted_lines_split_like_python_csv():
    for line in ['a,"b,c",d', '"Pizza 12"", large",x', "plain"]:
        assert brute.split_line(line, ",")[0] == brute.python_csv_fields(line, ",")


def test_csv_scan_matches_brute_force(spark, scratch):
    folder = data_dir("sf0.01")
    lines = T.upload_lines(spark, folder)
    got = uploads.csv_scan(spark, lines, os.path.join(scratch, "text"))
    want = brute.csv_scan_rows(T.table_path(folder, T.UPLOAD_LINES))
    rows = [(r.file_id, r.line_no, r.column_name, r.value) for r in got.collect()]
    assert sorted(rows, key=str) == sorted(want, key=str)


def test_quarantine_reasons(spark, scratch):
    folder = data_dir("sf0.01")
    got = uploads.quarantined_lines(spark, T.upload_lines(spark, folder), os.path.join(scratch, "q"))
    files = brute.upload_files(T.table_path(folder, T.UPLOAD_LINES))
    want = set()
    for file_id, lines in files.items():
        header, _ = brute.split_line(lines[0][1], ",")
        for line_no, clean, stored in lines[1:]:
            fields, unclosed = brute.split_line(clean, ",")
            if unclosed:
                want.add((file_id, line_no, "unclosed_quote", stored))
            elif len(fields) != len(header):
                want.add((file_id, line_no, "field_count", stored))
    assert {(r.file_id, r.line_no, r.reason, r.line) for r in got.collect()} == want
    assert want, "the tables promise some malformed lines"


def _brute_type(values):
    filled = [v for v in values if v is not None and v != ""]
    if not filled:
        return "string"
    import datetime as dt
    import re

    def is_int(v):
        return re.fullmatch(r"[+-]?[0-9]+", v) is not None

    if all(is_int(v) and -(2**31) <= int(v) < 2**31 for v in filled):
        return "int"
    if all(is_int(v) and -(2**63) <= int(v) < 2**63 for v in filled):
        return "bigint"
    if all(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in filled):
        return "double"
    if all(v.lower() in ("true", "false") for v in filled):
        return "boolean"

    def is_date(v):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return False
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False

    if all(is_date(v) for v in filled):
        return "date"
    return "string"


def test_file_profile_matches_brute_force(spark, scratch):
    folder = data_dir("sf0.01")
    got = uploads.file_profile(spark, T.upload_lines(spark, folder), os.path.join(scratch, "p")).collect()
    files = brute.upload_files(T.table_path(folder, T.UPLOAD_LINES), export_files=False)
    want = set()
    for file_id, lines in files.items():
        header, _ = brute.split_line(lines[0][1], ";")
        data = [brute.split_line(c, ";")[0] for _, c, _ in lines[1:]]
        for pos, name in enumerate(header):
            values = [row[pos] if pos < len(row) else None for row in data]
            want.add((file_id, pos, name, _brute_type(values), len(data)))
    assert {(r.file_id, r.position, r.column_name, r.data_type, r.row_count) for r in got} == want
    assert any(t == "string" for *_, t, _ in want) and any(t != "string" for *_, t, _ in want)


def test_restarted_ingest_equals_one_run(spark, scratch):
    folder = data_dir("sf0.01")
    lines, exports = T.upload_lines(spark, folder), T.exports(spark, folder)
    one = os.path.join(scratch, "one")
    ingest.ingest_uploads(spark, lines, exports, one)
    again = os.path.join(scratch, "again")
    with pytest.raises(ingest.StopRequested):
        ingest.ingest_uploads(spark, lines, exports, again, files_per_run=30, stop_before_commit=2)
    with pytest.raises(ingest.StopRequested):
        ingest.ingest_uploads(spark, lines, exports, again, files_per_run=30, stop_before_commit=1)
    ingest.ingest_uploads(spark, lines, exports, again, files_per_run=30)
    assert ingest.ingest_uploads(spark, lines, exports, again, files_per_run=30) == 0
    for table in ("orders", "names", "trips", "quarantine"):
        a = ingest.read_ingested(spark, one, table)
        b = ingest.read_ingested(spark, again, table)
        assert a.count() == b.count() > 0
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    keys = ingest.read_ingested(spark, again, "orders").groupBy("file_id", "line_no").count()
    assert keys.where("count > 1").count() == 0


def test_late_lines_of_a_finished_file_are_ingested(spark, scratch):
    folder = data_dir("sf0.01")
    lines, exports = T.upload_lines(spark, folder), T.exports(spark, folder)
    first_file = lines.where(F.col("file_name") == "eats_order_details.csv").agg(F.min("file_id")).first()[0]
    early = lines.where((F.col("file_id") != first_file) | (F.col("line_no") < 5))
    out = os.path.join(scratch, "late")
    ingest.ingest_uploads(spark, early, exports, out)
    ingest.ingest_uploads(spark, lines, exports, out)
    full = os.path.join(scratch, "full")
    ingest.ingest_uploads(spark, lines, exports, full)
    a, b = ingest.read_ingested(spark, out), ingest.read_ingested(spark, full)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_lines_parsed_in_place_equal_those_read_as_text(spark, scratch):
    lines = T.upload_lines(spark, data_dir("sf0.01"))
    columns = ["file_id", "line_no", "n_fields", "values", "header", "reason"]
    for kind in (True, False):
        text = parsed_files(spark, lines, os.path.join(scratch, f"text-{kind}"), export_files=kind)
        # Rejected lines are quarantined as stored, so their values do not matter.
        text, here = (
            df.select(*columns).withColumn("values", F.when(F.col("reason").isNull(), F.col("values")))
            for df in (text, parsed_files(spark, lines, export_files=kind))
        )
        assert text.count() == here.count() > 0
        assert text.exceptAll(here).count() == 0


def test_separator_of_own_files_can_be_chosen(spark, scratch):
    rows = [(1, 1, "mine.txt", 0, "dish|price"), (1, 1, "mine.txt", 1, '"a|b"|3'), (1, 1, "mine.txt", 2, "c;d|4")]
    lines = spark.createDataFrame(
        rows, "file_id long, export_id long, file_name string, line_no int, line string"
    ).withColumn("received_at", F.current_timestamp())
    got = uploads.delimited_scan(spark, lines, os.path.join(scratch, "own"), separator="|").collect()
    assert {(r.line_no, r.column_name, r.data_type, r.value) for r in got} == {
        (1, "dish", "string", "a|b"),
        (1, "price", "int", "3"),
        (2, "dish", "string", "c;d"),
        (2, "price", "int", "4"),
    }
