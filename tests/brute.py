"""Plain-Python statements of some results, for brute-force comparisons."""

from __future__ import annotations

import csv
import io
import re

import duckdb

EXPORT_FILES = ("eats_order_details.csv", "eats_restaurant_names.csv", "trips_data.csv")


def upload_files(upload_lines_path: str, export_files: bool = True) -> dict[int, list[tuple[int, str, str]]]:
    """file_id -> [(line_no, cleaned line, stored line)] in line order, blanks skipped."""
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT ON (file_id, line_no) file_id, line_no, file_name, line "
        f"FROM read_parquet('{upload_lines_path}') ORDER BY file_id, line_no"
    ).fetchall()
    files: dict[int, list[tuple[int, str, str]]] = {}
    for file_id, line_no, name, line in rows:
        if (name in EXPORT_FILES) != export_files:
            continue
        clean = re.sub("\r+$", "", line)
        if line_no == 0 and clean.startswith("﻿"):
            clean = clean[1:]
        if clean == "":
            continue
        files.setdefault(file_id, []).append((line_no, clean, line))
    return files


def split_line(line: str, sep: str) -> tuple[list[str], bool]:
    """(fields, unclosed) of one line under RFC 4180 quoting."""
    fields, cur, i, n = [], [], 0, len(line)
    at_start, quoted = True, False
    while i < n:
        ch = line[i]
        if quoted:
            if ch == '"':
                if i + 1 < n and line[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    quoted = False
            else:
                cur.append(ch)
        elif ch == sep:
            fields.append("".join(cur))
            cur, at_start = [], True
            i += 1
            continue
        elif ch == '"' and at_start:
            quoted = True
        else:
            cur.append(ch)
        at_start = False
        i += 1
    fields.append("".join(cur))
    return fields, quoted


def csv_scan_rows(upload_lines_path: str) -> list[tuple]:
    out = []
    for file_id, lines in upload_files(upload_lines_path).items():
        if lines[0][0] != 0:
            continue
        header, _ = split_line(lines[0][1], ",")
        for line_no, clean, _ in lines[1:]:
            fields, unclosed = split_line(clean, ",")
            if unclosed or len(fields) != len(header):
                continue
            for name, value in zip(header, fields):
                out.append((file_id, line_no, name, value if value != "" else None))
    return out


def python_csv_fields(line: str, sep: str) -> list[str]:
    return next(csv.reader(io.StringIO(line), delimiter=sep, quotechar='"', doublequote=True))
