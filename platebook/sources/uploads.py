"""Uploaded export files, stored one row per physical line in ``upload_lines``.

A file is its distinct (file_id, line_no) lines; a second delivery of a file
repeats the same lines. Line 0 is the header. The byte-order mark before the
header and trailing carriage returns are removed, and blank lines skipped.

To read the values, the cleaned lines are *materialised as text* below a
folder on shared storage and read back with Spark's CSV reader (RFC 4180:
double quotes, a doubled quote escapes one). Every written line starts with
its file id, line number, field count and quote state, so the read needs no
per-file header and stays splittable however large one file is; the header
is applied afterwards by joining each line to its file's header row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platebook.functions.delimited import BYTE_ORDER_MARK, field_count, unclosed_quote

ORDER_FILE = "eats_order_details.csv"
NAMES_FILE = "eats_restaurant_names.csv"
TRIPS_FILE = "trips_data.csv"
EXPORT_FILES = (ORDER_FILE, NAMES_FILE, TRIPS_FILE)

EXPORT_SEPARATOR = ","
USER_SEPARATOR = ";"


def is_export_file(name_col: str = "file_name") -> F.Column:
    return F.col(name_col).isin(*EXPORT_FILES)


def distinct_lines(upload_lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no): later deliveries of a line are copies."""
    return upload_lines.dropDuplicates(["file_id", "line_no"])


def cleaned_lines(upload_lines: DataFrame) -> DataFrame:
    """file_id, export_id, file_name, line_no, raw_line, line, received_at.

    ``line`` has trailing carriage returns removed and, on line 0, a leading
    byte-order mark; blank lines are dropped.
    """
    lines = distinct_lines(upload_lines)
    no_cr = F.regexp_replace("line", "\r+\\z", "")
    no_bom = F.when(
        (F.col("line_no") == 0) & no_cr.startswith(BYTE_ORDER_MARK), F.substring(no_cr, 2, 1 << 30)
    ).otherwise(no_cr)
    return lines.select(
        "file_id",
        "export_id",
        "file_name",
        "line_no",
        F.col("line").alias("raw_line"),
        no_bom.alias("line"),
        "received_at",
    ).where(F.col("line") != "")


def _value_columns(width: int) -> list[str]:
    return [f"f{i}" for i in range(width)]


def _widest_header(lines: DataFrame, sep: str) -> int:
    heads = lines.where(F.col("line_no") == 0)
    return heads.agg(F.max(field_count(F.col("line"), sep))).first()[0] or 1


def parse_in_place(lines: DataFrame, sep: str) -> DataFrame:
    """The columns of :func:`materialise_and_read`, parsed without a copy as text."""
    names = _value_columns(_widest_header(lines, sep))
    options = {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE", "lineSep": "\n"}
    fields = F.from_csv("line", ", ".join(f"{name} string" for name in names), options)
    return lines.select(
        "file_id",
        "line_no",
        field_count(F.col("line"), sep).alias("n_fields"),
        unclosed_quote(F.col("line"), sep).alias("unclosed"),
        fields.alias("fields"),
    ).select(
        "file_id",
        "line_no",
        "n_fields",
        "unclosed",
        F.array(*[F.when(F.col("fields")[name] != "", F.col("fields")[name]) for name in names]).alias("values"),
    )


def materialise_and_read(
    spark: SparkSession,
    lines: DataFrame,
    sep: str,
    folder: str,
) -> DataFrame:
    """Write cleaned lines as delimited text under ``folder`` and read them back.

    Returns file_id, line_no, n_fields, unclosed and ``values`` (array of the
    line's field texts, quotes removed, NULL for empty fields), one row per
    line. The array is as wide as the widest header; longer lines are
    rejected by their field count anyway.
    """
    width = _widest_header(lines, sep)
    prefixed = lines.select(
        F.concat_ws(
            sep,
            F.col("file_id").cast("string"),
            F.col("line_no").cast("string"),
            field_count(F.col("line"), sep).cast("string"),
            F.when(unclosed_quote(F.col("line"), sep), F.lit("1")).otherwise(F.lit("0")),
            F.col("line"),
        ).alias("value")
    )
    prefixed.write.mode("error").text(folder)
    schema = T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("n_fields", T.IntegerType()),
            T.StructField("unclosed", T.IntegerType()),
        ]
        + [T.StructField(c, T.StringType()) for c in _value_columns(width)]
        + [T.StructField("_corrupt", T.StringType())]
    )
    read = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
    values = F.array(*[F.when(F.col(c) != "", F.col(c)) for c in _value_columns(width)])
    return read.select(
        "file_id",
        "line_no",
        "n_fields",
        (F.col("unclosed") == 1).alias("unclosed"),
        values.alias("values"),
    )


def parsed_files(
    spark: SparkSession,
    upload_lines: DataFrame,
    folder: str | None = None,
    export_files: bool = True,
    user_separator: str = USER_SEPARATOR,
) -> DataFrame:
    """Data lines of the export files (or of users' own files) with their header.

    Columns: file_id, line_no, n_fields, unclosed, values, export_id,
    file_name, header (array of header names as written), n_header, and
    reason ('unclosed_quote', 'field_count' or NULL when accepted).
    With a ``folder`` the lines are written there as CSV text and read back;
    without one they are parsed where they are.
    """
    lines = cleaned_lines(upload_lines).where(
        is_export_file() if export_files else ~is_export_file()
    )
    sep = EXPORT_SEPARATOR if export_files else user_separator
    read = materialise_and_read(spark, lines, sep, folder) if folder else parse_in_place(lines, sep)
    header_rows = read.where(F.col("line_no") == 0).select(
        "file_id",
        F.slice("values", 1, F.col("n_fields")).alias("header"),
        F.col("n_fields").alias("n_header"),
    )
    file_meta = lines.where(F.col("line_no") == 0).select("file_id", "export_id", "file_name")
    headers = header_rows.join(file_meta, "file_id")
    data = read.where(F.col("line_no") > 0)
    joined = data.join(headers, "file_id")
    reason = F.when(F.col("unclosed"), F.lit("unclosed_quote")).when(
        F.col("n_fields") != F.col("n_header"), F.lit("field_count")
    )
    return joined.withColumn("reason", reason)


def stored_lines(upload_lines: DataFrame, keys: DataFrame) -> DataFrame:
    """file_id, line_no, line exactly as stored, for the given (file_id, line_no) keys."""
    lines = distinct_lines(upload_lines).select("file_id", "line_no", "line")
    return lines.join(keys.select("file_id", "line_no"), ["file_id", "line_no"], "left_semi")


def header_fields(upload_lines: DataFrame) -> DataFrame:
    """file_id, file_name, position, raw_name for every file's header line."""
    from platebook.functions.delimited import split_fields

    heads = cleaned_lines(upload_lines).where(F.col("line_no") == 0)
    fields = F.when(is_export_file(), split_fields(F.col("line"), EXPORT_SEPARATOR)).otherwise(
        split_fields(F.col("line"), USER_SEPARATOR)
    )
    return heads.select("file_id", "file_name", F.posexplode(fields).alias("position", "raw_name"))


