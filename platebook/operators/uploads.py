"""Analyses of uploaded files: scans, profiles, catalog, quarantine and ingest rows.

Functions that read file contents take a ``folder`` on shared storage where
the cleaned lines are materialised as text (see
:mod:`platebook.sources.uploads`); the folder must not exist yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platebook.functions.delimited import BYTE_ORDER_MARK
from platebook.sources.uploads import (
    NAMES_FILE,
    ORDER_FILE,
    TRIPS_FILE,
    USER_SEPARATOR,
    cleaned_lines,
    header_fields,
    is_export_file,
    parsed_files,
    stored_lines,
)

ORDER_COLUMNS = [
    "restaurant_id",
    "order_id",
    "order_time",
    "order_status",
    "item_name",
    "item_quantity",
    "customizations",
    "special_instructions",
    "order_price",
    "currency",
]
NAME_COLUMNS = ["restaurant_id", "restaurant_name"]
TRIP_COLUMNS = [
    "city",
    "product_type",
    "trip_status",
    "request_time",
    "begin_trip_time",
    "begin_trip_lat",
    "begin_trip_lng",
    "dropoff_time",
    "dropoff_lat",
    "dropoff_lng",
    "distance_miles",
    "fare_amount",
    "fare_currency",
]

# Trip headers whose column name is not the lower-cased, underscored header.
TRIP_HEADER_RENAMES = {"Trip or Order Status": "trip_status", "Distance (miles)": "distance_miles"}


def _unpivot(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per line and header column: column_name and value."""
    zipped = F.arrays_zip(
        F.col("header").alias("column_name"), F.slice("values", 1, F.col("n_header")).alias("value")
    )
    return parsed.select("file_id", "line_no", *(extra or []), F.inline(zipped))


def csv_scan(spark: SparkSession, upload_lines: DataFrame, folder: str) -> DataFrame:
    """file_id, line_no, column_name, value for every accepted data line of the export files."""
    parsed = parsed_files(spark, upload_lines, folder, export_files=True)
    return _unpivot(parsed.where(F.col("reason").isNull()))


# Type names and tests of the profiling service, strictest first.
INT_REGEX = r"^[+-]?[0-9]+\z"
NUMBER_REGEX = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
DATE_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _column_types(cells: DataFrame) -> DataFrame:
    """file_id, position, data_type inferred from each column's non-empty values."""
    v = F.col("value")
    filled = v.isNotNull() & (v != "")
    as_long = F.when(v.rlike(INT_REGEX), v.try_cast("long"))
    is_int = as_long.isNotNull() & as_long.between(-(2**31), 2**31 - 1)
    is_long = as_long.isNotNull()
    is_number = v.rlike(NUMBER_REGEX)
    is_bool = F.lower(v).isin("true", "false")
    is_date = v.rlike(DATE_REGEX) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    checks = {"int": is_int, "bigint": is_long, "double": is_number, "boolean": is_bool, "date": is_date}
    agg = cells.groupBy("file_id", "position").agg(
        F.count_if(filled).alias("filled"),
        *[F.coalesce(F.bool_and(F.when(filled, c)), F.lit(False)).alias(k) for k, c in checks.items()],
    )
    data_type = F.lit("string")
    for name in reversed(list(checks)):
        data_type = F.when(F.col(name), F.lit(name)).otherwise(data_type)
    return agg.select(
        "file_id", "position", F.when(F.col("filled") > 0, data_type).otherwise(F.lit("string")).alias("data_type")
    )


def _user_cells(
    spark: SparkSession, upload_lines: DataFrame, folder: str, separator: str = USER_SEPARATOR
) -> DataFrame:
    parsed = parsed_files(spark, upload_lines, folder, export_files=False, user_separator=separator)
    zipped = F.arrays_zip(
        F.col("header").alias("column_name"),
        F.slice("values", 1, F.col("n_header")).alias("value"),
    )
    return parsed.select("file_id", "line_no", F.posexplode(zipped).alias("position", "cell")).select(
        "file_id", "line_no", "position", "cell.column_name", "cell.value"
    )


def delimited_scan(
    spark: SparkSession, upload_lines: DataFrame, folder: str, separator: str = USER_SEPARATOR
) -> DataFrame:
    """file_id, line_no, column_name, data_type, value for users' own files, by default ';' files."""
    cells = _user_cells(spark, upload_lines, folder, separator)
    types = _column_types(cells)
    return cells.join(types, ["file_id", "position"]).select(
        "file_id", "line_no", "column_name", "data_type", "value"
    )


def file_profile(spark: SparkSession, upload_lines: DataFrame, folder: str) -> DataFrame:
    """file_id, position, column_name, data_type, row_count for users' own ';' files."""
    cells = _user_cells(spark, upload_lines, folder)
    types = _column_types(cells)
    user_lines = cleaned_lines(upload_lines).where(~is_export_file())
    rows = user_lines.groupBy("file_id").agg(F.count_if(F.col("line_no") > 0).alias("row_count"))
    heads = header_fields(upload_lines.where(~is_export_file())).select(
        "file_id", F.col("position").cast("int").alias("position"), F.col("raw_name").alias("column_name")
    )
    return (
        heads.join(types, ["file_id", "position"], "left")
        .join(rows, "file_id")
        .select(
            "file_id",
            "position",
            "column_name",
            F.coalesce("data_type", F.lit("string")).alias("data_type"),
            "row_count",
        )
    )


def normalize_columns(upload_lines: DataFrame) -> DataFrame:
    """file_id, position, raw_name, column_name (spaces replaced by underscores)."""
    heads = header_fields(upload_lines)
    return heads.select(
        "file_id",
        F.col("position").cast("int").alias("position"),
        "raw_name",
        F.replace("raw_name", F.lit(" "), F.lit("_")).alias("column_name"),
    )


def upload_file_catalog(upload_lines: DataFrame, exports: DataFrame) -> DataFrame:
    """One row per uploaded file: export, account, name, line counts, deliveries, arrival, quirks."""
    copies = upload_lines.groupBy("file_id", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("line").alias("line"),
        F.first("export_id").alias("export_id"),
        F.first("file_name").alias("file_name"),
        F.min("received_at").alias("received_at"),
    )
    body = F.regexp_replace("line", "\r\\z", "")
    head = F.col("line")
    per_file = copies.groupBy("file_id").agg(
        F.first("export_id").alias("export_id"),
        F.first("file_name").alias("file_name"),
        F.count_if((F.col("line_no") > 0) & (body != "")).alias("data_lines"),
        F.max("copies").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max(F.when(F.col("line_no") == 0, head)).alias("line0"),
    )
    has_bom = F.coalesce(F.col("line0").startswith(BYTE_ORDER_MARK), F.lit(False))
    crlf = F.coalesce(F.col("line0").endswith("\r"), F.lit(False))
    header = F.regexp_replace(F.regexp_replace("line0", "^" + BYTE_ORDER_MARK, ""), "\r\\z", "")
    with_export = per_file.join(exports.select("export_id", "account_id", "delivered_at"), "export_id", "left"
    )
    late = F.coalesce(
        F.col("first_received_at") > F.col("delivered_at") + F.expr("INTERVAL 7 DAYS"), F.lit(False)
    )
    return with_export.select(
        "file_id",
        "export_id",
        "account_id",
        "file_name",
        "data_lines",
        "deliveries",
        "first_received_at",
        late.alias("late"),
        has_bom.alias("has_bom"),
        crlf.alias("crlf"),
        header.alias("header"),
    )


def quarantined_lines(spark: SparkSession, upload_lines: DataFrame, folder: str) -> DataFrame:
    """file_id, line_no, export_id, file_name, reason, line (as stored) of rejected export-file lines."""
    parsed = parsed_files(spark, upload_lines, folder, export_files=True)
    return rejected_with_text(upload_lines, parsed)


def rejected_with_text(upload_lines: DataFrame, parsed: DataFrame) -> DataFrame:
    rejected = parsed.where(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "export_id", "file_name", "reason"
    )
    text = stored_lines(upload_lines, rejected)
    return rejected.join(text, ["file_id", "line_no"]).select(
        "file_id", "line_no", "export_id", "file_name", "reason", "line"
    )


def _mapped_header(file_name: str) -> F.Column:
    lowered = F.transform("header", lambda h: F.replace(F.lower(h), F.lit(" "), F.lit("_")))
    if file_name != TRIPS_FILE:
        return lowered
    return F.transform(
        F.arrays_zip(F.col("header").alias("h"), lowered.alias("l")),
        lambda p: F.coalesce(
            *[F.when(p["h"] == raw, F.lit(name)) for raw, name in TRIP_HEADER_RENAMES.items()], p["l"]
        ),
    )


def shaped_rows(parsed: DataFrame, file_name: str, columns: list[str]) -> DataFrame:
    """Accepted lines of one export file type as rows with the given columns, by header name."""
    accepted = parsed.where((F.col("file_name") == file_name) & F.col("reason").isNull())
    mapped = accepted.withColumn("_names", _mapped_header(file_name))

    def value_of(name: str) -> F.Column:
        idx = F.array_position("_names", name).cast("int")
        return F.when(idx > 0, F.element_at("values", F.greatest(idx, F.lit(1)))).alias(name)

    return mapped.select("file_id", "line_no", "export_id", *[value_of(c) for c in columns])


def export_meta(exports: DataFrame) -> DataFrame:
    """export_id, account_id, exported_at of every export."""
    return exports.select("export_id", "account_id", F.col("delivered_at").alias("exported_at"))


def ingest_rows(parsed: DataFrame, exports: DataFrame, file_name: str, meta: DataFrame | None = None) -> DataFrame:
    """Rows shaped like the export table for ``file_name``, with account and delivery time.

    ``meta`` is :func:`export_meta` of ``exports``, for callers that shape
    several tables against the same exports.
    """
    if file_name == ORDER_FILE:
        columns = ORDER_COLUMNS
    elif file_name == NAMES_FILE:
        columns = NAME_COLUMNS
    else:
        columns = TRIP_COLUMNS
    rows = shaped_rows(parsed, file_name, columns)
    joined = rows.join(meta if meta is not None else export_meta(exports), "export_id", "left")
    tail = ["exported_at"] if file_name == ORDER_FILE else []
    return joined.select("file_id", "line_no", "account_id", "export_id", *columns, *tail)


