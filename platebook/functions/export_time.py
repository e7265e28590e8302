"""Export time text such as ``2021-01-01 00:30:00 +0200 UTC``.

The text carries the local wall clock, then the offset that turns it into UTC,
then a literal ``UTC``. Calendar parts and hours come from the wall clock as
written; durations come from the instant. Anything not in exactly this layout,
or naming a date that does not exist, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text layout: date, time with hours 00-23, signed +HHMM offset, " UTC".
EXPORT_TIME_REGEX = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] "
    r"[+-][0-9]{2}[0-5][0-9] UTC\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_export_time(c: str | Column) -> Column:
    """True when the text has the export-time layout (calendar validity aside)."""
    return F.coalesce(_col(c).rlike(EXPORT_TIME_REGEX), F.lit(False))


def wall_clock(c: str | Column) -> Column:
    """Local date-time as written, as ``timestamp_ntz``; NULL when invalid."""
    c = _col(c)
    return F.when(is_export_time(c), F.substring(c, 1, 19).try_cast("timestamp_ntz"))


def _signed_offset_minutes(c: Column) -> Column:
    magnitude = F.substring(c, 22, 2).cast("int") * 60 + F.substring(c, 24, 2).cast("int")
    return F.when(F.substring(c, 21, 1) == "-", -magnitude).otherwise(magnitude)


def offset_minutes(c: str | Column) -> Column:
    """Signed offset in minutes; NULL when the text is not a valid export time."""
    c = _col(c)
    return F.when(wall_clock(c).isNotNull(), _signed_offset_minutes(c))


def instant_micros(c: str | Column) -> Column:
    """Epoch microseconds of :func:`instant`, for exact duration arithmetic.

    The wall clock is read as if it were UTC and the offset is subtracted,
    so the result never depends on the session time zone.
    """
    c = _col(c)
    wall_as_utc = F.try_to_timestamp(
        F.concat(F.substring(c, 1, 19), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")
    )
    return F.when(
        wall_clock(c).isNotNull(),
        F.unix_micros(wall_as_utc) - _signed_offset_minutes(c).cast("long") * F.lit(60_000_000),
    )


def instant(c: str | Column) -> Column:
    """UTC instant (``timestamp``): the wall clock minus the offset."""
    return F.timestamp_micros(instant_micros(c))


def whole_minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from the ``start`` instant to the ``end`` instant.

    Truncated toward zero and negatives kept, so -90 seconds gives -1. NULL
    when either text is not a valid export time.
    """
    diff = instant_micros(end) - instant_micros(start)
    # Integral ``div`` on longs truncates toward zero, like int() of a fractional minute.
    return F.call_function("div", diff, F.lit(60_000_000).cast("long"))


def calendar_parts(wall: Column) -> dict[str, Column]:
    """Calendar year, month, ISO week and ISO week-year of a wall clock."""
    day = F.to_date(wall)
    return {
        "year": F.year(day),
        "month": F.month(day),
        "week": F.weekofyear(day),
        "iso_year": F.extract(F.lit("YEAROFWEEK"), day).cast("int"),
    }


DAYPART_LABELS = ["morning: 06-12h", "afternoon: 12-18h", "evening: 18-00h", "night: 00-06h"]
"""The four six-hour bands of the local clock, in display order."""


def daypart(hour: Column) -> Column:
    """Band label for an hour 0-23; NULL hour gives NULL (no band)."""
    return (
        F.when(hour.between(6, 11), F.lit(DAYPART_LABELS[0]))
        .when(hour.between(12, 17), F.lit(DAYPART_LABELS[1]))
        .when(hour.between(18, 23), F.lit(DAYPART_LABELS[2]))
        .when(hour.between(0, 5), F.lit(DAYPART_LABELS[3]))
    )
