"""Field-level checks for delimited text lines (RFC 4180 quoting).

The values themselves are read by Spark's CSV reader; these expressions give
what the reader does not report: whether a quoted field is left open at the
end of the line, and how many fields the line has.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"


def _field_regexes(sep: str) -> tuple[str, str]:
    s = re.escape(sep)
    quoted = f'"(?:[^"]|""){{0,}}+"(?:[^{s}"][^{s}]*+)?'
    plain = f'(?:[^{s}"][^{s}]*+)?'
    field = f"(?:{quoted}|{plain})"
    whole_line = f"^{field}(?:{s}{field})*+\\z"
    quoted_at_field_start = f'(^|{s})"(?:[^"]|""){{0,}}+"'
    return whole_line, quoted_at_field_start


def unclosed_quote(line: Column, sep: str = ",") -> Column:
    """True when a field opened with a double quote is still open at line end."""
    whole_line, _ = _field_regexes(sep)
    return ~line.rlike(whole_line)


def field_count(line: Column, sep: str = ",") -> Column:
    """Number of fields: separators outside quoted fields, plus one."""
    _, quoted = _field_regexes(sep)
    unquoted = F.regexp_replace(line, quoted, "$1")
    return F.size(F.split(unquoted, re.escape(sep), -1))


def split_fields(line: Column, sep: str = ",") -> Column:
    """Field texts of a well-quoted line: quotes removed, doubled quotes undone.

    Used for header lines, whose names become column names.
    """
    s = re.escape(sep)
    # Each field is matched together with the separator before it, so no
    # match is empty; the line gets one separator in front for its first field.
    raw = F.regexp_extract_all(
        F.concat(F.lit(sep), line), F.lit(f'{s}("(?:[^"]|""){{0,}}+"[^{s}]*+|[^{s}]*+)'), 1
    )
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.concat(
                F.replace(F.regexp_extract(f, r'^"((?:[^"]|"")*+)"', 1), F.lit('""'), F.lit('"')),
                F.regexp_extract(f, r'^"(?:[^"]|"")*+"(.*)$', 1),
            ),
        ).otherwise(f),
    )
