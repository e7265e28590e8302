"""Order prices as written in exports, turned into exact amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain amount: optional sign, digits, optionally a point and more digits.
PLAIN_AMOUNT_REGEX = r"^[+-]?[0-9]+(?:\.[0-9]+)?\z"

AMOUNT_TYPE = "decimal(18,4)"
"""Exact type of a single order amount."""

MONEY_TYPE = "decimal(38,2)"
"""Type of reported money: sums rounded half-up to cents."""


def strip_white(c: Column) -> Column:
    """The text without leading or trailing white space."""
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def amount(price: str | Column) -> Column:
    """Exact amount of a price text, NULL unless it is a plain decimal.

    ``12,50``, ``€12.50`` and the empty string give NULL, so they add nothing
    to sums (they are still orders).
    """
    c = F.col(price) if isinstance(price, str) else price
    text = strip_white(c)
    return F.when(text.rlike(PLAIN_AMOUNT_REGEX), text.try_cast(AMOUNT_TYPE))


def money(total: Column) -> Column:
    """Round an exact sum half-up to 2 places and type it as money."""
    return F.round(total, 2).cast(MONEY_TYPE)


def percent_change(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous * 100`` rounded half-up to 2 places.

    Rounded once, on exact decimals: the hundredths of a percent are the
    integer part of the exact quotient plus one half. NULL when the base is
    NULL or zero.
    """
    base = F.when(previous != 0, previous)
    change = current - base
    hundredths = F.call_function("div", F.abs(change) * 20000 + F.abs(base), F.abs(base) * 2)
    return F.signum(change) * F.signum(base) * hundredths / 100
