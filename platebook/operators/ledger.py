"""From order lines to orders.

An export repeats the price of an order on each of its lines, so spending is
summed over the *ledger*: one row per distinct (export, order id, price text,
calendar position). Deduplicating by order id alone, or summing lines, gives
wrong totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.functions.export_time import calendar_parts, wall_clock
from platebook.functions.money import amount

LEDGER_KEYS = ["export_id", "order_id", "order_price", "year", "month", "week", "iso_year"]


def with_wall_clock(lines: DataFrame, time_col: str = "order_time", name: str = "wall_clock") -> DataFrame:
    return lines.withColumn(name, wall_clock(time_col))


def order_ledger(lines: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """One row per distinct order, price text and calendar position of the wall clock.

    ``extra_keys`` carries columns that depend on the export only (such as
    ``account_id``). The distinct runs before the cast, so ``12.5`` and
    ``12.50`` stay two rows. Columns: export_id, order_id, order_price, year,
    month, week, iso_year, amount (decimal(18,4)).
    """
    parts = calendar_parts(wall_clock("order_time"))
    keyed = lines.select(
        *extra_keys,
        "export_id",
        "order_id",
        "order_price",
        *[parts[k].alias(k) for k in ("year", "month", "week", "iso_year")],
    )
    return keyed.distinct().withColumn("amount", amount("order_price"))


def order_times(lines: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """One row per (export, order): its earliest wall clock as ``order_local``.

    An order is dated when ``order_local`` is non-null.
    """
    return lines.groupBy(*extra_keys, "export_id", "order_id").agg(
        F.min(wall_clock("order_time")).alias("order_local")
    )
