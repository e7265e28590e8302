"""Each account's newest export, and the rows that belong to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def latest_export_per_account(
    lines: DataFrame, delivered_at: str = "exported_at"
) -> DataFrame:
    """``(account_id, export_id)`` of each account's newest export in ``lines``.

    Newest means the greatest ``delivered_at``, then the greatest export id.
    Two aggregations with map-side combine: first per export, then per account,
    so a huge account never sends its rows to one task.
    """
    per_export = lines.groupBy("account_id", "export_id").agg(
        F.max(delivered_at).alias("delivered_at")
    )
    return per_export.groupBy("account_id").agg(
        F.max(F.struct("delivered_at", "export_id"))["export_id"].alias("export_id")
    )


def latest_export_by_delivery(table: DataFrame, exports: DataFrame) -> DataFrame:
    """``(account_id, export_id)`` of each account's newest export present in ``table``.

    Newest by ``data_exports.delivered_at``, then export id.
    """
    present = table.select("account_id", "export_id").distinct()
    dated = present.join(
        exports.select("export_id", "delivered_at"), "export_id", "left"
    )
    return dated.groupBy("account_id").agg(
        F.max(F.struct("delivered_at", "export_id"))["export_id"].alias("export_id")
    )


def rows_of_latest_exports(
    table: DataFrame, exports: DataFrame | None = None
) -> DataFrame:
    """Rows of ``table`` that belong to their account's newest export.

    Without ``exports`` the order is taken from the table's own
    ``exported_at``; with it, from ``data_exports.delivered_at``.
    """
    latest = (
        latest_export_per_account(table)
        if exports is None
        else latest_export_by_delivery(table, exports)
    )
    return table.join(latest, ["account_id", "export_id"], "left_semi")
