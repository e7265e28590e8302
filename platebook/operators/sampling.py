"""Uniform samples of orders for spot checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.operators.joins import rows_of_latest_exports
from platebook.operators.ranking import top_n_per_group


def sampled_orders_per_account(lines: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    """account_id, export_id, order_id: up to ``k`` orders per account from its newest export.

    Each order gets a seeded 64-bit hash as its random key and the ``k``
    smallest keys win, which draws every ``k``-subset with equal chance. The
    per-group limit runs before the shuffle, so a large account sends at most
    ``k`` orders per task.
    """
    latest = rows_of_latest_exports(lines)
    orders = latest.select("account_id", "export_id", "order_id").distinct()
    keyed = orders.withColumn("_key", F.xxhash64(F.lit(seed), "order_id"))
    sample = top_n_per_group(keyed, ["account_id"], [F.asc("_key"), F.asc("order_id")], k, "_rank")
    return sample.select("account_id", "export_id", "order_id")
