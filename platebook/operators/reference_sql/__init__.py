"""DuckDB SQL stating what some analyses return, one ``<analysis>.sql`` file each.

The SQL reads the export tables registered as views under their table names
(``eats_order_details``, ``eats_restaurant_names``, ``trips_data``,
``data_exports``, ``stop_words``, ``exchange_rates``). It is a second, independent statement of
each result, used to test the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Analysis name -> DuckDB SQL."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
