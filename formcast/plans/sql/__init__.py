"""DuckDB SQL that states the result of a query, one ``<query>.sql`` file each.

The SQL reads views named like the input tables (``activities``,
``checkin_store`` ...) and serves as an independent oracle in the tests: it
writes the exponentially weighted means as a plain recurrence, not the
closed form the Spark jobs use.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """``{query name: SQL text}`` for every SQL file in this package."""
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
