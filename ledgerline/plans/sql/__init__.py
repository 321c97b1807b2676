"""Independent DuckDB statements of what some jobs return.

Each ``<job>.sql`` file computes the same result as the job of that name,
written directly over the raw source tables (registered as views under their
table names) and apart from the Spark code, so a shared mistake is unlikely.
The tests compare each job with its statement.
"""

from __future__ import annotations

from importlib import resources


def duckdb_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return dict(sorted(out.items()))
