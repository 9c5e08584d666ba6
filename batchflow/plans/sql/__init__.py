"""Reference SQL (DuckDB dialect) stating what a query returns, one file per
query, over the tables registered as views under their own names.  Tests run
each statement and compare its rows with the Spark query of the same name."""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """``{query name: SQL}`` for every ``<name>.sql`` file in this folder."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
