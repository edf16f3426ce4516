"""The clinical model: dimensions, facts, reports, warehouse loads and analytics.

Some queries come with a DuckDB statement of their result in ``sql/`` (one
file per query, over the raw tables as views named after them); tests
compare each job with its statement.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The SQL statement of the result of query ``name``."""
    return resources.files("wardhouse.plans").joinpath("sql", f"{name}.sql").read_text()
