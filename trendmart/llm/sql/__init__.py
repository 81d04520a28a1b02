"""Brute-force DuckDB SQL reference implementations of the corpus queries, using views named after the tables."""

from __future__ import annotations

from importlib.resources import files


def get_statement(name: str) -> str:
    """Return the SQL statement for the function ``name`` in :mod:`trendmart.llm.queries`."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
