"""Every job that has a DuckDB statement beside it, found by name in the plan modules."""

from __future__ import annotations

from importlib import resources

from vintagekit.plans import (
     loads, expected_sql, store,
)


def sql_names() -> list[str]:
    files = resources.files("vintagekit.plans").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))


def statement(name: str) -> str:
    return expected_sql(name)
