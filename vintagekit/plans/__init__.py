"""Named jobs. Each public job takes ``(spark, tables_dir)`` and returns a DataFrame; the
DataFrame-level functions they compose are importable on their own for other inputs."""

from importlib import resources


def expected_sql(name: str) -> str:
    """Text of the DuckDB statement ``<name>.sql`` kept beside the jobs as an independent
    statement of what the job of that name returns (used by the test suite)."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
