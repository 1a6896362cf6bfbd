"""Tables of findings that jobs write beside their results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a report table (violations, counts) to a new path and return it read back; an
    existing path is an error, never overwritten."""
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)
