"""Declared schemas of the stored tables, and a reader that applies them.

Tables are read with a fixed schema rather than inferred, so a malformed file fails at the scan
instead of changing types downstream. Column selection and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, ByteType, IntegerType, LongType, ShortType, StringType, StructField, StructType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


STR = StringType()

FIGURES_SCHEMA = _s(
    ("id", STR), ("year", ShortType()), ("quarter", ByteType()), ("organisation_id", STR),
    ("organisation_name", STR), ("headcount", IntegerType()), ("fte", IntegerType()),
    ("original", STR),
)

SCHEMAS: dict[str, StructType] = {
    "staff_figures": FIGURES_SCHEMA,
    "organisation": _s(
        ("id", STR), ("name", STR), ("type", STR), ("start_year", ShortType()),
        ("start_quarter", ByteType()), ("end_year", ShortType()), ("end_quarter", ByteType()),
    ),
    "group_membership": _s(
        ("organisation_id", STR), ("organisation_name", STR), ("departmental_group_id", STR),
        ("departmental_group_name", STR), ("departmental_group_short_name", STR),
        ("start_year", ShortType()), ("start_quarter", ByteType()), ("end_year", ShortType()),
        ("end_quarter", ByteType()),
    ),
    "core_department": _s(("organisation_id", STR), ("is_core_department", IntegerType())),
    "organisation_latest": _s(
        ("organisation_id", STR), ("latest_organisation_name", STR),
        ("latest_organisation_short_name", STR), ("latest_determinate_organisation_name", STR),
        ("latest_determinate_organisation_short_name", STR),
    ),
    "release_manifest": _s(
        ("release_id", STR), ("seq", LongType()), ("year", IntegerType()), ("quarter", IntegerType()),
        ("source_file", STR), ("sheet_name", STR), ("expected_title", STR), ("first_heading", STR),
        ("na_values", ArrayType(STR)),
        ("replacements", ArrayType(_s(("old", STR), ("new", STR)))),
        ("qualifiers", ArrayType(STR)),
    ),
    "release_workbooks": _s(("source_file", STR), ("content", BinaryType())),
    "release_grid": _s(("release_id", STR), ("row_idx", IntegerType()), ("cells", ArrayType(STR))),
    "history_cells": _s(("sheet_id", STR), ("row_idx", IntegerType()), ("cells", ArrayType(STR))),
}

SCHEMAS["workbook_manifest"] = SCHEMAS["release_manifest"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the tables of one folder: ``Tables(spark, d).staff_figures``.

    Tables kept elsewhere are given by keyword, as a DataFrame or as the name of a catalog table:
    ``Tables(spark, d, staff_figures="statistics.staff_figures")``. Every job that takes a folder of
    tables takes such an object in its place.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | Tables, **elsewhere: DataFrame | str):
        unknown = set(elsewhere) - set(SCHEMAS)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        if isinstance(tables_dir, Tables):
            tables_dir, elsewhere = tables_dir.tables_dir, {**tables_dir.elsewhere, **elsewhere}
        self.spark = spark
        self.tables_dir = tables_dir
        self.elsewhere = elsewhere

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            given = self.elsewhere.get(name)
            if given is None:
                return read_table(self.spark, self.tables_dir, name)
            rows = self.spark.table(given) if isinstance(given, str) else given
            return rows.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
        raise AttributeError(name)
