"""Row ids, stored types, unions, boundaries and per-period counts on rows built here."""

import pytest
from pyspark.sql import functions as F

from vintagekit.operators.shaping import add_row_ids, boundary_rows, conform_schema, union_batches
from vintagekit.plans.store import count_period_rows
from vintagekit.sources.tables import FIGURES_SCHEMA, SCHEMAS


def test_keyed_ids_repeat_and_keep_nulls_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "b")], "x string, y string")
    first = [r.id for r in add_row_ids(df, key=["x", "y"]).collect()]
    again = [r.id for r in add_row_ids(df, key=["x", "y"]).collect()]
    assert first == again and len(set(first)) == 3
    assert all(len(i) == 36 and i.count("-") == 4 for i in first)
    fresh = add_row_ids(df).select("id").collect()
    assert len({r.id for r in fresh}) == 3


def test_conform_schema_casts_orders_and_rejects_long_text(spark):
    df = spark.createDataFrame([("Restated", "x", 2025, 4, None, "Name", 10, 9)],
                               "original string, id string, year int, quarter int, organisation_id string, "
                               "organisation_name string, headcount long, fte long")
    out = conform_schema(df, FIGURES_SCHEMA, {"organisation_name": 200})
    assert out.schema == FIGURES_SCHEMA
    long = df.withColumn("organisation_name", F.lit("n" * 201))
    with pytest.raises(Exception, match="longer than 200"):
        conform_schema(long, FIGURES_SCHEMA, {"organisation_name": 200}).collect()


def test_union_and_boundaries(spark):
    a = spark.createDataFrame([("r", 5, "first"), ("r", 9, "last")], "k string, i int, v string")
    b = spark.createDataFrame([("r", 7, "middle"), ("s", 1, "only")], "k string, i int, v string")
    u = union_batches(a, b)
    assert u.count() == 4
    got = {r.k: (r.first_v, r.last_v) for r in boundary_rows(u, "k", "i", "v").collect()}
    assert got == {"r": ("first", "last"), "s": ("only", "only")}


def test_count_period_rows_gives_zero_for_empty_quarters(spark):
    figures = spark.createDataFrame(
        [("1", 2026, 1, "o", "A", 1, 1, "Original"), ("2", 2025, 4, "o", "A", 1, 1, "Restated"),
         ("3", 2025, 4, None, "B", 1, 1, "Original")], SCHEMAS["staff_figures"])
    periods = spark.createDataFrame([(2026, 1), (2025, 4), (2024, 1)], "year int, quarter int")
    got = {(r.year, r.quarter): (r.n_rows, r.n_restated) for r in count_period_rows(figures, periods).collect()}
    assert got == {(2026, 1): (1, 0), (2025, 4): (2, 1), (2024, 1): (0, 0)}


def test_select_releases_and_promote_header(spark):
    from vintagekit.sources.grid import promote_header, select_releases
    manifest = spark.createDataFrame([("a", 0), ("b", 2), ("c", 1)], "release_id string, seq long")
    assert [r.release_id for r in select_releases(manifest, "last").collect()] == ["b"]
    assert select_releases(manifest).count() == 3
    grid = spark.createDataFrame([("s", 0, ["Year", "Name"]), ("s", 1, ["2024", "A"]), ("s", 2, ["2025", None])],
                                 "sheet_id string, row_idx int, cells array<string>")
    table = promote_header(grid, "sheet_id")
    assert table.columns == ["sheet_id", "row_idx", "Year", "Name"]
    assert sorted(tuple(r)[2:] for r in table.collect()) == [("2024", "A"), ("2025", None)]


def test_unresolved_names_can_cover_both_vintages_and_fail(spark):
    from vintagekit.operators import checks
    resolved = spark.createDataFrame([("r", "Original", "A", None), ("r", "Restated", "B", None),
                                      ("r", "Original", "C", "c")],
                                     "release_id string, original string, organisation_name string, organisation_id string")
    assert [r.detail for r in checks.unresolved(resolved).collect()] == ["A"]
    both = checks.unresolved(resolved, ("Original", "Restated"), severity="error").collect()
    assert sorted((r.detail, r.severity) for r in both) == [("A", "error"), ("B", "error")]
