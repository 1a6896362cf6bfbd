"""The quarterly cycle, late ids, group changes and the sheet's names. Rows are made up."""

from collections import Counter

from pyspark.sql import functions as F
from vintagekit.plans.loads import ingest_releases, refresh_report, upsert_release_figures
from vintagekit.plans.store import fill_missing_ids, reresolve_stored_figures
from vintagekit.plans.upkeep import correct_and_report, figure_changes, report_changes, withdraw_release
from vintagekit.sources.tables import FIGURES_SCHEMA, SCHEMAS, Tables


def test_missing_ids_are_filled_and_known_ones_kept(spark):
    register = spark.createDataFrame([("n1", "New", None, 2001, None, None, None), ("t1", "Twice", None, None, None, None, None),
                                      ("t2", "Twice", None, None, None, None, None)], "id string, name string, type string, start_year int, start_quarter int, end_year int, end_quarter int")
    register = register.withColumn("start_quarter", F.when(F.col("start_year").isNotNull(), 1))
    rows = [("1", 2001, 1, None, "New"), ("2", 2000, 4, None, "New"), ("3", 2001, 1, "old", "New"), ("4", 2001, 1, None, "Twice"), ("5", 2001, 1, None, None)]
    figures = spark.createDataFrame([(*r, 1, 1, "Original") for r in rows], FIGURES_SCHEMA)
    once = fill_missing_ids(figures, register).drop("was_missing")
    want = {"1": "n1", "2": None, "3": "old", "4": None, "5": None}
    assert {r.id: r.organisation_id for r in once.collect()} == want
    assert {r.id: r.organisation_id for r in fill_missing_ids(once, register).collect()} == want


def reused_names(spark):
    """A typed sheet with two iterations of one body, and the store's tables with the body's plain name."""
    sheet = spark.createDataFrame([
        (2000, 1, "Body - 2000 iteration", "Original", 5, "Body - 2005 iteration"), (2001, 4, "Body - 2000 iteration", "Original", 5, None),
        (2005, 1, "Body - 2005 iteration", "Original", 7, "Body - 2005 iteration"), (2005, 1, "Body", "Original", 1, None),
        (2006, 1, "Body - 2005 iteration", "Original", 3, None)],
        "year smallint, quarter tinyint, organisation string, original string, headcount int, latest_organisation string")
    stored = [(2000, 1, "a", "Body", 5), (2001, 2, "a", "Body", 5), (2003, 1, "a", "Body", 5), (2005, 1, "b", "Body", 8), (2006, 1, None, "Body - 2005 iteration", 3)]
    rows = {"staff_figures": [(str(i), y, q, o, n, h, h, "Original") for i, (y, q, o, n, h) in enumerate(stored)],
            "organisation": [(o, "Body", "Agency", None, None, None, None) for o in "ab"], "group_membership": [], "core_department": [],
            "organisation_latest": [("a", "Indeterminate", None, "Body", None), ("b", "Non-civil service", None, None, None)]}
    return sheet, Tables(spark, "", **{n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()})


def figures(df):
    return Counter(tuple(r) for r in df.drop("id").collect())


def test_changed_and_added_figures(spark):
    old = [("1", 2001, 1, "a", "A", 5, 5, "Original"), ("2", 2001, 1, None, "N", 1, None, "Original"), ("3", 2001, 1, "b", "B", 1, 1, "Original")]
    new = [("4", 2001, 1, "a", "A", 6, 5, "Restated"), ("5", 2001, 1, None, "M", 1, 1, "Original"), ("6", 2001, 1, None, "N", None, None, "Original")]
    before = spark.createDataFrame(old, FIGURES_SCHEMA)
    found = figure_changes(before, before.unionByName(spark.createDataFrame(new, FIGURES_SCHEMA)))
    assert {tuple(r) for r in found.collect()} == {("changed", "a", "A", 2001, 1, "Original", "Restated", 5, 6, 5, 5),
                                                  ("added", None, "M", 2001, 1, None, "Original", None, 1, None, 1)}
