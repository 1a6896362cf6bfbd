"""The worked example end to end: one release loaded onto a one-row store, then reported."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests import worked_example as wx
from vintagekit.plans import loads, releases


@pytest.fixture(scope="module")
def example(spark):
    return wx.write_tables(spark, tempfile.mkdtemp(prefix="example-"))


def violations_of(spark, folder):
    return sorted((r.check, r.severity, r.detail) for r in releases.validate_releases(spark, folder).collect())


def test_release_gives_twelve_figures_and_one_warning(spark, example):
    assert violations_of(spark, example) == [("unresolved", "warning", "Unlisted Body")]
    batch = loads.ingest_releases(spark, example)
    rows = {(r.organisation_name, r.original): (r.organisation_id, r.year, r.quarter, r.headcount, r.fte)
            for r in batch.collect()}
    assert len(rows) == 12 and batch.count() == 12
    assert rows[("Alpha Office", "Original")] == ("a", 2026, 1, 100, 90)
    assert rows[("Beta Department", "Restated")] == ("b", 2025, 4, 210, 190)
    assert rows[(wx.HOUSING, "Original")] == ("h2", 2026, 1, 300, 280)
    assert rows[("New Agency", "Original")] == ("n", 2026, 1, 40, None)
    assert rows[("New Agency", "Restated")] == (None, 2025, 4, None, None)
    assert rows[("Unlisted Body", "Original")][0] is None
    assert ("Closed Agency", "Original") not in rows
    assert batch.select("id").distinct().count() == 12


EXPECTED_EXPORT = [
    (2025, 4, "Alpha Office", "Agency", "BD", "N", "Non-civil service", "Indeterminate", "Restated", 98, 88),
    (2025, 4, "Beta Department", "Department", "BD", "Y", "Indeterminate", "Indeterminate", "Restated", 210, 190),
    (2025, 4, "HOUSING", "Department", "HD", "Y", "HOUSING", "HD", "Restated", 290, 270),
    (2025, 4, "New Agency", None, None, "N", None, None, "Restated", None, None),
    (2025, 4, "Total employment", "Reporting total", "Total employment", "N", "Total employment",
     "Total employment", "Restated", 638, 583),
    (2026, 1, "Alpha Office", "Agency", "HD", "N", "Non-civil service", "HD", "Original", 100, 90),
    (2026, 1, "Beta Department", "Department", "BD", "Y", "Indeterminate", "Indeterminate", "Original", 200, 180),
    (2026, 1, "HOUSING", "Department", "HD", "Y", "HOUSING", "HD", "Original", 300, 280),
    (2026, 1, "New Agency", None, None, "N", None, None, "Original", 40, None),
    (2026, 1, "Total employment", "Reporting total", "Total employment", "N", "Total employment",
     "Total employment", "Original", 650, 560),
    (2026, 1, "Unlisted Body", None, None, "N", None, None, "Original", 10, 10),
]


VARIANTS = [
    ({"grid": wx.grid_with([((0, 0), "Something else")])}, ("title", "Something else")),
    ({"grid": wx.grid_with([((5, 0), "Other heading")])}, ("first_heading", "Other heading")),
    ({"manifest": [wx.manifest_row(quarter=2)]}, ("release_period", "2026 Q1")),
    ({"grid": wx.grid_with([((3, 5), "FTE")])}, ("column_headers", "cell 5: FTE")),
    ({"grid": wx.grid_with([((3, 0), "Organisation")])}, ("first_data_row", "3")),
    ({"grid": wx.grid_with(drop=[14])}, ("last_data_row", "Unlisted Body")),
    ({"manifest": [wx.manifest_row(na_values=["..", "-"])]}, ("unused_marker", "-")),
    ({"manifest": [wx.manifest_row(na_values=["..", "N/A"])],
      "grid": wx.grid_with([((11, 3), "N/A")])}, ("unused_marker", "N/A")),
    ({"manifest": [wx.manifest_row(qualifiers=["(without branches)", "(without depots)"])]},
     ("unused_qualifier", "(without depots)")),
    ({"manifest": [wx.manifest_row(replacements=[{"old": HOUSING_OLD, "new": "H"} for HOUSING_OLD in
                                                 ["Nowhere Agency"]])]},
     ("unused_replacement", "Nowhere Agency")),
    ({"grid": wx.grid_with([((9, 0), "B" * 201)])}, ("name_too_long", "9")),
    ({"manifest": [wx.manifest_row(), wx.manifest_row(release_id="r2", seq=1)]}, ("missing_sheet", "")),
]


@pytest.mark.parametrize("changes,expected", VARIANTS, ids=[v[1][0] for v in VARIANTS])
def test_failing_variant_reports_its_check(spark, changes, expected):
    folder = wx.write_tables(spark, tempfile.mkdtemp(prefix="variant-"), **changes)
    found = [(c, d) for c, s, d in violations_of(spark, folder) if s == "error"]
    assert expected in found


def test_measures_check_fires_on_figures_with_no_measures(spark, example):
    from vintagekit.operators import checks
    figures = releases.ReleaseInputs.from_tables(spark, example).figures
    as_original = figures.filter(F.col("original") == "Restated").withColumn("original", F.lit("Original"))
    found = [r.detail for r in checks.measures(as_original).collect()]
    assert found == ["New Agency"]
