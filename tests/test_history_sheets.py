"""Collated sheets with different column orders line up by header name (rows made up here)."""

import pytest
from vintagekit.sources.tables import SCHEMAS


def test_name_lineage_with_a_range_that_ends_before_it_starts(spark, tmp_path):
    from vintagekit.plans.register import name_lineage
    # Made-up register: B's range ends before it starts, so it must not succeed itself.
    org = [("A", "N", "Agency", None, None, 2000, 1), ("B", "N", "Agency", 2025, 1, 2012, 2),
           ("C", "N", "Agency", 2050, 1, None, None), ("D", "Other", "Agency", None, None, None, None)]
    spark.createDataFrame(org, SCHEMAS["organisation"]).write.parquet(str(tmp_path / "organisation.parquet"))
    got = {r.id: (r.lineage_root, r.position) for r in name_lineage(spark, str(tmp_path)).collect()}
    assert got == {"A": ("A", 0), "B": ("A", 1), "C": ("A", 2), "D": ("D", 0)}
