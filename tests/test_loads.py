"""Appends, resumes, merges and replacements of the store."""

from collections import Counter

import pytest

from vintagekit.plans import loads, store
from vintagekit.plans.releases import ReleaseInputs
from vintagekit.sources.tables import Tables

FIGURES = ["year", "quarter", "organisation_id", "organisation_name", "headcount", "fte", "original"]


def rows_without_id(df):
    return Counter(tuple(r) for r in df.select(*FIGURES).collect())


def test_ingest_counts_match_the_load_summary(spark, sf0001):
    batch = loads.ingest_releases(spark, sf0001)
    got = Counter(tuple(r) for r in loads.summarise_load(batch).collect())
    want = Counter(tuple(r) for r in loads.load_summary(spark, sf0001).collect())
    assert got == want
    assert batch.select("id").distinct().count() == batch.count()


def test_upsert_twice_gives_the_same_table_apart_from_ids(spark, sf0001, tmp_path):
    first = loads.upsert_release_figures(spark, sf0001)
    t = Tables(spark, sf0001)
    inputs = ReleaseInputs.from_tables(spark, sf0001)
    batch = loads.batch_rows(inputs, inputs.violations(reload_check=False))
    second = loads.upsert_batch(first, batch, t.release_manifest)
    assert rows_without_id(first) == rows_without_id(second)
    key = ["organisation_name", "year", "quarter", "original"]
    batch_keys = batch.select(*key).distinct()
    assert first.join(batch_keys, key).groupBy(*key).count().filter("count > 1").count() == 0
    untouched = t.staff_figures.join(batch_keys, key, "left_anti")
    assert untouched.join(first, "id", "left_anti").count() == 0


def test_dedupe_is_idempotent_and_a_subset(spark, odd):
    f = Tables(spark, odd).staff_figures
    once = store.dedupe_figures(f)
    twice = store.dedupe_figures(once)
    assert sorted(r.id for r in once.collect()) == sorted(r.id for r in twice.collect())
    assert once.join(f, "id", "left_anti").count() == 0
