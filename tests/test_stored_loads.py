"""Loads build on what earlier loads stored, and ranges and chains that have no end. Rows are made up."""

import os

from vintagekit.functions import parse_period
from vintagekit.operators.chains import follow_pointers
from vintagekit.plans import loads
from vintagekit.plans.register import _overlap_pairs
from vintagekit.plans.releases import ReleaseInputs
from vintagekit.streaming.figures import stream_period_counts


def test_cycles_of_any_length_have_no_root(spark):
    edges = [("a", "b"), ("b", "a"), ("c", "d"), ("d", "e"), ("e", "c"), ("x", "a"), ("s", "s"), ("t", "s"), ("u", None)]
    rows = follow_pointers(spark.createDataFrame(edges, "node string, parent string")).collect()
    assert {r.node: (r.root, r.steps) for r in rows} == {**dict.fromkeys("abcdex", (None, None)), "s": ("s", 0), "t": ("s", 1), "u": ("u", 0)}


def test_backwards_ranges_overlap_nothing(spark):
    df = spark.createDataFrame([("g", 1, 10), ("g", 8, 3), ("g", 9, 12)], "k string, start_period int, end_period int")
    assert [(r.l_start_period, r.r_start_period) for r in _overlap_pairs(df, "k", ["start_period"]).collect()] == [(1, 9)]


def test_period_labels_need_one_space(spark):
    df = spark.createDataFrame([("2026Q1",), ("Q12026",), ("2026  Q1",), ("2026 Q1",), (" q1 2026 ",)], "label string")
    assert [r.p.year for r in df.select(parse_period("label").alias("p")).collect()] == [None, None, None, 2026, 2026]
