"""Text functions against plain-Python statements of the same rules, on generated strings."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vintagekit.functions import (
    apply_replacements, name_normal_form, parse_period, remove_qualifiers, strip_footnote, strip_text,
)

WS = " \t\n  　"
ALPHABET = WS + "abAB&-,()0123456789"
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
texts = st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=50, max_size=120)


def py_strip(s):
    return s.strip(WS)


def py_footnote(s):
    return py_strip(re.sub(r"[" + WS + r"]*\d+$", "", s))


def py_normal(s):
    s = py_strip(re.sub(r"[" + WS + r"]+", " ", s)).replace("&", "and")
    return py_strip(re.sub(r"\d+$", "", s)).lower()


def evaluate(spark, values, *exprs):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return df.select("v", *[e(F.col("v")).alias(f"r{i}") for i, e in enumerate(exprs)]).collect()


@SETTINGS
@given(texts)
def test_strip_footnote_and_normal_form_match_python(spark, values):
    for row in evaluate(spark, values, strip_text, lambda c: strip_footnote(strip_text(c)), name_normal_form):
        assert row.r0 == py_strip(row.v), repr(row.v)
        assert row.r1 == py_footnote(py_strip(row.v)), repr(row.v)
        assert row.r2 == py_normal(row.v), repr(row.v)


@SETTINGS
@given(texts, st.lists(st.text(alphabet="ab&( )", min_size=1, max_size=3), max_size=3),
       st.lists(st.tuples(st.text(alphabet="ab&", min_size=1, max_size=2), st.text(alphabet="xyab", max_size=2)), max_size=3))
def test_rules_apply_in_order_like_python(spark, values, qualifiers, pairs):
    def py_clean(s):
        for q in qualifiers:
            s = py_strip(s.replace(q, ""))
        for old, new in pairs:
            s = py_strip(s.replace(old, new))
        return s
    df = spark.createDataFrame([(v, qualifiers, pairs) for v in values],
                               "v string, q array<string>, r array<struct<old:string,new:string>>")
    out = df.select("v", apply_replacements(remove_qualifiers("v", F.col("q")), F.col("r")).alias("c")).collect()
    for row in out:
        assert row.c == py_clean(row.v), repr(row.v)


MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december"]


@SETTINGS
@given(st.lists(st.tuples(st.integers(1990, 2030), st.integers(1, 12), st.integers(0, 4)), min_size=30, max_size=60))
def test_period_labels_parse_to_their_quarter(spark, items):
    labels, expected = [], []
    for year, month, form in items:
        q = (month - 1) // 3 + 1
        label = [f"{year} Q{q}", f"q{q} {year}", f"{MONTHS[month - 1].title()} {year}",
                 f"{MONTHS[month - 1][:3].upper()} {year}", f"{year}-{month:02d}-01"][form]
        labels.append(label)
        expected.append((year, q))
    rows = spark.createDataFrame([(x,) for x in labels], "v string").select("v", parse_period("v").alias("p")).collect()
    assert [(r.p.year, r.p.quarter) for r in rows] == expected
