"""Column functions on small rows built here, odd rows included."""

from pyspark.sql import functions as F

from vintagekit.functions import (
    add_iteration_suffix, apply_replacements, flag_yes_no, map_values, name_normal_form,
    nullify_markers, override_by_key, parse_period, period_index, period_quarter, period_year,
    remove_qualifiers, replace_sentinel, strip_footnote, strip_iteration_suffix, strip_text,
    to_int_truncated, validity_bounds,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_strip_text_removes_unicode_whitespace(spark):
    assert one(spark, strip_text, "\t Alpha Office 　") == "Alpha Office"
    assert one(spark, strip_text, "  inner  space ") == "inner  space"
    assert one(spark, strip_text, None) is None


def test_strip_footnote_takes_one_digit_run(spark):
    assert one(spark, strip_footnote, "Alpha Office 2") == "Alpha Office"
    assert one(spark, strip_footnote, "Alpha Office 3,4") == "Alpha Office 3,"
    assert one(spark, strip_footnote, "Beta 12") == "Beta"
    assert one(spark, strip_footnote, "No footnote") == "No footnote"


def test_qualifiers_and_replacements_cascade_in_order(spark):
    df = spark.createDataFrame(
        [("Beta Department (excluding agencies)", ["(excluding agencies)", "zzz"],
          [("Beta", "Gamma"), ("Gamma Department", "G Dept")])],
        "name string, q array<string>, r array<struct<old:string,new:string>>")
    out = df.select(apply_replacements(remove_qualifiers("name", F.col("q")), F.col("r")).alias("x")).first()
    assert out["x"] == "G Dept"


def test_replacements_are_literal_and_case_sensitive(spark):
    df = spark.createDataFrame([("a.b A.B", [("a.b", "x")])], "name string, r array<struct<old:string,new:string>>")
    assert df.select(apply_replacements("name", F.col("r"))).first()[0] == "x A.B"


def test_empty_rule_lists_keep_the_name(spark):
    df = spark.createDataFrame([("Name", [], [])], "name string, q array<string>, r array<struct<old:string,new:string>>")
    assert df.select(apply_replacements(remove_qualifiers("name", F.col("q")), F.col("r"))).first()[0] == "Name"


def test_iteration_suffix_is_removed_anywhere(spark):
    assert one(spark, strip_iteration_suffix, "Culture Office - 2017 iteration") == "Culture Office"
    assert one(spark, strip_iteration_suffix, "A -2018 iteration B") == "AB"


def test_parse_period_formats(spark):
    cases = {
        "2026 Q1": (2026, 1), "Q1 2026": (2026, 1), "q3 2025": (2025, 3), "March 2026": (2026, 1),
        "Mar 2026": (2026, 1), "September 2025": (2025, 3), "Dec 2025": (2025, 4),
        "2026-06-30": (2026, 2), " 2025 Q4\t": (2025, 4),
        "Quarter 1, 2026": (None, None), "2026-02-30": (None, None), "Spring 2026": (None, None),
        None: (None, None),
    }
    rows = spark.createDataFrame([(k,) for k in cases], "v string").select(
        "v", parse_period("v").alias("p")).collect()
    for r in rows:
        assert (r["p"]["year"], r["p"]["quarter"]) == cases[r["v"]], r["v"]


def test_period_arithmetic_round_trips(spark):
    df = spark.createDataFrame([(2020, 4), (1990, 1), (2026, 2)], "y int, q int")
    out = df.select(period_index("y", "q").alias("p")).select(
        "p", period_year("p").alias("y"), period_quarter("p").alias("q")).collect()
    assert [(r.p, r.y, r.q) for r in out] == [(8084, 2020, 4), (7961, 1990, 1), (8106, 2026, 2)]


def test_validity_bounds_open_on_any_null_part(spark):
    df = spark.createDataFrame([(2018, None, 2021, 3), (None, None, None, None)], "a int, b int, c int, d int")
    s, e = validity_bounds("a", "b", "c", "d")
    assert [tuple(r) for r in df.select(s, e).collect()] == [(0, 8087), (0, 2147483647)]


def test_to_int_truncates_toward_zero(spark):
    df = spark.createDataFrame([("120",), ("120.0",), ("119.5",), ("-3.7",), ("..",), (None,), ("9e99",)], "v string")
    assert [r[0] for r in df.select(to_int_truncated("v")).collect()] == [120, 120, 119, -3, None, None, None]


def test_nullify_markers_exact_match(spark):
    df = spark.createDataFrame([("..",), ("-",), ("N/A",), ("x",), ("",), (" ..",)], "v string")
    out = [r[0] for r in df.select(nullify_markers("v", [".."])).collect()]
    assert out == [None, "-", None, "x", None, " .."]


def test_labels(spark):
    df = spark.createDataFrame([("Total employment", 1, "Indeterminate", "B"), ("Other", None, "X", "B")],
                               "name string, flag int, latest string, fallback string")
    out = df.select(
        override_by_key("name", [("Total employment", "TE")], F.lit("default")).alias("o"),
        flag_yes_no("flag").alias("f"),
        replace_sentinel("latest", "Indeterminate", "fallback").alias("s"),
        map_values("name", {"Other": "Mapped"}).alias("m")).collect()
    assert [tuple(r) for r in out] == [("TE", "Y", "B", "Total employment"), ("default", "N", "X", "Mapped")]


def test_iteration_rules_leave_gap_years(spark):
    rules = [("Culture", None, 2017, " - 2017 iteration"), ("Culture", 2023, None, " - 2023 iteration")]
    df = spark.createDataFrame([("Culture", 2010), ("Culture", 2020), ("Culture", 2024), ("Other", 2010)],
                               "n string, y int")
    out = [r[0] for r in df.select(add_iteration_suffix("n", "y", rules)).collect()]
    assert out == ["Culture - 2017 iteration", "Culture", "Culture - 2023 iteration", "Other"]


def test_name_normal_form(spark):
    assert one(spark, name_normal_form, " Ministry  of Housing &  Things 3 ") == "ministry of housing and things"
