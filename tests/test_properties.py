"""Properties of the operators on generated rows (ids, names and figures are made up)."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from vintagekit.operators.temporal import resolve_entity_ids
from vintagekit.operators.vintages import prefer_vintage, unpivot_vintages
from vintagekit.sources.tables import SCHEMAS

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

figure = st.tuples(
    st.sampled_from(["o1", "o2", "o3", None]), st.sampled_from(["A", "B", "B ", "C"]),
    st.integers(2024, 2025), st.integers(1, 4), st.one_of(st.none(), st.integers(0, 500)),
    st.one_of(st.none(), st.integers(0, 500)), st.sampled_from(["Original", "Restated", "Other"]))


def figures_df(spark, rows):
    data = [(f"id{i:04d}", y, q, o, n, h, f, v) for i, (o, n, y, q, h, f, v) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["staff_figures"])


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(st.lists(figure, min_size=1, max_size=40), st.integers(1, 5))
def test_prefer_vintage_is_idempotent_and_partition_free(spark, data, parts):
    df = figures_df(spark, data)
    for mode in ("collapse", "by_name"):
        once = prefer_vintage(df, mode)
        assert rows(prefer_vintage(once, mode)) == rows(once)
        assert rows(prefer_vintage(df.repartition(parts), mode)) == rows(once)
        keys = ["organisation_id", "year", "quarter"] + ([] if mode == "collapse" else ["organisation_name"])
        if mode == "collapse":
            assert once.groupBy("organisation_id", "year", "quarter").count().filter("count > 1").count() == 0
        restated = df.filter(F.col("original") == "Restated").select(*keys[:3]).distinct()
        kept = once.join(restated, keys[:3], "left_semi") if mode == "collapse" else None
        if kept is not None:
            assert kept.filter(F.col("original") != "Restated").count() == 0


@SETTINGS
@given(st.lists(figure, min_size=0, max_size=30))
def test_unpivot_doubles_and_resolution_keeps_rows(spark, data):
    df = figures_df(spark, data).select(
        F.lit("r").alias("release_id"), F.monotonically_increasing_id().alias("row_idx"),
        "organisation_name", F.col("headcount").alias("new_headcount"), F.col("fte").alias("new_fte"),
        F.col("fte").alias("prev_headcount"), F.col("headcount").alias("prev_fte"),
        F.col("year").alias("ny"), F.col("quarter").alias("nq"), F.col("year").alias("py"), F.col("quarter").alias("pq"))
    long = unpivot_vintages(df, "ny", "nq", "py", "pq", keep=["release_id", "row_idx", "organisation_name"])
    assert long.count() == 2 * df.count()
    org = spark.createDataFrame([("a", "A", None, None, None, None, None), ("b1", "B", None, 2024, 4, 2024, 4),
                                 ("b2", "B", None, 2024, 4, None, None)], SCHEMAS["organisation"])
    resolved = resolve_entity_ids(long, org, count_col="n")
    assert resolved.count() == long.count()
    for r in resolved.collect():
        if r.organisation_name == "A":
            assert r.organisation_id == "a"
        if r.organisation_name == "B" and (r.year, r.quarter) == (2024, 4):
            assert r.organisation_id is None and r.n == 2
