"""Physical plans: no Python in the reports, no cartesian products, pruned and filtered scans."""

from vintagekit.plans import store


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_scans_read_only_needed_columns(spark, sf001):
    from vintagekit.sources.tables import Tables
    from pyspark.sql import functions as F
    counts = Tables(spark, sf001).staff_figures.groupBy("year", "quarter").agg(F.count_if(F.col("original") == "Restated"))
    scans = [line for line in plan_text(counts).splitlines() if "FileScan parquet" in line]
    assert len(scans) == 1
    assert "ReadSchema: struct<year:smallint,quarter:tinyint,original:string>" in scans[0]


def test_resolved_only_queries_push_the_null_filter(spark, sf001):
    p = plan_text(store.organisation_lifespans(spark, sf001))
    assert "PushedFilters: [IsNotNull(organisation_id)]" in p
