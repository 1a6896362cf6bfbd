"""Loading releases into the figure store: append valid releases, resume a stopped load, merge
corrected figures, and summarise what a load appends.

The store is the catalog table that ``store`` names. A job creates it from ``staff_figures`` if there is
none of that name; without a name it works on a new table of its own. What a job finds is written to
new folders under ``out_root``: ``violations``, ``quarantine`` (releases refused, with the failed checks)
and counts of appended or merged rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintagekit.operators.checks import ERROR
from vintagekit.config import MAX_NAME_LENGTH
from vintagekit.operators.joins import left_join_lookup
from vintagekit.operators.shaping import add_row_ids, conform_schema
from vintagekit.plans.releases import ReleaseInputs
from vintagekit.plans.reports import export_rows, write_report
from vintagekit.runtime import cut_lineage, scratch_dir
from vintagekit.sources.figure_store import (
    FIGURE_COLUMNS, PARTITION, STORE_SCHEMA, append_releases, by_organisation, open_store, read_figures, replace_years,
)
from vintagekit.sources.sinks import write_table
from vintagekit.sources.tables import Tables
from vintagekit.sources.workbooks import decode_listed

BATCH_COLUMNS = ["release_id", "row_idx", "id", "year", "quarter", "organisation_id",
                 "organisation_name", "headcount", "fte", "original"]
MERGE_KEY = ["organisation_name", "year", "quarter", "original"]


def error_releases(violations: DataFrame) -> DataFrame:
    return violations.filter(F.col("severity") == ERROR).select("release_id").distinct()


def batch_rows(inputs: ReleaseInputs, violations: DataFrame) -> DataFrame:
    """Rows a load appends: kept data rows with a new headcount, both vintages, of releases without
    errors; each row gets a fresh UUID and the year of its release."""
    rows = inputs.resolved.filter(F.col("_new_headcount").isNotNull())
    ok = left_join_lookup(rows, error_releases(violations).withColumnRenamed("release_id", "_bad"),
                          [("release_id", "_bad")], how="left_anti")
    published = inputs.periods.select("release_id", F.coalesce("new_year", F.lit(0)).alias(PARTITION))
    return conform_schema(add_row_ids(ok.join(published, "release_id")), STORE_SCHEMA, {"organisation_name": MAX_NAME_LENGTH})


def summarise_load(batch: DataFrame) -> DataFrame:
    """Rows appended per release, period and vintage, and how many carry no organisation id."""
    return batch.groupBy("release_id", "year", "quarter", "original").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("organisation_id").isNull()).alias("n_unresolved"))


def write_violations(violations: DataFrame, out_root: str) -> DataFrame:
    """Write every violation, and the releases they keep out; returns the written violations."""
    written = write_table(violations, f"{out_root}/violations")
    refused = written.filter(F.col("severity") == ERROR).groupBy("release_id").agg(F.array_sort(F.collect_set("check")).alias("checks"))
    write_table(refused, f"{out_root}/quarantine")
    return written


def load_releases(inputs: ReleaseInputs, store: str | None = None, out_root: str | None = None,
                  resume: bool = False) -> DataFrame:
    """Validate every release, write the violations, and append the valid releases' rows to the store.
    Returns the rows this run appended.

    Releases are checked against all that is stored, so the same figures are refused under any
    release id. With ``resume=True`` the manifest's releases in the store count as part of this load:
    their sheets are not processed again, and the others are checked for figures they share with them,
    so the store ends exactly as after one uninterrupted run.
    """
    spark = inputs.manifest.sparkSession
    store = open_store(spark, store, inputs.store)
    out_root = f"{out_root or scratch_dir(spark, 'release-load')}/{uuid.uuid4().hex[:16]}"
    stored = spark.table(store)
    years = [r.year for r in inputs.manifest.select("year").distinct().collect() if r.year is not None]
    loaded = stored.where(F.col(PARTITION).isin(years)).join(inputs.manifest.select("release_id"), "release_id", "left_semi")
    if resume:
        inputs = inputs.after(loaded, stored.join(inputs.manifest.select("release_id"), "release_id", "left_anti"))
    else:
        inputs = inputs.against(stored)
    violations = write_violations(inputs.violations(), out_root)
    batch = batch_rows(inputs, violations).join(loaded.select("release_id").distinct(), "release_id", "left_anti")
    batch = cut_lineage(batch, "release-batch")          # the ids drawn here are the ones stored
    append_releases(batch, store)
    write_table(summarise_load(batch), f"{out_root}/load_summary")
    return batch.select(*BATCH_COLUMNS)


def ingest_releases(spark: SparkSession, tables_dir: str, store: str | None = None,
                    which: str = "all") -> DataFrame:
    """Load every manifest release (or, with ``which="last"``, only the last one): validate, clean
    names, split new and restated figures, resolve ids, and append each valid release's rows;
    failing releases are quarantined."""
    return load_releases(ReleaseInputs.from_tables(spark, tables_dir, which=which), store)


def workbook_inputs(t: Tables) -> ReleaseInputs:
    """The releases that the workbook manifest lists, with their sheets decoded from the files."""
    grid = cut_lineage(decode_listed(t.release_workbooks, t.workbook_manifest), "workbook-grid")
    return ReleaseInputs(t.workbook_manifest, grid, t.organisation, t.staff_figures)


def ingest_workbooks(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load releases straight from workbook files: each listed sheet is decoded, validated, cleaned,
    resolved and appended. A file that is absent, broken or lacks the sheet is reported as
    ``missing_sheet`` and stops no other release."""
    return load_releases(workbook_inputs(Tables(spark, tables_dir)), store)


def refresh_report(spark: SparkSession, tables_dir: str, store: str | None = None,
                   report_path: str | None = None, **elsewhere: DataFrame | str) -> DataFrame:
    """The quarterly cycle: load the listed releases into the store, then export the report from it.

    A second cycle on the same store appends nothing and reports the same. Tables outside
    ``tables_dir`` are given by keyword, as DataFrames or catalog names. Figures of one organisation and
    quarter that are equally good are told apart by their values, as ids differ from load to load.
    """
    t = Tables(spark, tables_dir, **elsewhere)
    store = open_store(spark, store, t.staff_figures)
    load_releases(ReleaseInputs(t.release_manifest, t.release_grid, t.organisation), store)
    by_value = ["organisation_name", F.desc_nulls_last("headcount"), F.desc_nulls_last("fte"), "original"]
    rows = export_rows(by_organisation(read_figures(spark, store)), t, ties=by_value).drop("id")
    return write_report(rows, report_path or scratch_dir(spark, "export-report"))


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a release load would append, per release, period and vintage (nothing is written)."""
    inputs = ReleaseInputs.from_tables(spark, tables_dir)
    return summarise_load(batch_rows(inputs, inputs.violations()))


def upsert_batch(store: DataFrame, batch: DataFrame, manifest: DataFrame) -> DataFrame:
    """Merge ``batch`` into ``store`` by (organisation_name, year, quarter, original).

    Stored rows sharing a batch row's key are replaced; within the batch the row of the later
    release (larger ``seq``, then larger ``row_idx``) wins. Stored rows with a NULL name never
    match. The batch is small next to the store, so its keys are a lookup for an anti join.
    """
    key = MERGE_KEY
    seq = manifest.select("release_id", "seq")
    b = batch.join(seq, "release_id", "left")
    w = Window.partitionBy(*key).orderBy(F.col("seq").desc(), F.col("row_idx").desc())
    b = b.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(*store.columns)
    keys = b.select(*[F.col(k).alias("_b_" + k) for k in key]).distinct()
    kept = left_join_lookup(store, keys, [(k, "_b_" + k) for k in key], how="left_anti")
    return kept.unionByName(b)


def merge_releases(inputs: ReleaseInputs, store: str, out_root: str | None = None) -> None:
    """Merge the valid releases' figures into the store, replacing stored ones of the same name, period
    and vintage. Only the release years that hold replaced or new rows are rewritten. The numbers of
    inserted and replaced rows are written beside the violations."""
    spark = inputs.manifest.sparkSession
    out_root = f"{out_root or scratch_dir(spark, 'release-merge')}/{uuid.uuid4().hex[:16]}"
    violations = write_violations(inputs.violations(reload_check=False), out_root)
    batch = cut_lineage(batch_rows(inputs, violations), "merge-batch")
    stored = spark.table(store)
    periods = [r.year for r in batch.select("year").distinct().collect() if r.year is not None]
    matched = stored.where(F.col("year").isin(periods)).join(batch.select(*MERGE_KEY).distinct(), MERGE_KEY, "left_semi")
    replaced = {r[PARTITION]: r["count"] for r in matched.groupBy(PARTITION).count().collect()}
    years = sorted(set(replaced) | {r[0] for r in batch.select(PARTITION).distinct().collect()})
    if years:
        replace_years(upsert_batch(stored.where(F.col(PARTITION).isin(years)), batch, inputs.manifest), store, years)
    counts = batch.select(*MERGE_KEY).distinct().agg(F.count(F.lit(1)).alias("inserted"), F.lit(sum(replaced.values())).cast("long").alias("replaced"))
    write_table(counts, f"{out_root}/merge_counts")


def upsert_release_figures(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge corrected release figures into the store instead of refusing the reload; releases
    with other errors are still excluded. Returns the store."""
    inputs = ReleaseInputs.from_tables(spark, tables_dir)
    store = open_store(spark, store, inputs.store)
    merge_releases(inputs, store)
    return read_figures(spark, store)


def release_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per manifest release: its error and warning counts, the checks it fails, whether a
    load would append it, and how many rows it would append (nothing is written)."""
    inputs = ReleaseInputs.from_tables(spark, tables_dir)
    violations = inputs.violations()
    per = violations.groupBy("release_id").agg(
        F.count_if(F.col("severity") == ERROR).alias("n_errors"),
        F.count_if(F.col("severity") != ERROR).alias("n_warnings"),
        F.array_sort(F.collect_set(F.when(F.col("severity") == ERROR, F.col("check")))).alias("failed_checks"))
    rows = batch_rows(inputs, violations).groupBy("release_id").agg(F.count(F.lit(1)).alias("n_rows"))
    out = (inputs.manifest.select("release_id", "seq").join(per, "release_id", "left")
           .join(rows, "release_id", "left"))
    return out.select(
        "release_id", "seq",
        F.coalesce("n_errors", F.lit(0)).cast("bigint").alias("n_errors"),
        F.coalesce("n_warnings", F.lit(0)).cast("bigint").alias("n_warnings"),
        F.coalesce("failed_checks", F.array().cast("array<string>")).alias("failed_checks"),
        (F.coalesce("n_errors", F.lit(0)) == 0).alias("loads"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
