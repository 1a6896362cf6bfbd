"""Upkeep of one figure store: a quarter's loads and corrections in a row, releases taken back, and a
look at what a load would change."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.operators.vintages import prefer_vintage
from vintagekit.plans.loads import batch_rows, load_releases, merge_releases, workbook_inputs
from vintagekit.plans.releases import ReleaseInputs
from vintagekit.plans.reports import export_rows, write_report
from vintagekit.plans.store import fill_stored_ids, remove_copies
from vintagekit.runtime import scratch_dir
from vintagekit.sources.figure_store import FIGURE_COLUMNS, PARTITION, by_organisation, open_store, read_figures, replace_years
from vintagekit.sources.sinks import write_table
from vintagekit.sources.tables import Tables


def larger_first() -> list:
    """Order of equally good figures by their values, as ids differ from load to load."""
    return [F.desc_nulls_last("headcount"), F.desc_nulls_last("fte")]


def correct_and_report(spark: SparkSession, tables_dir: str, store: str | None = None, out_root: str | None = None,
                       **elsewhere: DataFrame | str) -> DataFrame:
    """A quarter's whole upkeep: load new workbooks, merge corrected releases, fill in late ids, remove
    repeated figures, and report from the store that all of them worked on.

    Violations, counts of appended, merged, resolved and removed rows and the sorted report are written
    under ``out_root``. Running the cycle again on the same store gives the same report.
    """
    t = Tables(spark, tables_dir, **elsewhere)
    out_root = out_root or scratch_dir(spark, "upkeep")
    store = open_store(spark, store, t.staff_figures)
    load_releases(workbook_inputs(t), store, f"{out_root}/workbooks")
    merge_releases(ReleaseInputs(t.release_manifest, t.release_grid, t.organisation), store, f"{out_root}/corrections")
    fill_stored_ids(spark, store, t.organisation, out_root)
    remove_copies(spark, store, larger_first(), out_root)
    rows = export_rows(by_organisation(read_figures(spark, store)), t, "by_name", ["organisation_name", "original", *larger_first()])
    return write_report(rows.drop("id"), f"{out_root}/report")


def last_loaded(stored: DataFrame, manifest: DataFrame) -> list[str]:
    """The release latest in the manifest of those that added rows, of several the larger id."""
    added = stored.select("release_id").distinct().join(manifest.select("release_id", "seq"), "release_id")
    return [r.release_id for r in added.orderBy(F.desc("seq"), F.desc("release_id")).limit(1).collect()]


def withdraw(spark: SparkSession, store: str, release_ids: Iterable[str], out_root: str | None = None) -> None:
    """Take exactly the rows that these releases added out of the store. The numbers of rows per release,
    period and vintage are written under ``out_root``. Releases that added nothing change nothing."""
    stored = spark.table(store)
    gone = F.coalesce(F.col("release_id").isin(list(release_ids)), F.lit(False))
    counts = write_table(stored.where(gone).groupBy("release_id", PARTITION, "year", "quarter", "original").agg(F.count(F.lit(1)).alias("n_rows")),
                         f"{out_root or scratch_dir(spark, 'withdrawn')}/withdrawn_counts")
    years = [r[0] for r in counts.select(PARTITION).distinct().collect()]
    if years:
        replace_years(stored.where(F.col(PARTITION).isin(years) & ~gone), store, years)


def withdraw_release(spark: SparkSession, tables_dir: str, release_ids: Iterable[str] | None = None,
                     store: str | None = None) -> DataFrame:
    """Take wrongly loaded releases back out of the store, so that their corrected sheets can be loaded.

    Without ``store`` the releases are loaded into a new one first. By default the latest release goes.
    Returns the store.
    """
    inputs = ReleaseInputs.from_tables(spark, tables_dir)
    if store is None:
        store = open_store(spark, None, inputs.store)
        load_releases(inputs, store)
    withdraw(spark, store, last_loaded(spark.table(store), inputs.manifest) if release_ids is None else release_ids)
    return read_figures(spark, store)


def figure_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Best figures that are new or differ: ``added`` or ``changed``, with old and new values."""
    best = lambda rows: prefer_vintage(rows, "by_name", ties=["organisation_name", *larger_first(), "original"])
    values = ["original", "headcount", "fte"]
    side = lambda rows, mark: best(rows).select(
        "organisation_id", F.when(F.col("organisation_id").isNull(), F.col("organisation_name")).alias("unresolved_name"), "year", "quarter",
        F.struct("organisation_name", *values).alias(mark))
    key = ["organisation_id", "unresolved_name", "year", "quarter"]
    both = side(before, "old").unionByName(side(after, "new"), allowMissingColumns=True)
    pairs = both.groupBy(*key).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    differs = F.struct(*[F.col(f"old.{v}") for v in values]) != F.struct(*[F.col(f"new.{v}") for v in values])
    return pairs.select(
        F.when(F.col("old").isNull(), "added").when(differs, "changed").alias("status"), "organisation_id", "new.organisation_name",
        "year", "quarter", *[F.col(f"{side}.{v}").alias(f"{side}_{v}") for v in values for side in ("old", "new")]).where("status is not null")


def report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which best figures the listed releases would add or revise; nothing is stored.

    Only quarters that the releases touch can change, so the others are not compared.
    """
    inputs = ReleaseInputs.from_tables(spark, tables_dir)
    batch = batch_rows(inputs, inputs.violations()).select(*FIGURE_COLUMNS)
    stored = inputs.store.where(F.col("year").isin(inputs.batch_years()))
    return figure_changes(stored, stored.unionByName(batch))
