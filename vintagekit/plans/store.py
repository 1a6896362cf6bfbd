"""Jobs over the stored figures alone: vintage choice, series analytics, duplicates and revisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintagekit.config import ORIGINAL, RESTATED, TOTAL_NAME
from vintagekit.functions import period_index, period_quarter, period_year
from vintagekit.operators.temporal import resolve_entity_ids
from vintagekit.operators.vintages import prefer_vintage
from vintagekit.runtime import cut_lineage, scratch_dir
from vintagekit.sources.figure_store import FIGURE_COLUMNS, PARTITION, by_organisation, open_store, read_figures, replace_years
from vintagekit.sources.sinks import write_table
from vintagekit.sources.tables import Tables

GROUP_KEYS = ["organisation_id", "organisation_name", "year", "quarter", "original"]


def _period():
    return period_index("year", "quarter")


def best_by_name(figures: DataFrame) -> DataFrame:
    """Best stored figure per organisation and quarter; NULL ids are kept apart by name."""
    return prefer_vintage(figures, null_keys="by_name").select(*FIGURE_COLUMNS)


def best_figures_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best available figure per organisation and quarter, unresolved names kept apart.

    Restated beats any other vintage, then the smaller name, then the smaller id; whole rows are
    kept, so applying it to its own output returns the same rows.
    """
    return best_by_name(Tables(spark, tables_dir).staff_figures)


def _resolved_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    figures = Tables(spark, tables_dir).staff_figures.filter(F.col("organisation_id").isNotNull())
    return best_by_name(figures).withColumn("period", _period())


def latest_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each organisation's most recent best figure: its present-day size."""
    best = _resolved_best(spark, tables_dir)
    w = Window.partitionBy("organisation_id").orderBy(F.col("period").desc())
    return (best.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select("organisation_id", "id", "year", "quarter", "organisation_name", "headcount",
                    "fte", "original"))


def _change_from(spark: SparkSession, tables_dir: str, lag_quarters: int) -> DataFrame:
    """Best headcount against the same organisation's best headcount ``lag_quarters`` earlier.

    A range frame on the period looks up exactly period - lag (not simply the previous row), and
    each organisation's window holds one row per quarter, so it stays small.
    """
    best = _resolved_best(spark, tables_dir)
    w = (Window.partitionBy("organisation_id").orderBy("period")
         .rangeBetween(-lag_quarters, -lag_quarters))
    prev = F.max("headcount").over(w)
    out = best.select("organisation_id", "year", "quarter", "headcount",
                      prev.alias("previous_headcount"))
    change = F.col("headcount") - F.col("previous_headcount")
    ratio = F.when(F.col("previous_headcount") != 0,
                   change.cast("double") / F.col("previous_headcount").cast("double"))
    return out.withColumn("change", change).withColumn("change_ratio", ratio)


def quarter_over_quarter_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in each organisation's best headcount from the previous quarter."""
    return _change_from(spark, tables_dir, 1)


def year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in each organisation's best headcount from the same quarter a year earlier."""
    return _change_from(spark, tables_dir, 4)


def rolling_four_quarter_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean best headcount over the four quarters ending at each quarter (missing quarters absent)."""
    best = _resolved_best(spark, tables_dir)
    w = Window.partitionBy("organisation_id").orderBy("period").rangeBetween(-3, 0)
    return best.select(
        "organisation_id", "year", "quarter",
        F.count("headcount").over(w).cast("int").alias("n_values"),
        F.avg("headcount").over(w).alias("mean_headcount"),
    )


def top_organisations_by_headcount(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest organisations by best headcount in each quarter (ties: smaller id)."""
    best = _resolved_best(spark, tables_dir).filter(
        F.col("headcount").isNotNull() & (F.col("organisation_name") != TOTAL_NAME))
    w = Window.partitionBy("year", "quarter").orderBy(F.col("headcount").desc(), "organisation_id")
    return (best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("year", "quarter", "rank", "organisation_id", "organisation_name", "headcount"))


def _resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (Tables(spark, tables_dir).staff_figures.filter(F.col("organisation_id").isNotNull())
            .withColumn("period", _period()))


def organisation_lifespans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last stored quarter of each organisation, quarters covered, rows and names."""
    return _resolved(spark, tables_dir).groupBy("organisation_id").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.countDistinct("period").alias("n_quarters"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_set("organisation_name")).alias("names"),
    )


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarters missing strictly inside each organisation's stored series.

    Works on distinct (organisation, period) pairs: the next present period per organisation comes
    from a window, and each gap expands to the quarters in between.
    """
    present = _resolved(spark, tables_dir).select("organisation_id", "period").distinct()
    w = Window.partitionBy("organisation_id").orderBy("period")
    gaps = (present.withColumn("_next", F.lead("period").over(w))
            .filter(F.col("_next") > F.col("period") + 1))
    missing = gaps.select("organisation_id",
                          F.explode(F.sequence(F.col("period") + 1, F.col("_next") - 1)).alias("p"))
    return missing.select("organisation_id", period_year("p").alias("year"),
                          period_quarter("p").alias("quarter"))


def _same_values(c: str):
    """All rows of the group agree on ``c``, NULLs equal to each other."""
    n_vals = F.count(c)
    return (n_vals == 0) | ((n_vals == F.count(F.lit(1))) & (F.min(c) == F.max(c)))


def duplicate_stored_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures stored more than once for the same organisation, name, quarter and vintage."""
    f = Tables(spark, tables_dir).staff_figures
    return (f.groupBy(*GROUP_KEYS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 (_same_values("headcount") & _same_values("fte")).alias("same_values"))
            .filter(F.col("copies") > 1))


def dedupe_figures(figures: DataFrame, keep: Sequence[Column | str] = ("id",)) -> DataFrame:
    """One row per organisation (NULLs equal), name, quarter and vintage: the first in the order of
    ``keep``, by default the smallest id."""
    w = Window.partitionBy(*GROUP_KEYS).orderBy(*keep)
    return figures.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def remove_copies(spark: SparkSession, store: str, keep: Sequence[Column | str] = ("id",), out_root: str | None = None) -> None:
    """Rewrite the store without the copies that repeated loads left. The number of rows removed is
    written under ``out_root``."""
    before = spark.table(store).count()
    replace_years(dedupe_figures(by_organisation(spark.table(store)), keep), store)
    removed = spark.table(store).agg((F.lit(before) - F.count(F.lit(1))).alias("removed"))
    write_table(removed, f"{out_root or scratch_dir(spark, 'removed-copies')}/removed_counts")


def dedupe_stored_figures(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Rewrite the store with copies left by repeated loads removed (idempotent, a subset).

    ``store`` names a catalog table, which starts as ``staff_figures`` if there is none of that name.
    """
    store = open_store(spark, store, Tables(spark, tables_dir).staff_figures)
    remove_copies(spark, store)
    return read_figures(spark, store)


def fill_missing_ids(figures: DataFrame, organisation: DataFrame) -> DataFrame:
    """``figures`` with the ids the register now gives to rows without one; other rows are unchanged.

    ``was_missing`` marks the rows that had no id.
    """
    missing = F.col("organisation_id").isNull()
    found = resolve_entity_ids(figures.where(missing), organisation)
    return figures.where(~missing).withColumn("was_missing", F.lit(False)).unionByName(found.withColumn("was_missing", F.lit(True)))


def fill_stored_ids(spark: SparkSession, store: str, organisation: DataFrame, out_root: str | None = None) -> None:
    """Fill in late ids in the store. Rows resolved and still unresolved are counted per name under
    ``out_root``. Only rows without an id are looked up, and only release years that gain one are rewritten."""
    stored, missing = spark.table(store), F.col("organisation_id").isNull()
    filled = cut_lineage(fill_missing_ids(stored.where(missing), organisation).drop("was_missing"), "filled-ids")
    years = [r[0] for r in filled.where(~missing).select(PARTITION).distinct().collect()]
    if years:
        replace_years(stored.where(~missing).unionByName(filled).where(F.col(PARTITION).isin(years)), store, years)
    counts = filled.groupBy("organisation_name").agg(
        F.count("organisation_id").alias("resolved"), F.count_if(F.col("organisation_id").isNull()).alias("unresolved"))
    write_table(counts, f"{out_root or scratch_dir(spark, 'filled-ids')}/resolved_counts")


def reresolve_stored_figures(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Give stored figures without an organisation id the one that the extended register now has.

    ``store`` names a catalog table, which starts as ``staff_figures`` if there is none of that name.
    """
    t = Tables(spark, tables_dir)
    store = open_store(spark, store, t.staff_figures)
    fill_stored_ids(spark, store, t.organisation)
    return read_figures(spark, store)


def unresolved_stored_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored names without an organisation id, with row counts by vintage and the quarters seen."""
    f = Tables(spark, tables_dir).staff_figures.filter(F.col("organisation_id").isNull())
    p = _period()
    return f.groupBy("organisation_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("original") == ORIGINAL).alias("n_original"),
        F.count_if(F.col("original") == RESTATED).alias("n_restated"),
        F.min(p).alias("first_period"),
        F.max(p).alias("last_period"),
    )


def revisions(figures: DataFrame) -> DataFrame:
    """First-published against restated figure per organisation and quarter having both."""
    f = figures.filter(F.col("organisation_id").isNotNull()
                       & F.col("original").isin(ORIGINAL, RESTATED))
    w = Window.partitionBy("organisation_id", "year", "quarter", "original").orderBy(
        "organisation_name", "id")
    one = f.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    is_o, is_r = F.col("original") == ORIGINAL, F.col("original") == RESTATED
    g = one.groupBy("organisation_id", "year", "quarter").agg(
        F.count_if(is_o).alias("_no"), F.count_if(is_r).alias("_nr"),
        F.max(F.when(is_o, F.col("headcount"))).alias("original_headcount"),
        F.max(F.when(is_r, F.col("headcount"))).alias("restated_headcount"),
        F.max(F.when(is_o, F.col("fte"))).alias("original_fte"),
        F.max(F.when(is_r, F.col("fte"))).alias("restated_fte"),
    ).filter((F.col("_no") > 0) & (F.col("_nr") > 0))
    return g.select(
        "organisation_id", "year", "quarter", "original_headcount", "restated_headcount",
        (F.col("restated_headcount") - F.col("original_headcount")).alias("headcount_revision"),
        "original_fte", "restated_fte",
        (F.col("restated_fte") - F.col("original_fte")).alias("fte_revision"),
    )


def vintage_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each organisation-quarter's first published figure against its restated figure."""
    return revisions(Tables(spark, tables_dir).staff_figures)


def revision_summary_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quarter: pairs compared, how many were revised, mean absolute and net revision."""
    r = revisions(Tables(spark, tables_dir).staff_figures)
    rev = F.col("headcount_revision")
    return r.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(rev.isNotNull() & (rev != 0)).alias("n_revised"),
        F.avg(F.abs(rev)).alias("mean_abs_headcount_revision"),
        F.sum(rev).cast("bigint").alias("net_headcount_revision"),
    )


def totals_vs_parts_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored totals against the sum of organisation rows per quarter and vintage."""
    f = Tables(spark, tables_dir).staff_figures
    is_total = F.col("organisation_name") == TOTAL_NAME
    is_part = ~F.coalesce(is_total, F.lit(False))
    return f.groupBy("year", "quarter", "original").agg(
        F.count_if(is_total).alias("n_total_rows"),
        F.sum(F.when(is_total, F.col("headcount"))).cast("bigint").alias("total_headcount"),
        F.count_if(is_part).alias("n_part_rows"),
        F.sum(F.when(is_part, F.col("headcount"))).cast("bigint").alias("parts_headcount"),
    )


def fte_exceeds_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored figures whose full-time equivalent exceeds their headcount."""
    f = Tables(spark, tables_dir).staff_figures
    return (f.filter(F.col("headcount").isNotNull() & F.col("fte").isNotNull()
                     & (F.col("fte") > F.col("headcount")))
            .select("id", "year", "quarter", "organisation_id", "organisation_name", "original",
                    "headcount", "fte", (F.col("fte") - F.col("headcount")).alias("excess")))


def period_counts(figures: DataFrame) -> DataFrame:
    """Rows of either vintage and restated rows for every quarter of the span, zeros included."""
    p = _period()
    # One row per stored quarter: written once, so the store is scanned once for counts and span.
    counts = cut_lineage(figures.groupBy(p.alias("period")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("original") == ORIGINAL).alias("n_original"),
        F.count_if(F.col("original") == RESTATED).alias("n_restated"),
    ), "period-counts")
    span = counts.agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
    periods = span.select(F.explode(F.sequence("lo", "hi")).alias("period"))
    j = periods.join(counts, "period", "left")
    return j.select(
        period_year("period").alias("year"), period_quarter("period").alias("quarter"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_rows", "n_original", "n_restated")],
    )


def count_period_rows(figures: DataFrame, periods: DataFrame) -> DataFrame:
    """Stored rows of either vintage and restated rows for each ``(year, quarter)`` in
    ``periods``; 0 where the store has none. Used to refuse loading a quarter twice."""
    counts = figures.groupBy(F.col("year").cast("int").alias("_y"), F.col("quarter").cast("int").alias("_q")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("original") == RESTATED).alias("n_restated"))
    p = periods.select(F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter")).distinct()
    j = p.join(counts, (F.col("year") == F.col("_y")) & (F.col("quarter") == F.col("_q")), "left")
    return j.select("year", "quarter", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                    F.coalesce("n_restated", F.lit(0)).alias("n_restated"))


def period_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows (either vintage) and restated rows per quarter over the store's whole span."""
    f = Tables(spark, tables_dir).staff_figures.filter(
        F.col("year").isNotNull() & F.col("quarter").isNotNull())
    return period_counts(f)


def missing_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original figures never restated although the next quarter was loaded for the organisation."""
    f = _resolved(spark, tables_dir)
    per_q = f.groupBy("organisation_id", "year", "quarter", "period").agg(
        F.count_if(F.col("original") == ORIGINAL).alias("n_original"),
        F.count_if(F.col("original") == RESTATED).alias("_n_restated"))
    w = Window.partitionBy("organisation_id").orderBy("period").rangeBetween(1, 1)
    nxt = F.max("n_original").over(w)
    return (per_q.withColumn("_next_original", nxt)
            .filter((F.col("n_original") > 0) & (F.col("_n_restated") == 0)
                    & (F.col("_next_original") > 0))
            .select("organisation_id", "year", "quarter", "n_original"))
