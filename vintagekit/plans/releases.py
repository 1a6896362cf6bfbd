"""Release sheets to figures: clean data rows, parse periods, split vintages, resolve ids, and
report every structural and quality violation of every release in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.config import (
    EXPECTED_HEADERS, FIRST_DATA_ROW, HEADER_ROW, MAX_NAME_LENGTH, NAME_CELL, NEW_FTE_CELL, NEW_HEADCOUNT_CELL, PREV_FTE_CELL, PREV_HEADCOUNT_CELL,
    TOTAL_NAME,
)
from vintagekit.functions import (
    apply_replacements, nullify_markers, parse_period, remove_qualifiers, strip_footnote, strip_text, to_int_truncated,
)
from vintagekit.operators import checks
from vintagekit.operators.temporal import resolve_entity_ids
from vintagekit.operators.vintages import unpivot_vintages
from vintagekit.runtime import cut_lineage, scratch_dir
from vintagekit.sources.grid import cell, distinct_rows, null_markers, select_releases
from vintagekit.sources.sinks import write_table
from vintagekit.sources.tables import Tables
from vintagekit.sources.workbooks import decode_tabs


class ReleaseInputs:
    """The inputs of a release load, with each derived table built once and reused."""

    def __init__(self, manifest: DataFrame, grid: DataFrame, organisation: DataFrame | None = None,
                 store: DataFrame | None = None, materialise: bool = True,
                 keep_resolved: bool = True):
        self.materialise = materialise
        # Loads read the resolved figures twice (checks and batch); validation alone reads them once.
        self.keep_resolved = keep_resolved
        self.manifest = manifest
        self.raw_grid = grid
        self.grid = distinct_rows(grid)
        self.organisation = organisation
        self.store = store
        self.loaded: DataFrame | None = None
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, materialise: bool = True,
                    which: str = "all") -> ReleaseInputs:
        """Inputs read from a tables folder. ``which="last"`` takes only the manifest's last
        release (by position); ``materialise=False`` suits a job that reads each derived table
        only once, where writing it first would only add work."""
        t = Tables(spark, tables_dir)
        manifest = select_releases(t.release_manifest, which)
        return cls(manifest, t.release_grid, t.organisation, t.staff_figures, materialise)

    def against(self, store: DataFrame) -> ReleaseInputs:
        """The same inputs, checked against another store."""
        return ReleaseInputs(self.manifest, self.raw_grid, self.organisation, store, self.materialise, self.keep_resolved)

    def after(self, loaded: DataFrame, store: DataFrame) -> ReleaseInputs:
        """The inputs of the rest of a load, of which the releases in ``loaded`` are done; ``store`` holds
        what was stored besides."""
        done = loaded.select("release_id").distinct()
        rest = ReleaseInputs(self.manifest.join(done, "release_id", "left_anti"), self.raw_grid.join(done, "release_id", "left_anti"),
                             self.organisation, store, self.materialise, self.keep_resolved)
        rest.loaded = loaded
        return rest

    def _memo(self, key, build, keep: bool = False):
        """Build a derived table once; ``keep`` checkpoints it into the shared folder, so the many
        checks that read it neither recompute it nor depend on a long lineage."""
        if key not in self._cache:
            df = build()
            self._cache[key] = cut_lineage(df) if keep and self.materialise else df
        return self._cache[key]

    @property
    def rules(self) -> DataFrame:
        return self.manifest.select("release_id", "na_values", "qualifiers", "replacements")

    def batch_years(self) -> list[int]:
        """Years the releases' periods fall in; one small row per release is read."""
        p = self.periods
        ys = p.select(F.col("new_year").alias("y")).union(p.select(F.col("prev_year").alias("y")))
        return sorted(r.y for r in ys.distinct().collect() if r.y is not None)

    @property
    def data_rows(self) -> DataFrame:
        return self._memo("data_rows", lambda: data_rows(self.grid, self.rules), keep=True)

    @property
    def summary(self) -> DataFrame:
        """Per-release summary of the raw sheet (title, heading, period and header cells, markers)."""
        return self._memo("summary", lambda: checks.grid_summary(self.raw_grid, self.manifest), keep=True)

    @property
    def row_summary(self) -> DataFrame:
        return self._memo("row_summary", lambda: checks.row_summary(self.data_rows, self.manifest))

    @property
    def periods(self) -> DataFrame:
        # Parsed once: three checks and the figures read it, and its label parser is a large expression.
        return self._memo("periods", lambda: periods(self.summary, self.manifest), keep=True)

    @property
    def figures(self) -> DataFrame:
        return self._memo("figures", lambda: long_figures(self.data_rows, self.periods))

    @property
    def resolved(self) -> DataFrame:
        return self._memo("resolved", lambda: resolve_entity_ids(
            self.figures, self.organisation, count_col="match_count"), keep=self.keep_resolved)

    def violations(self, reload_check: bool = True) -> DataFrame:
        """Every violation of every manifest release; a release without rows only misses its sheet."""
        v = (checks.missing_sheet(self.manifest, self.summary)
             .unionByName(checks.structure(self.manifest, self.summary, self.row_summary, self.periods))
             .unionByName(checks.rules(self.manifest, self.summary, self.row_summary))
             .unionByName(checks.measures(self.figures))
             .unionByName(checks.name_lengths(self.data_rows, MAX_NAME_LENGTH))
             .unionByName(checks.unresolved(self.resolved)))
        if reload_check:
            v = v.unionByName(checks.reload_conflicts(self.figures, self.store, self.batch_years(), self.loaded))
        return v


def data_rows(grid: DataFrame, rules: DataFrame) -> DataFrame:
    """Data rows of every release: both a name and a new headcount cell after marker nulling.

    Names are stripped, lose one trailing footnote number, then the release's qualifiers and
    ordered replacements apply literally. Measures are truncated toward zero.
    """
    g = grid.join(rules, "release_id").withColumn("cells", null_markers(F.col("na_values")))
    g = g.filter(cell(NAME_CELL).isNotNull() & cell(NEW_HEADCOUNT_CELL).isNotNull())
    stripped = strip_text(cell(NAME_CELL))
    g = g.withColumn("stripped_name", stripped).withColumn("footnote_name", strip_footnote("stripped_name"))
    name = apply_replacements(remove_qualifiers("footnote_name", F.col("qualifiers")),
                              F.col("replacements"))
    return g.select(
        "release_id", "row_idx", "stripped_name", "footnote_name", name.alias("organisation_name"),
        to_int_truncated(cell(NEW_HEADCOUNT_CELL)).alias("new_headcount"),
        to_int_truncated(cell(NEW_FTE_CELL)).alias("new_fte"),
        to_int_truncated(cell(PREV_HEADCOUNT_CELL)).alias("prev_headcount"),
        to_int_truncated(cell(PREV_FTE_CELL)).alias("prev_fte"),
    )


def periods(summary: DataFrame, manifest: DataFrame) -> DataFrame:
    """New and previous period labels of each release's period row, parsed to year and quarter.

    ``summary`` is the per-release sheet summary, so this is one small row per release.
    """
    j = manifest.select("release_id").join(summary, "release_id").select(
        "release_id", strip_text(F.get("period_cells", NEW_HEADCOUNT_CELL)).alias("new_label"),
        strip_text(F.get("period_cells", PREV_HEADCOUNT_CELL)).alias("prev_label"))
    new, prev = parse_period("new_label"), parse_period("prev_label")
    return j.select("release_id", "new_label", new["year"].alias("new_year"),
                    new["quarter"].alias("new_quarter"), "prev_label",
                    prev["year"].alias("prev_year"), prev["quarter"].alias("prev_quarter"))


def long_figures(rows: DataFrame, release_periods: DataFrame) -> DataFrame:
    """Each data row as its new-quarter original figure and its previous-quarter restated figure."""
    j = rows.join(release_periods, "release_id", "left")
    long = unpivot_vintages(j, "new_year", "new_quarter", "prev_year", "prev_quarter",
                            keep=["release_id", "row_idx", "organisation_name",
                                  F.col("new_headcount").alias("_new_headcount")])
    return long.select("release_id", "row_idx", "original", "year", "quarter", "organisation_name",
                       "headcount", "fte", "_new_headcount")


def release_data_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned data rows of every release sheet, measures as integers."""
    return ReleaseInputs.from_tables(spark, tables_dir, materialise=False).data_rows


def release_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each release's new and previous period labels parsed into year and quarter."""
    return ReleaseInputs.from_tables(spark, tables_dir, materialise=False).periods


def release_long_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each release data row as an Original (new quarter) and a Restated (previous quarter) figure."""
    return ReleaseInputs.from_tables(spark, tables_dir, materialise=False).figures.drop("_new_headcount")


def resolve_release_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release figures with the id of the one organisation of that exact name valid at their period."""
    r = ReleaseInputs.from_tables(spark, tables_dir, materialise=False).resolved
    return r.select("release_id", "row_idx", "original", "organisation_name", "year", "quarter",
                    "organisation_id", "match_count")


def check_release_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Releases whose sheet layout departs from the expected title, heading, period, headers,
    data block or closing total (and manifest entries with no sheet)."""
    r = ReleaseInputs.from_tables(spark, tables_dir)
    return checks.missing_sheet(r.manifest, r.summary).unionByName(
        checks.structure(r.manifest, r.summary, r.row_summary, r.periods))


def check_release_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replacement keys, qualifiers and null markers listed for a release that never occur in it."""
    r = ReleaseInputs.from_tables(spark, tables_dir)
    return checks.rules(r.manifest, r.summary, r.row_summary)


def check_release_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New-quarter release figures with neither headcount nor FTE."""
    return checks.measures(ReleaseInputs.from_tables(spark, tables_dir, materialise=False).figures)


def check_name_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release names longer than the store's name column allows."""
    return checks.name_lengths(ReleaseInputs.from_tables(spark, tables_dir, materialise=False).data_rows, MAX_NAME_LENGTH)


def check_reload_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Releases whose figures are already stored or claimed by another release of the batch."""
    r = ReleaseInputs.from_tables(spark, tables_dir)
    return checks.reload_conflicts(r.figures, r.store, r.batch_years())


def unresolved_release_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New-quarter release names that match no organisation (warnings)."""
    return checks.unresolved(ReleaseInputs.from_tables(spark, tables_dir, materialise=False).resolved)


def validate_releases(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Every structural and quality violation of every manifest release; no figures are written.

    They are written as a table to ``out_path``, a new path, by default one in the shared folder.
    """
    inputs = ReleaseInputs.from_tables(spark, tables_dir)
    inputs.keep_resolved = False
    v = inputs.violations()
    out_path = out_path or scratch_dir(spark, "violations")
    v.write.mode("error").parquet(out_path)
    return spark.read.parquet(out_path)


def total_check(rows: DataFrame) -> DataFrame:
    """Published total row against the sum of the other data rows, per release and measure."""
    totals = (rows.filter(F.col("organisation_name") == TOTAL_NAME)
              .groupBy("release_id").agg(F.max("row_idx").alias("_t")))
    j = rows.join(totals, "release_id")
    measures = ["new_headcount", "new_fte", "prev_headcount", "prev_fte"]
    is_t = F.col("row_idx") == F.col("_t")
    agg = j.groupBy("release_id").agg(
        *[F.max(F.when(is_t, F.col(m))).cast("bigint").alias("t_" + m) for m in measures],
        *[F.sum(F.when(~is_t, F.col(m))).cast("bigint").alias("p_" + m) for m in measures])
    per = F.array(*[F.struct(F.lit(m).alias("measure"), F.col("t_" + m).alias("total_value"),
                             F.col("p_" + m).alias("parts_sum")) for m in measures])
    return (agg.select("release_id", F.inline(per))
            .withColumn("difference", F.col("total_value") - F.col("parts_sum")))


def release_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each release's published total with the sum of its organisation rows."""
    return total_check(ReleaseInputs.from_tables(spark, tables_dir, materialise=False).data_rows)


def draft_entries(grid: DataFrame, organisation: DataFrame) -> DataFrame:
    """Manifest entries for the sheets of ``grid`` whose header row is that of a release table.

    Null markers are the texts among a sheet's measures that are neither numbers nor default null strings.
    ``unresolved_names`` lists the names that no single organisation has at the sheet's new period.
    """
    none = F.array().cast("array<string>")
    measure = F.explode(F.slice("cells", NEW_HEADCOUNT_CELL + 1, 4))
    texts = grid.where(F.col("row_idx") >= FIRST_DATA_ROW).select("release_id", measure.alias("text"))
    markers = (texts.where(nullify_markers("text", []).isNotNull() & F.col("text").try_cast("double").isNull())
               .groupBy("release_id").agg(F.array_sort(F.collect_set("text")).alias("found")))
    heads = F.array(*[strip_text(cell(NEW_HEADCOUNT_CELL + i)) for i in range(4)]) == F.array(*map(F.lit, EXPECTED_HEADERS))
    sheets = grid.where((F.col("row_idx") == HEADER_ROW) & heads).select("release_id").distinct()
    rules = cut_lineage(sheets.join(markers, "release_id", "left").select(
        "release_id", F.coalesce("found", none).alias("na_values"), none.alias("qualifiers"),
        F.array().cast("array<struct<old: string, new: string>>").alias("replacements")), "draft-markers")
    summary = cut_lineage(checks.grid_summary(grid, rules), "draft-summary")
    found = periods(summary, rules)
    names = data_rows(grid, rules).join(found, "release_id").select("release_id", "footnote_name", "new_year", "new_quarter").distinct()
    unknown = (resolve_entity_ids(names, organisation, "footnote_name", "new_year", "new_quarter").where("organisation_id is null")
               .groupBy("release_id").agg(F.array_sort(F.collect_set("footnote_name")).alias("unknown")))
    return (rules.join(summary, "release_id").join(found, "release_id").join(unknown, "release_id", "left")
            .select("release_id", F.col("new_year").alias("year"), F.col("new_quarter").alias("quarter"), strip_text("title_cell").alias("expected_title"),
                    strip_text("heading_cell").alias("first_heading"), "na_values", F.coalesce("unknown", none).alias("unresolved_names")))


def draft_manifest(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Draft manifest entries for all release tables in the workbook files, and tell which are listed.

    Files and tabs that can't be read are listed in a table at ``out_path``, a new path.
    """
    t = Tables(spark, tables_dir)
    tabs = cut_lineage(decode_tabs(t.release_workbooks), "workbook-tabs")
    write_table(tabs.where("row_idx is null").select("source_file", "sheet_name"), out_path or scratch_dir(spark, "unreadable-workbooks"))
    key = F.to_json(F.struct("source_file", "sheet_name"))
    drafts = draft_entries(tabs.where("row_idx is not null").select(key.alias("release_id"), "row_idx", "cells"), t.organisation)
    listed = t.workbook_manifest.select(key.alias("release_id")).distinct().withColumn("is_listed", F.lit(True))
    source = F.from_json("release_id", "source_file string, sheet_name string")
    return (drafts.join(listed, "release_id", "left")
            .select(source["source_file"].alias("source_file"), source["sheet_name"].alias("sheet_name"), *drafts.columns[1:],
                    F.coalesce("is_listed", F.lit(False)).alias("is_listed")))
