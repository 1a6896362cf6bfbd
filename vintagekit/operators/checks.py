"""Release checks. Each returns violation rows ``(release_id, check, severity, detail)`` for every
release at once, instead of stopping at the first failure of one file.

Checks start from the manifest and left-join the grid, so a missing row or sheet is reported
rather than silently passing. They read the string cells before any cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagekit.config import (
    DEFAULT_NULL_STRINGS, EXPECTED_HEADERS, FIRST_DATA_ROW, HEADER_ROW, NAME_CELL, NEW_HEADCOUNT_CELL,
    ORIGINAL, PERIOD_ROW, RESTATED, TITLE_ROW, TOTAL_NAME,
)
from vintagekit.functions.text import strip_text
from vintagekit.sources.grid import cell

ERROR = "error"
WARNING = "warning"


def violation(df: DataFrame, check: str, detail, severity: str = ERROR) -> DataFrame:
    return df.select("release_id", F.lit(check).alias("check"), F.lit(severity).alias("severity"),
                     detail.cast("string").alias("detail"))


def missing_sheet(manifest: DataFrame, summary: DataFrame) -> DataFrame:
    """Manifest releases with no grid rows at all."""
    gone = manifest.join(summary.select("release_id"), "release_id", "left_anti")
    return violation(gone, "missing_sheet", F.lit(""))


def grid_summary(grid: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per release with grid rows, from one aggregation over its sheet: the title, first
    heading, period and header cells, and the release's null markers found anywhere on it.

    Rows decoded twice are identical, so they need no removal here. Every aggregate is partial
    (map-side), and a release is one sheet, so its group is bounded by the sheet's row limit.
    """
    m = manifest.select("release_id", F.col("na_values").alias("_na"))
    g = grid.join(m, "release_id")

    def at(i: int, c):
        return F.first(F.when(F.col("row_idx") == i, c), ignorenulls=True)

    heading = F.when((F.col("row_idx") >= FIRST_DATA_ROW) & cell(NAME_CELL).isNotNull(),
                     F.struct(F.col("row_idx").alias("row_idx"), cell(NAME_CELL).alias("text")))
    used = F.array_intersect("cells", "_na")
    return g.groupBy("release_id").agg(
        at(TITLE_ROW, cell(NAME_CELL)).alias("title_cell"),
        F.min(heading)["text"].alias("heading_cell"),
        at(PERIOD_ROW, F.col("cells")).alias("period_cells"),
        at(HEADER_ROW, F.col("cells")).alias("header_cells"),
        F.array_distinct(F.flatten(F.collect_set(F.when(F.size(used) > 0, used)))).alias("markers_used"),
    )


def row_summary(data_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per release with data rows: first row, last row's name, and which replacement keys
    and qualifiers occur in some name (tested on the footnote-free name, before cleaning)."""
    m = manifest.select("release_id", F.col("qualifiers").alias("_q"),
                        F.transform("replacements", lambda r: r["old"]).alias("_r"))
    d = data_rows.join(m, "release_id")

    def hit(rules):
        return F.filter(rules, lambda x: F.col("footnote_name").contains(x))

    q, r = hit(F.col("_q")), hit(F.col("_r"))
    return d.groupBy("release_id").agg(
        F.min("row_idx").alias("first_row"),
        F.max(F.struct(F.col("row_idx").alias("row_idx"), F.col("footnote_name").alias("name")))["name"]
        .alias("last_name"),
        F.array_distinct(F.flatten(F.collect_set(F.when(F.size(q) > 0, q)))).alias("qualifiers_used"),
        F.array_distinct(F.flatten(F.collect_set(F.when(F.size(r) > 0, r)))).alias("replacements_used"),
    )


def _per_release(manifest, summary, rows, periods) -> DataFrame:
    return (manifest.join(summary, "release_id")
            .join(rows, "release_id", "left")
            .join(periods.drop("new_label_raw"), "release_id", "left"))


def _findings(per: DataFrame, items) -> DataFrame:
    """Explode ``(check, detail, hit)`` structs into violation rows for the hits."""
    arr = F.array(*[F.struct(F.lit(c).alias("check"), d.cast("string").alias("detail"), h.alias("hit"))
                    for c, d, h in items])
    return (per.select("release_id", F.inline(arr)).filter(F.coalesce(F.col("hit"), F.lit(False)))
            .select("release_id", "check", F.lit(ERROR).alias("severity"), "detail"))


def _text(c):
    return F.coalesce(strip_text(c), F.lit(""))


def structure(manifest: DataFrame, summary: DataFrame, rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Title, first heading, period, column headers, first and last data row of each sheet."""
    per = _per_release(manifest, summary, rows, periods)
    bad_period = (~F.coalesce(F.col("new_year") == F.col("year"), F.lit(False))
                  | ~F.coalesce(F.col("new_quarter") == F.col("quarter"), F.lit(False))
                  | F.col("prev_year").isNull() | F.col("prev_quarter").isNull())
    items = [
        ("title", _text("title_cell"), ~_text("title_cell").startswith(F.col("expected_title"))),
        ("first_heading", _text("heading_cell"), _text("heading_cell") != F.col("first_heading")),
        ("release_period", F.coalesce(F.col("new_label"), F.lit("")), bad_period),
        *[("column_headers",
           F.concat(F.lit(f"cell {NEW_HEADCOUNT_CELL + i}: "), _text(F.get("header_cells", NEW_HEADCOUNT_CELL + i))),
           _text(F.get("header_cells", NEW_HEADCOUNT_CELL + i)) != F.lit(text))
          for i, text in enumerate(EXPECTED_HEADERS)],
        ("first_data_row", F.col("first_row"), F.col("first_row") < FIRST_DATA_ROW),
        ("last_data_row", F.coalesce(F.col("last_name"), F.lit("")),
         ~F.coalesce(F.col("last_name") == TOTAL_NAME, F.lit(False))),
    ]
    return _findings(per, items)


def rules(manifest: DataFrame, summary: DataFrame, rows: DataFrame) -> DataFrame:
    """Replacement keys and qualifiers that occur in no name; null markers that equal no cell.

    A marker that is itself a default null string is always unused: such cells are already
    missing before the release's own markers apply.
    """
    per = manifest.join(summary, "release_id").join(rows, "release_id", "left")
    empty = F.array().cast("array<string>")
    defaults = F.array(*[F.lit(x) for x in DEFAULT_NULL_STRINGS])
    olds = F.array_distinct(F.transform("replacements", lambda r: r["old"]))
    unused = [
        ("unused_replacement", F.array_except(olds, F.coalesce("replacements_used", empty))),
        ("unused_qualifier", F.array_except(F.array_distinct("qualifiers"), F.coalesce("qualifiers_used", empty))),
        ("unused_marker", F.array_except(F.array_distinct("na_values"),
                                         F.array_except(F.coalesce("markers_used", empty), defaults))),
    ]
    arr = F.array(*[F.struct(F.lit(c).alias("check"), u.alias("texts")) for c, u in unused])
    return (per.select("release_id", F.inline(arr))
            .select("release_id", "check", F.lit(ERROR).alias("severity"), F.explode("texts").alias("detail")))


def measures(figures: DataFrame) -> DataFrame:
    """New-quarter figures with neither a headcount nor an FTE value."""
    bad = figures.filter((F.col("original") == ORIGINAL) & F.col("headcount").isNull()
                         & F.col("fte").isNull())
    return violation(bad, "no_measures", F.col("organisation_name"))


def name_lengths(data_rows: DataFrame, max_length: int) -> DataFrame:
    """Cleaned names longer than the stored column allows (counted in code points)."""
    return violation(data_rows.filter(F.length("organisation_name") > max_length),
                     "name_too_long", F.col("row_idx"))


def unresolved(resolved: DataFrame, vintages: tuple[str, ...] = (ORIGINAL,),
               severity: str = WARNING) -> DataFrame:
    """Names matching no organisation (or several) among the given vintages' figures.

    By default only new-quarter names are reported, as warnings: they are still loaded. Pass
    ``vintages=(ORIGINAL, RESTATED)`` to cover restated names too, and ``severity="error"`` to
    refuse releases until the register knows every name.
    """
    u = (resolved.filter(F.col("original").isin(list(vintages)) & F.col("organisation_id").isNull())
         .select("release_id", "organisation_name").distinct())
    return violation(u, "unresolved", F.col("organisation_name"), severity=severity)


def _release_keys(figures: DataFrame) -> DataFrame:
    return (figures.filter((F.col("organisation_name") != TOTAL_NAME)
                           & F.col("year").isNotNull() & F.col("quarter").isNotNull())
            .select("release_id", "original", "year", "quarter", "organisation_name").distinct())


def reload_conflicts(figures: DataFrame, store: DataFrame, years: list[int] | None = None,
                     committed: DataFrame | None = None) -> DataFrame:
    """Refuse figures already in the store, or claimed by two releases of one batch.

    ``already_loaded``: stored rows of either vintage at a release's new period, or restated rows
    at its previous period, under the release's own names (the store mixes publishers, and the
    shared total row is left out). ``duplicate_in_batch``: another release has a figure with the
    same name, period and vintage. Figures in ``committed``, from releases of this batch that are stored
    already, count for the second check only.
    """
    keys = _release_keys(figures)
    # A batch covers few quarters: with ``years`` (the batch's years, one entry per distinct
    # year) the store scan is bounded to them, so Parquet statistics skip the rest of the store.
    if years is not None:
        store = store.filter(F.col("year").isin(years))
    s = (store
         .select(F.col("organisation_name").alias("_s_name"), F.col("year").cast("int").alias("_s_year"),
                 F.col("quarter").cast("int").alias("_s_quarter"), F.col("original").alias("_s_orig")))
    on = ((F.col("_s_name") == F.col("organisation_name")) & (F.col("_s_year") == F.col("year"))
          & (F.col("_s_quarter") == F.col("quarter")))
    hits = (s.join(keys, on)
            .filter((F.col("original") == ORIGINAL)
                    | ((F.col("original") == RESTATED) & (F.col("_s_orig") == RESTATED)))
            .groupBy("release_id", "original").agg(F.count(F.lit(1)).alias("_n")))
    loaded = violation(hits, "already_loaded", F.concat(
        F.when(F.col("original") == ORIGINAL, F.lit("new: ")).otherwise(F.lit("restated: ")),
        F.col("_n").cast("string")))
    # Releases sharing a key: collapse keys to their distinct release sets first, so pairs are
    # emitted once per distinct set rather than once per shared figure.
    batch = keys
    if committed is not None:
        batch = keys.unionByName(_release_keys(committed if years is None else committed.filter(F.col("year").isin(years))))
    sets = (batch.groupBy("organisation_name", "year", "quarter", "original")
            .agg(F.array_sort(F.collect_set("release_id")).alias("_rs"))
            .filter(F.size("_rs") > 1).select("_rs").distinct())
    pairs = (sets.select(F.explode("_rs").alias("release_id"), "_rs")
             .select("release_id", F.explode("_rs").alias("_other"))
             .filter(F.col("_other") != F.col("release_id")).distinct())
    if committed is not None:
        pairs = pairs.join(keys.select("release_id").distinct(), "release_id", "left_semi")
    dup = violation(pairs, "duplicate_in_batch", F.col("_other"))
    return loaded.unionByName(dup)
