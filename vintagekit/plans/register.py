"""Jobs over the organisation register and its group memberships, and their fit to the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintagekit.functions import name_normal_form, period_index, validity_bounds
from vintagekit.operators.chains import follow_pointers
from vintagekit.operators.dimension import build_dimension as _build_dimension
from vintagekit.operators.joins import left_join_lookup
from vintagekit.operators.temporal import organisation_ranges
from vintagekit.sources.tables import Tables


def build_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective-dated dimension: each organisation with its core flag and group memberships."""
    t = Tables(spark, tables_dir)
    return _build_dimension(t.organisation, t.group_membership, t.core_department)


def dimension_as_of(spark: SparkSession, tables_dir: str, year: int = 2025, quarter: int = 4) -> DataFrame:
    """Organisations whose own validity covers one quarter, with the group each belonged to then.

    The core flag is attached as in the dimension; memberships not covering the quarter are
    dropped, and an organisation left with none gets NULL group columns.
    """
    t = Tables(spark, tables_dir)
    p = year * 4 + quarter
    valid = organisation_ranges(t.organisation).filter(
        (F.col("start_period") <= p) & (F.col("end_period") >= p)).select("id")
    org = t.organisation.join(valid, "id", "left_semi").select("id", "name", "type")
    core = t.core_department.select(F.col("organisation_id").alias("_cid"), "is_core_department")
    org = org.join(core, F.col("id") == F.col("_cid"), "left").drop("_cid")
    m = (t.group_membership.select("organisation_id", "departmental_group_id",
                                   "departmental_group_short_name",
                                   *validity_bounds("start_year", "start_quarter", "end_year",
                                                    "end_quarter"))
         .toDF("_mid", "departmental_group_id", "departmental_group_short_name", "_lo", "_hi")
         .filter((F.col("_lo") <= p) & (F.col("_hi") >= p)).drop("_lo", "_hi"))
    return org.join(m, F.col("id") == F.col("_mid"), "left").select(
        "id", "name", "type", "is_core_department", "departmental_group_id",
        "departmental_group_short_name")


def reused_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names held by two or more organisation ids over time, with each id's validity."""
    r = organisation_ranges(Tables(spark, tables_dir).organisation)
    held = (r.groupBy("name").agg(F.countDistinct("id").alias("n_ids"))
            .filter(F.col("n_ids") >= 2))
    return r.join(held, "name").select("name", "id", "start_period", "end_period", "n_ids")


def _overlap_candidates(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Flag rows that overlap an earlier or a later row of their group in ``order``.

    Ordered by start, a row overlaps some later row exactly when the next row starts at or before
    its end, and some earlier row when the running maximum end of earlier rows reaches its start.
    Rows with neither flag cannot be in an overlapping pair and skip the pairing join.
    """
    w = Window.partitionBy(group).orderBy(*order)
    prev_end = F.max("end_period").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return (df.withColumn("_ord", F.row_number().over(w))
            .withColumn("_later", F.lead("start_period").over(w) <= F.col("end_period"))
            .withColumn("_earlier", prev_end >= F.col("start_period"))
            .filter(F.coalesce(F.col("_later"), F.lit(False))
                    | F.coalesce(F.col("_earlier"), F.lit(False))))


def _overlap_pairs(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Pairs of one group that share a period; ranges that end before they start hold none."""
    c = _overlap_candidates(df.filter("start_period <= end_period"), group, order)
    left = c.filter(F.coalesce(F.col("_later"), F.lit(False)))
    right = c.filter(F.coalesce(F.col("_earlier"), F.lit(False)))
    l_cols = [F.col(x).alias("l_" + x) for x in df.columns + ["_ord"]]
    r_cols = [F.col(x).alias("r_" + x) for x in df.columns + ["_ord"]]
    return left.select(*l_cols).join(
        right.select(*r_cols),
        (F.col("l_" + group) == F.col("r_" + group)) & (F.col("l__ord") < F.col("r__ord"))
        & (F.col("l_start_period") <= F.col("r_end_period"))
        & (F.col("r_start_period") <= F.col("l_end_period")))


def overlapping_name_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different organisations with the same name whose validity ranges overlap."""
    r = organisation_ranges(Tables(spark, tables_dir).organisation)
    p = _overlap_pairs(r, "name", ["start_period", "end_period", "id"]).filter(
        F.col("l_id") != F.col("r_id"))
    return p.select(
        F.col("l_name").alias("name"),
        F.least("l_id", "r_id").alias("left_id"), F.greatest("l_id", "r_id").alias("right_id"),
        F.greatest("l_start_period", "r_start_period").alias("overlap_start"),
        F.least("l_end_period", "r_end_period").alias("overlap_end"))


def _membership_ranges(t: Tables) -> DataFrame:
    start, end = validity_bounds("start_year", "start_quarter", "end_year", "end_quarter")
    return t.group_membership.select("organisation_id", "departmental_group_id",
                                     start.alias("start_period"), end.alias("end_period"))


def overlapping_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of an organisation's group memberships that share at least one period."""
    m = _membership_ranges(Tables(spark, tables_dir))
    p = _overlap_pairs(m, "organisation_id", ["start_period", "end_period", "departmental_group_id"])
    return p.select(
        F.col("l_organisation_id").alias("organisation_id"),
        F.col("l_departmental_group_id").alias("left_group_id"),
        F.col("r_departmental_group_id").alias("right_group_id"),
        F.greatest("l_start_period", "r_start_period").alias("overlap_start"),
        F.least("l_end_period", "r_end_period").alias("overlap_end"))


def _stored_keys(t: Tables, unresolved_only: bool = False) -> DataFrame:
    f = t.staff_figures
    if unresolved_only:
        f = f.filter(F.col("organisation_id").isNull())
    return f.select("organisation_name", "year", "quarter").distinct()


def ambiguous_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored names and quarters matching more than one organisation (left unresolved)."""
    t = Tables(spark, tables_dir)
    keys = _stored_keys(t).withColumn("_p", period_index("year", "quarter"))
    r = organisation_ranges(t.organisation)
    j = keys.join(r, (F.col("organisation_name") == F.col("name"))
                  & F.col("_p").between(F.col("start_period"), F.col("end_period")))
    return (j.groupBy("organisation_name", "year", "quarter")
            .agg(F.count(F.lit(1)).alias("n_matches"),
                 F.sort_array(F.collect_list("id")).alias("candidate_ids"))
            .filter(F.col("n_matches") >= 2))


def membership_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored figures of organisations with memberships, none of which covers the figure's quarter."""
    t = Tables(spark, tables_dir)
    per_q = (t.staff_figures.filter(F.col("organisation_id").isNotNull())
             .groupBy("organisation_id", period_index("year", "quarter").alias("period"))
             .agg(F.count(F.lit(1)).alias("n")))
    m = _membership_ranges(t).select(F.col("organisation_id").alias("_mid"),
                                     F.col("start_period").alias("_lo"), F.col("end_period").alias("_hi"))
    j = per_q.join(m, F.col("organisation_id") == F.col("_mid"))
    uncovered = (j.groupBy("organisation_id", "period", "n")
                 .agg(F.count_if(F.col("period").between(F.col("_lo"), F.col("_hi"))).alias("_cov"))
                 .filter(F.col("_cov") == 0))
    return uncovered.groupBy("organisation_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.min("period").alias("first_period"), F.max("period").alias("last_period"))


def suggest_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register organisations whose names differ from an unresolved stored name only in case,
    spacing, ampersands or footnote digits, and whose validity covers the figure's quarter."""
    t = Tables(spark, tables_dir)
    keys = (_stored_keys(t, unresolved_only=True)
            .withColumn("_nf", name_normal_form("organisation_name"))
            .withColumn("_p", period_index("year", "quarter")))
    r = organisation_ranges(t.organisation).withColumn("_onf", name_normal_form("name"))
    j = keys.join(r, (F.col("_nf") == F.col("_onf"))
                  & F.col("_p").between(F.col("start_period"), F.col("end_period")))
    return j.select("organisation_name", "year", "quarter", F.col("id").alias("candidate_id"),
                    F.col("name").alias("candidate_name"))


def top_level_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow each organisation's open-ended group membership up to a group that is its own group
    or has none; cycles give NULL."""
    t = Tables(spark, tables_dir)
    current = (t.group_membership
               .filter(F.col("end_year").isNull() | F.col("end_quarter").isNull())
               .groupBy("organisation_id").agg(F.min("departmental_group_id").alias("parent")))
    nodes = (t.organisation.select(F.col("id").alias("node"))
             .unionByName(current.select(F.col("organisation_id").alias("node"))).distinct())
    edges = left_join_lookup(nodes, current, [("node", "organisation_id")]).select("node", "parent")
    walked = follow_pointers(edges)
    return t.organisation.select(F.col("id").alias("organisation_id")).join(
        walked.select(F.col("node").alias("organisation_id"), F.col("root").alias("top_group_id"),
                      "steps"), "organisation_id", "left")


def name_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain organisations that reuse a name: each id's predecessor is the other id of that name
    with the latest end before its start (ties: smaller id); roots have none."""
    r = organisation_ranges(Tables(spark, tables_dir).organisation)
    # As-of lookup per name: end events sorted with the start queries; a start sees the latest end
    # strictly before it (queries sort before ends at equal periods, smaller ids sort last).
    ends = r.select("name", F.col("end_period").alias("t"), F.lit(1).alias("kind"),
                    F.col("id").alias("end_id"), F.lit(None).cast("string").alias("q_id"))
    starts = r.select("name", F.col("start_period").alias("t"), F.lit(0).alias("kind"),
                      F.lit(None).cast("string").alias("end_id"), F.col("id").alias("q_id"))
    w = (Window.partitionBy("name").orderBy("t", "kind", F.col("end_id").desc())
         .rowsBetween(Window.unboundedPreceding, 0))
    asof = (ends.unionByName(starts)
            .withColumn("pred", F.last("end_id", ignorenulls=True).over(w))
            .filter(F.col("kind") == 0)
            .select(F.col("q_id").alias("id"), "name", "pred"))
    # A range ending before its own start would name itself; resolve those few rows exactly.
    selfish = asof.filter(F.col("pred") == F.col("id")).select("id", "name")
    rr = r.select(F.col("id").alias("a_id"), F.col("name").alias("a_name"),
                  F.col("end_period").alias("a_end"))
    b = selfish.join(r.select("id", F.col("start_period").alias("b_start")), "id")
    cand = b.join(rr, (F.col("a_name") == F.col("name")) & (F.col("a_id") != F.col("id"))
                  & (F.col("a_end") < F.col("b_start")))
    wb = Window.partitionBy("id").orderBy(F.col("a_end").desc(), "a_id")
    fixed = (cand.withColumn("_rn", F.row_number().over(wb)).filter(F.col("_rn") == 1)
             .select("id", F.col("a_id").alias("fixed_pred")))
    preds = (asof.join(fixed, "id", "left")
             .withColumn("pred", F.when(F.col("pred") == F.col("id"), F.col("fixed_pred"))
                         .otherwise(F.col("pred")))
             .select("id", "name", "pred"))
    walked = follow_pointers(preds.select(F.col("id").alias("node"), F.col("pred").alias("parent")))
    return preds.join(walked.select(F.col("node").alias("id"), F.col("root").alias("lineage_root"),
                                    F.col("steps").alias("position")), "id", "left").select(
        "id", "name", "lineage_root", "position")
