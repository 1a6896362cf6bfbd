"""Effective-dated lookups: interval joins and name-to-id resolution at a period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagekit.functions.periods import period_index, validity_bounds
from vintagekit.operators.joins import left_join_lookup


def organisation_ranges(organisation: DataFrame) -> DataFrame:
    """``(id, name, start_period, end_period)`` of the register's own validity; NULL parts open a bound."""
    start, end = validity_bounds("start_year", "start_quarter", "end_year", "end_quarter")
    return organisation.select("id", "name", start.alias("start_period"), end.alias("end_period"))


def join_valid_at(facts: DataFrame, dim: DataFrame, fact_key: str, period: Column | str,
                  dim_key: str = "id", start: str = "start_period", end: str = "end_period",
                  prefix: str = "dim_") -> DataFrame:
    """Left interval join: equal key and ``start <= period <= end`` (both inclusive).

    Every dimension column comes back with ``prefix``. Several matching ranges give several rows;
    none gives NULLs. The equality key is always part of the join, so this is a hash or sort-merge
    join with a range residual, never a nested loop.
    """
    d = dim.select(*[F.col(c).alias(prefix + c) for c in dim.columns])
    p = F.col(period) if isinstance(period, str) else period
    f = facts.withColumn("_period", p)
    residual = F.col("_period").between(F.col(prefix + start), F.col(prefix + end))
    return left_join_lookup(f, d, [(fact_key, prefix + dim_key)], residual).drop("_period")


def resolve_entity_ids(df: DataFrame, organisation: DataFrame, name: str = "organisation_name",
                       year: str = "year", quarter: str = "quarter",
                       id_col: str = "organisation_id", count_col: str | None = None) -> DataFrame:
    """Attach the id of the single organisation whose name equals ``name`` and whose validity covers
    the row's period; NULL when none, several, or the period is NULL. The row count never changes.

    The match is computed once per distinct (name, period) and joined back, so the register is
    scanned against a few thousand keys, not against every figure.
    """
    p = period_index(year, quarter)
    keys = (df.select(F.col(name).alias("_rk_name"), p.alias("_rk_period"))
            .where(F.col("_rk_name").isNotNull() & F.col("_rk_period").isNotNull())
            .distinct())
    ranges = organisation_ranges(organisation).select(
        F.col("id").alias("_org_id"), F.col("name").alias("_org_name"),
        F.col("start_period").alias("_org_lo"), F.col("end_period").alias("_org_hi"))
    cand = keys.join(ranges, (F.col("_rk_name") == F.col("_org_name"))
                     & F.col("_rk_period").between(F.col("_org_lo"), F.col("_org_hi")))
    lookup = (cand.groupBy("_rk_name", "_rk_period")
              .agg(F.count(F.lit(1)).alias("_lk_n"), F.min("_org_id").alias("_lk_id"))
              .select(F.col("_rk_name").alias("_lk_name"), F.col("_rk_period").alias("_lk_period"),
                      "_lk_n", "_lk_id"))
    out = left_join_lookup(df.withColumn("_lk_p", p), lookup,
                           [(name, "_lk_name"), ("_lk_p", "_lk_period")])
    out = out.withColumn(id_col, F.when(F.col("_lk_n") == 1, F.col("_lk_id")).cast("string"))
    if count_col:
        out = out.withColumn(count_col, F.coalesce(F.col("_lk_n"), F.lit(0)).cast("int"))
    return out.drop("_lk_p", "_lk_name", "_lk_period", "_lk_n", "_lk_id")
