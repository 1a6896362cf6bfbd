"""Vintage handling: choose the best available figure, and split wide release rows into vintages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.config import ORIGINAL, RESTATED


def vintage_rank(original: Column | str = "original", priority: Sequence[str] = (RESTATED,)) -> Column:
    """0 for the first preferred vintage, 1 for the next, ...; any other value ranks last."""
    c = F.col(original) if isinstance(original, str) else original
    expr = None
    for i, v in enumerate(priority):
        expr = F.when(c == v, F.lit(i)) if expr is None else expr.when(c == v, F.lit(i))
    return expr.otherwise(F.lit(len(priority)))


def prefer_vintage(df: DataFrame, null_keys: str = "collapse",
                   priority: Sequence[str] = (RESTATED,),
                   ties: Sequence[Column | str] = ("organisation_name", "id")) -> DataFrame:
    """Keep one whole row per organisation and quarter: restated first, then in the order of ``ties``.

    ``null_keys="collapse"`` puts all rows with a NULL ``organisation_id`` of a quarter in one
    group (the stored-report convention); ``"by_name"`` keeps them apart by organisation name.
    Whole rows are chosen, so measures are never mixed across vintages.

    Plan: ``row_number() == 1`` lets Spark insert a partial group limit before the shuffle, so a
    hot group (the shared total row, or the NULL-id group) is cut to one row per map task first.
    """
    if null_keys not in ("collapse", "by_name"):
        raise ValueError("null_keys must be 'collapse' or 'by_name'")
    part = [F.col("organisation_id"), F.col("year"), F.col("quarter")]
    if null_keys == "by_name":
        part.append(F.when(F.col("organisation_id").isNull(), F.col("organisation_name")))
    w = Window.partitionBy(*part).orderBy(vintage_rank("original", priority), *ties)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def unpivot_vintages(rows: DataFrame, new_year: str, new_quarter: str, prev_year: str,
                     prev_quarter: str, keep: Sequence[str]) -> DataFrame:
    """Each wide release row gives two long rows in one pass over the data.

    ``Original``: the new period with ``new_headcount``/``new_fte``; ``Restated``: the previous
    period with ``prev_headcount``/``prev_fte``. Columns in ``keep`` are carried on both rows.
    """
    def vintage(label, y, q, hc, fte):
        return F.struct(F.lit(label).alias("original"), F.col(y).cast("int").alias("year"),
                        F.col(q).cast("int").alias("quarter"), F.col(hc).alias("headcount"),
                        F.col(fte).alias("fte"))
    both = F.array(vintage(ORIGINAL, new_year, new_quarter, "new_headcount", "new_fte"),
                   vintage(RESTATED, prev_year, prev_quarter, "prev_headcount", "prev_fte"))
    return rows.select(*keep, F.inline(both))
