"""Small table-shaping steps shared by the loads: row ids, stored types, batch unions, boundaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def add_row_ids(df: DataFrame, key: Sequence[str] | None = None, name: str = "id") -> DataFrame:
    """Prepend a UUID text column.

    Without ``key`` each row gets a fresh random UUID (materialise the result before using it
    twice, since a recomputation draws new ones). With ``key`` the id is derived from the key
    values, so re-running gives the same ids: a SHA-256 of the JSON of the key (which, unlike a
    plain concatenation, keeps NULLs and separators apart), cut to UUID shape.
    """
    if key is None:
        uid = F.expr("uuid()")
    else:
        h = F.sha2(F.to_json(F.struct(*[F.col(k) for k in key])), 256)
        uid = F.concat_ws("-", *[F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    return df.select(uid.alias(name), *df.columns)


def conform_schema(df: DataFrame, schema: StructType, max_lengths: Mapping[str, int] | None = None) -> DataFrame:
    """Select ``schema``'s columns in its order and types; a string longer than its limit in
    ``max_lengths`` fails the job (a cast to a sized string type would not reject it)."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        limit = (max_lengths or {}).get(f.name)
        if limit is not None:
            c = F.when(F.length(c) > limit, F.raise_error(
                F.concat(F.lit(f"{f.name} longer than {limit} characters: "), c))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def boundary_rows(df: DataFrame, by: str, order: str, value: str) -> DataFrame:
    """First and last ``value`` per ``by`` in ``order`` (e.g. sheet order), with map-side partial
    aggregation, so a large group never gathers in one place."""
    pair = F.struct(F.col(order).alias("o"), F.col(value).alias("v"))
    return df.groupBy(by).agg(F.min(pair)["v"].alias(f"first_{value}"),
                              F.max(pair)["v"].alias(f"last_{value}"))


def join_latest(df: DataFrame, latest: DataFrame, key: str, prefix: str) -> DataFrame:
    """Left-join the present-day successor lookup on ``key``; its columns come back prefixed."""
    from vintagekit.operators.joins import left_join_lookup
    lk = latest.select(*[F.col(c).alias(prefix + c) for c in latest.columns])
    return left_join_lookup(df, lk, [(key, prefix + "organisation_id")])
