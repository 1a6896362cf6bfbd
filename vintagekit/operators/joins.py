"""Left joins to lookups that keep NULL keys off one reducer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_lookup(big: DataFrame, small: DataFrame, keys: list[tuple[str, str]],
                     residual: Column | None = None, how: str = "left") -> DataFrame:
    """Left (or anti/semi) join ``big`` to a lookup ``small`` on equal ``(big_col, small_col)`` keys.

    Column names of the two sides must not overlap. Spark chooses the join from the sizes it knows
    or measures. Rows of ``big`` whose first key is NULL can never match; their key is replaced by a
    value derived from the row that matches nothing, so a shuffle spreads them over all reducers
    instead of piling them onto the one that NULL hashes to.
    """
    if how not in ("left", "left_anti", "left_semi"):
        raise ValueError("how must be left, left_anti or left_semi")
    rest = [F.col(bk) == F.col(sk) for bk, sk in keys[1:]]
    if residual is not None:
        rest.append(residual)
    first_big, first_small = keys[0]
    salt = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in big.columns]).cast("string"))
    b = big.withColumn("_jk", F.coalesce(F.col(first_big).cast("string"), salt))
    s = small.withColumn("_sk", F.col(first_small).cast("string"))
    cond = reduce(lambda a, c: a & c, [F.col("_jk") == F.col("_sk")] + rest)
    out = b.join(s, cond, how)
    return out.drop("_jk", "_sk") if how == "left" else out.drop("_jk")
