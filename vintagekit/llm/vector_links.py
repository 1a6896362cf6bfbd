"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors that point the same way lie close together on any line they are projected onto. All vectors
of a block are sorted along many random lines; every vector opens a window around itself on each,
and pairs that share enough windows are verified by their cosine. Window and count follow from the
cosine asked for and the recall wanted, not from the data.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagekit.llm.common import send_package
from vintagekit.llm.components import connected_components, merge_links
from vintagekit.runtime import cut_lineage

LINES = 24                   # random projections
WINDOW = 1.5                 # half width, in standard deviations of a just close enough pair's gap
RECALL = 0.98                # of pairs exactly at the cosine asked for; closer ones are found more surely
BLOCK_ROWS = 2048            # vectors compared with as many others in one task's step
QUERIES = 256


def least_count(lines: int = LINES, window: float = WINDOW, recall: float = RECALL) -> int:
    """The largest number of shared windows that ``recall`` of just close enough pairs reach."""
    hit = math.erf(window / math.sqrt(2))
    chance = lambda n: math.comb(lines, n) * hit**n * (1 - hit) ** (lines - n)
    return max(n for n in range(lines + 1) if sum(chance(i) for i in range(n, lines + 1)) >= recall)


def close_pairs(queries: np.ndarray, data: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all found pairs of unit vectors with at least ``cosine``."""
    lines = np.random.default_rng(7).standard_normal((LINES, queries.shape[1]))
    half, least = WINDOW * math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9, least_count()
    along = data @ lines.T
    order = np.argsort(along, axis=0)
    found_q, found_d = [], []
    for at in range(0, len(queries), QUERIES):
        some = queries[at: at + QUERIES]
        centres = some @ lines.T
        counts = np.zeros((len(some), len(data)), np.uint8)
        for line in range(LINES):
            here = order[:, line]
            values = along[here, line]
            low = np.searchsorted(values, centres[:, line] - half)
            high = np.searchsorted(values, centres[:, line] + half, "right")
            size = high - low
            row = np.repeat(np.arange(len(some)), size)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            counts[row, here[low[row] + nth]] += 1
        q, d = np.nonzero(counts >= least)
        near = np.einsum("ij,ij->i", some[q], data[d]) >= cosine
        found_q.append(q[near] + at)
        found_d.append(d[near])
    return np.concatenate(found_q), np.concatenate(found_d)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL or non-finite component, and not all zeros."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def link_vectors(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id",
                 vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row.

    Vectors are compared if their groups are equal and not NULL and they have equally many
    components, and linked if their cosine is at least ``cosine``. Vectors that are NULL, zero or
    hold NULL or non-finite components link with nothing, nor do rows without id. ``n_links`` counts
    the other rows linked directly, ``component_id`` is the smallest id reachable, and ``kept``
    marks that row.

    Equal vectors are compared once, as one class. A group's classes are cut into blocks, each task
    compares two blocks, and only counts and one link per class leave it, so a group of any size is
    spread evenly; the number of block pairs still grows with the square of a group's classes.
    """
    vector = F.col(vector_col)
    key = F.when(usable(vector) & F.col(group_col).isNotNull() & F.col(id_col).isNotNull(),
                 F.struct(F.xxhash64(F.lit(1), group_col, vector_col).alias("a"), F.xxhash64(F.lit(2), group_col, vector_col).alias("b")))
    rows = vectors.select(F.col(id_col).alias("id"), key.alias("key"), F.col(group_col).alias("group"), vector.cast("array<double>").alias("vector"))
    classes = cut_lineage(rows.where("key is not null").groupBy("key")
                          .agg(F.min("id").alias("first_id"), F.count("*").alias("members"),
                               F.first(F.struct("group", F.size("vector").alias("width"))).alias("group"), F.first("vector").alias("vector")),
                          "vector-classes")
    sizes = cut_lineage(classes.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")).withColumnRenamed("group", "of"), "blocks")
    block = F.pmod(F.xxhash64("first_id"), "blocks").cast("int")
    dealt = (classes.join(sizes, F.col("group") == F.col("of")).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("group", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "first_id", "members", "vector"))

    def compare(table: pa.Table) -> pa.Table:
        ids, members = table["first_id"].to_numpy(), table["members"].to_numpy()
        data = np.stack(table["vector"].to_pylist())
        data /= np.abs(data).max(axis=1, keepdims=True)
        data /= np.linalg.norm(data, axis=1, keepdims=True)
        first = table["block"].to_numpy() == table["x"].to_numpy()
        left, right = np.flatnonzero(first), np.flatnonzero(~first)
        same = len(right) == 0 and table["x"][0] == table["y"][0]
        if same:
            right = left
        a, b = close_pairs(data[left], data[right], cosine) if len(left) and len(right) else (left[:0], left[:0])
        a, b = left[a], right[b]
        a, b = (a[a < b], b[a < b]) if same else (a, b)
        linked = np.bincount(a, members[b], len(ids)) + np.bincount(b, members[a], len(ids))
        order = np.argsort(ids, kind="stable")
        place = np.argsort(order)
        root = ids[order][merge_links(np.arange(len(ids)), place[a], place[b])[place]]
        some = linked > 0
        return pa.table({"class": ids[some], "linked": linked[some].astype(np.int64), "root": root[some]})

    send_package(vectors.sparkSession)
    found = cut_lineage(dealt.groupBy("group", "x", "y").applyInArrow(compare, "class long, linked long, root long"), "vector-links")
    roots = connected_components(found.select(F.col("class").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("class").agg(F.sum("linked").alias("linked"))
    labels = cut_lineage(classes.select("key", "first_id", "members")
                         .join(linked, F.col("first_id") == F.col("class"), "left").join(roots, F.col("first_id") == F.col("node"), "left")
                         .select(F.col("key").alias("class_key"), (F.col("members") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                                 F.coalesce("root", "first_id").alias("component_id")), "vector-labels")
    spread = F.coalesce("key", F.struct(F.xxhash64("id").alias("a"), F.lit(None).cast("long").alias("b")))
    return (rows.select("id", spread.alias("key")).join(labels, F.col("key") == F.col("class_key"), "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))
