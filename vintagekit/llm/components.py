"""Connected components over links, first inside a task, then across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagekit.runtime import cut_lineage


def merge_links(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of ``parent`` that the links ``a[i] - b[i]`` connect.

    ``parent[i]`` is the smallest member of i's tree, before and after. Keeping this array instead
    of the links turns a group with millions of close pairs into one row per member.
    """
    while True:
        pa, pb = parent[a], parent[b]
        apart = pa != pb
        if not apart.any():
            return parent
        a, b, pa, pb = a[apart], b[apart], pa[apart], pb[apart]
        np.minimum.at(parent, np.maximum(pa, pb), np.minimum(pa, pb))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``, root being its component's smallest node.

    Every round links each node's larger neighbours, then its smaller ones, to the smallest node
    it sees, until nothing changes; components become stars after about log(size) rounds. Rounds
    are written to the shared checkpoint folder, so lost executors cost no more than one round,
    and minima are written before they are joined, so Spark can split the tasks of a hot node.
    Links with a NULL end and links of a node to itself are ignored.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _link_to_smallest(both, both.where("b > a"))
        links = _link_to_smallest(links, links)
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _link_to_smallest(seen: DataFrame, moved: DataFrame) -> DataFrame:
    """Link the ``b`` of each moved link, and its ``a``, to the smallest node that ``a`` sees."""
    smallest = cut_lineage(seen.groupBy(F.col("a").alias("at")).agg(F.least("at", F.min("b")).alias("low")), "smallest")
    ends = moved.join(smallest, F.col("a") == F.col("at")).select("b", "low")
    own = smallest.select(F.col("at").alias("b"), "low")
    out = ends.union(own).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return cut_lineage(out, "links")


def _state(links: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).first())
