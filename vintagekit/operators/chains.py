"""Following parent pointers to their end (group hierarchies, name lineages) by pointer doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagekit.operators.joins import left_join_lookup
from vintagekit.runtime import cut_lineage


def follow_pointers(edges: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """Walk every node to the end of its parent chain.

    ``edges`` has one row per node; ``parent`` is NULL for a root, and a node that is its own
    parent is a root too. Parents that have no row of their own are roots. Returns
    ``(node, root, steps)``; nodes whose walk runs into a cycle get NULL ``root`` and ``steps``.

    Pointer doubling: each round replaces a node's pointer by its pointer's pointer and adds the
    distances, so a chain of length L settles in about log2(L) rounds. Each round is one join on
    the pointer and a checkpoint into the shared folder, so lineage stays short and a lost
    executor only recomputes the last round. After enough rounds to cover every node, unsettled
    pointers can only be on a cycle.
    """
    e = edges.select(F.col(node).alias("node"), F.col(parent).alias("parent"))
    orphans = (e.filter(F.col("parent").isNotNull()).select(F.col("parent").alias("node"))
               .join(e.select("node"), "node", "left_anti").distinct()
               .withColumn("parent", F.lit(None).cast("string")))
    e = e.unionByName(orphans)
    moves = F.col("parent").isNotNull() & (F.col("parent") != F.col("node"))
    state = cut_lineage(e.select(
        "node",
        F.when(moves, F.col("parent")).otherwise(F.col("node")).alias("ptr"),
        F.when(moves, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist")))
    n_nodes = state.count()
    reach = 1
    while True:
        nxt = state.select(F.col("node").alias("_n_node"), F.col("ptr").alias("_n_ptr"),
                           F.col("dist").alias("_n_dist"))
        j = left_join_lookup(state, nxt, [("ptr", "_n_node")])
        # Only a root has distance 0; a pointer that came round a cycle to itself has not.
        settled = F.col("_n_dist") == 0
        unsettled = j.filter(~settled).limit(1).count()
        if unsettled == 0 or reach > n_nodes:
            break
        state = cut_lineage(j.select(
            "node", F.col("_n_ptr").alias("ptr"), (F.col("dist") + F.col("_n_dist")).alias("dist")))
        reach *= 2
    return j.select("node", F.when(settled, F.col("ptr")).alias("root"),
                    F.when(settled, F.col("dist")).cast("int").alias("steps"))
