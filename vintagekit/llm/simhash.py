"""Near-duplicate texts by SimHash fingerprints in a Gray-ordered hierarchical index.

A fingerprint sums up a text's word shingles in 64 bits; texts that differ little differ in few
bits. The index finds all pairs within a bit distance exactly: its upper nodes group fingerprints
that share a masked bit pattern, its lower levels share ever longer leading bits in Gray order, and
whole nodes are dropped once the differences met on the way down exceed the distance.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagekit.llm.common import arrow_udf, map_in_arrow, utf8
from vintagekit.llm.components import connected_components, merge_links
from vintagekit.runtime import cut_lineage

LEVEL_BITS = 8           # leading bits that each level of the index adds
MAX_PAIRS = 1 << 20      # node pairs compared at a time
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 for a text without words.

    A-Z count as a-z, words end at ASCII white space, and a text shorter than a shingle is one.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
    shingles = map(b" ".join, zip(*runs))
    hash_one = partial(xxhash.xxh64_intdigest, seed=42)
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, SHINGLES_AT_ONCE):
        n = min(SHINGLES_AT_ONCE, total - at)
        hashes = np.fromiter(map(hash_one, (s for s, _ in zip(shingles, range(n)))), ">u8", n)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(n, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total).view(">i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """``fingerprint`` of each text; NULL counts as empty."""
    @arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], pa.int64())
    return run(utf8(text))


def as_hex(number: Column) -> Column:
    """A signed 64-bit number as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(number), 16, "0"))


def shared_masks(max_distance: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``max_distance`` agree on at least one.

    64 bits are cut into ``max_distance + 4`` blocks; a mask leaves ``max_distance`` of them out.
    At a distance of 2 a pattern leaves 22 bits free, so an upper node never holds more than
    4 million fingerprints, however skewed the corpus.
    """
    blocks = np.array_split(np.arange(64), max_distance + 4)
    everything = (1 << 64) - 1
    return [everything ^ sum(1 << int(b) for block in out for b in block) for out in combinations(blocks, max_distance)]


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in Gray order, where neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def link_close(group: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ``prints`` and, for each, the position of the first one it is linked to, directly or not.

    ``group`` numbers the upper node of each fingerprint; only members of one node are compared.
    """
    order = np.lexsort((gray_rank(prints), group))
    group, prints = group[order], prints[order]
    parent = np.arange(len(prints))
    fresh = np.r_[True, group[1:] != group[:-1]]
    starts = [np.flatnonzero(fresh)]
    for bits in range(LEVEL_BITS, 65, LEVEL_BITS):
        top = prints >> np.uint64(64 - bits)
        starts.append(np.flatnonzero(fresh | np.r_[True, top[1:] != top[:-1]]))
    several = np.flatnonzero(np.diff(np.r_[starts[0], len(prints)]) > 1)
    todo = [(0, several, several, np.zeros(len(several), np.int64))]
    while todo:
        level, a, b, differ = todo.pop()
        if level == len(starts) - 1:
            apart = a != b
            parent = merge_links(parent, starts[level][a[apart]], starts[level][b[apart]])
            continue
        child = np.searchsorted(starts[level + 1], np.r_[starts[level], len(prints)])
        width_b = child[b + 1] - child[b]
        count = (child[a + 1] - child[a]) * width_b
        if count.sum() > MAX_PAIRS and len(a) > 1:
            half = len(a) // 2
            todo += [(level, a[:half], b[:half], differ[:half]), (level, a[half:], b[half:], differ[half:])]
            continue
        pair = np.repeat(np.arange(len(a)), count)
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        x, y = child[a[pair]] + nth // width_b[pair], child[b[pair]] + nth % width_b[pair]
        shift = np.uint64(64 - LEVEL_BITS * (level + 1))
        met = np.bitwise_count(((prints[starts[level + 1][x]] ^ prints[starts[level + 1][y]]) >> shift) & np.uint64(255))
        total = differ[pair] + met
        keep = (total <= max_distance) & (x <= y)
        todo.append((level + 1, x[keep], y[keep], total[keep]))
    return prints, parent


def close_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints of ``prints (fp)`` exactly as all
    pairs within ``max_distance`` bits would, with at most one link per fingerprint and upper node."""
    signed = [m - (1 << 64) if m >> 63 else m for m in shared_masks(max_distance)]
    nodes = prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed]))
                          .alias("mask", "pattern"))
    nodes = nodes.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern").select("mask", "pattern", "fp")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def search(batches):
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([held, [c.to_numpy().astype(np.int64) for c in batch.columns]], axis=1)
            fresh = np.flatnonzero((np.diff(rows[:2]) != 0).any(0)) + 1
            cut = fresh[-1] if len(fresh) else 0       # the last node may go on in the next batch
            if cut:
                yield links(rows[:, :cut])
            held = rows[:, cut:]
        if held.shape[1]:
            yield links(held)

    def links(rows):
        group = np.cumsum(np.r_[True, (np.diff(rows[:2]) != 0).any(0)])
        found, parent = link_close(group, rows[2].view(np.uint64), max_distance)
        moved = np.flatnonzero(parent != np.arange(len(parent)))
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)[i]) for i in (moved, parent[moved])], schema=schema)

    return map_in_arrow(nodes, search, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``(id, fp, root, component_id)``: each text's fingerprint, one fingerprint that stands for its
    group, and the smallest id in the group.

    Texts are linked when their fingerprints differ in at most ``max_distance`` bits, and through
    one another. NULL and empty texts have fingerprint 0 and are linked like any other. Rows with a
    NULL id take part; their component has the smallest id that is not NULL, or none. Repeated rows
    give repeated rows.
    """
    marked = cut_lineage(docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("fp")),
                         "fingerprints")
    firsts = cut_lineage(marked.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(close_links(firsts.select("fp"), max_distance))
    members = cut_lineage(firsts.join(roots, F.col("fp") == F.col("node"), "left")
                          .select("fp", "first_id", F.coalesce("root", "fp").alias("root")), "members")
    smallest = cut_lineage(members.groupBy("root").agg(F.min("first_id").alias("component_id")), "smallest-ids")
    labels = cut_lineage(members.join(smallest, "root").select("fp", "root", "component_id"), "labels")
    return marked.join(labels, "fp").select("id", "fp", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near-duplicate texts, that of the smallest id.

    Of repeated rows one stays. All columns are kept.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_distance)
    kept = (groups.where(F.col("id").eqNullSafe(F.col("component_id"))).groupBy("root")
            .agg(F.min(F.struct("id", "fp")).alias("first"))
            .select(_row_key(F.col("first.id"), F.col("first.fp")).alias("kept")))
    key = _row_key(F.col(id_col), fingerprint_column(F.col(text_col), shingle_words))
    found = docs.select(F.struct("*").alias("row"), key.alias("key")).join(cut_lineage(kept, "kept"), F.col("key") == F.col("kept"), "left_semi")
    return found.dropDuplicates(["key"]).select("row.*")


def _row_key(row_id: Column, prints: Column) -> Column:
    return F.concat_ws("/", F.coalesce(row_id.cast("string"), F.lit("none")), prints.cast("string"))
