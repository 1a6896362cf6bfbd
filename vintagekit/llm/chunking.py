"""Document fingerprints from content-defined chunks.

A rolling gear hash of the last bytes decides where a text is cut, so an insertion or deletion
moves only the cuts around it. Cuts are harder to come by before a chunk's normal size and easier
after, which keeps chunks near that size. A fingerprint lists each chunk's digest and length, and
the share of one text's length that lies in chunks of another measures how far it is contained.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vintagekit.llm.common import arrow_udf, id_splits, map_in_arrow, range_number

SMALLEST, NORMAL, LARGEST = 16, 48, 256      # bytes in a chunk
HARD_BITS, EASY_BITS = 7, 4                  # zero bits that a cut needs before and after NORMAL
GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, dtype=np.uint32)
WINDOW_DOUBLINGS = 5                         # the hash covers 2 ** 5 bytes


def cuts(data: bytes) -> list[int]:
    """End of each chunk of ``data``; none for no bytes."""
    rolling = GEAR[np.frombuffer(data, np.uint8)]
    for doubling in range(WINDOW_DOUBLINGS):
        width = 1 << doubling
        rolling[width:] += rolling[:-width] << np.uint32(width)
    top = rolling >> np.uint32(32 - HARD_BITS)
    easy = np.flatnonzero(top >> np.uint32(HARD_BITS - EASY_BITS) == 0)
    hard = top[easy] == 0
    ends, start, size = [], 0, len(data)
    for at, is_hard in zip((easy + 1).tolist(), hard.tolist()):
        while at - start > LARGEST:
            start += LARGEST
            ends.append(start)
        if at - start >= (SMALLEST if is_hard else NORMAL):
            ends.append(at)
            start = at
    while size - start > LARGEST:
        start += LARGEST
        ends.append(start)
    return ends + [size] if size > start else ends


def fingerprint(data: bytes) -> str:
    """``digest:length`` of every distinct chunk and how often it occurs, sorted; empty for no bytes.

    Digests are 10 hex digits, lengths are total bytes over all occurrences.
    """
    sizes: dict[str, int] = {}
    start = 0
    for end in cuts(data):
        digest = xxhash.xxh3_64_hexdigest(data[start:end])[:10]
        sizes[digest] = sizes.get(digest, 0) + end - start
        start = end
    return " ".join(f"{d}:{n}" for d, n in sorted(sizes.items()))


def chunk_sizes(print_: str) -> dict[str, int]:
    return {c[:10]: int(c[11:]) for c in print_.split()}


def likeness(a: str, b: str) -> float:
    """Share of the shorter text's length that lies in chunks of the longer one.

    1 for equal fingerprints, two empty ones included; 0 if nothing is shared or one is empty.
    """
    if a == b:
        return 1.0
    x, y = chunk_sizes(a), chunk_sizes(b)
    smaller = min(sum(x.values()), sum(y.values()))
    return sum(min(n, y[d]) for d, n in x.items() if d in y) / smaller if smaller else 0.0


def fingerprint_column(text: Column) -> Column:
    """``fingerprint`` of each text's UTF-8 bytes; NULL counts as empty."""
    @arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t) for t in texts.to_pylist()], pa.string())
    return run(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))


def likeness_column(a: Column, b: Column) -> Column:
    """``likeness`` of two fingerprint columns; NULL counts as empty."""
    @arrow_udf("double")
    def run(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array(map(likeness, x.to_pylist(), y.to_pylist()), pa.float64())
    return run(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit("")))


def with_next_text(docs: DataFrame, compute: Callable, schema: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Apply ``compute(id, text, next_text)`` to every text and the one after it in descending id order.

    After the last text comes the first. NULL texts count as empty, rows with a NULL id come last,
    and rows with one id follow each other in the order of their texts. ``compute`` returns a tuple
    of ``schema``'s columns.

    Ids are dealt out by range. The text that opens a range also goes, as a guest, to the range
    before it, whose last row it follows; each text moves once and no task needs more than two.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    splits = id_splits(rows, "id")
    count = max(1, len(splits))
    own = range_number(F.col("id"), splits)
    opens_range = F.col("id").isin(splits) if splits else F.lit(True)
    home = F.struct(own.alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(((own + 1) % count).cast("int").alias("range"), F.lit(True).alias("guest"))
    dealt = (rows.select("id", "text", F.explode(F.when(opens_range, F.array(home, guest)).otherwise(F.array(home))).alias("to"))
             .select("id", "text", "to.*").repartitionById(count, F.col("range"))
             .sortWithinPartitions("guest", F.col("id").desc_nulls_last(), "text"))

    def run(batches):
        before = None
        for batch in batches:
            done = []
            for row_id, text, is_guest in zip(*(c.to_pylist() for c in batch.columns)):
                if before:
                    done.append(compute(*before, text))
                before = None if is_guest else (row_id, text)
                if is_guest:
                    break
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), arrow.types)], schema=arrow)
            if before is None:
                break
        for _ in batches:
            pass

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return map_in_arrow(dealt.select("id", "text", "guest"), run, schema)
