"""Ranked lexical search by scanning the documents, without an index of them.

All terms of the searched items go into one Aho-Corasick automaton, each guarded by a space on both
sides, so that one pass over a document counts every term's whole-word occurrences. The automaton's
outputs lead to the items that hold the term. Only the automaton is sent out; documents stay where
they are, and each task passes on no more than its best documents for each item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.llm.common import map_in_arrow, resident, utf8
from vintagekit.runtime import cut_lineage

#: Letters, digits and bytes beyond ASCII as they are, with A-Z as a-z; others as spaces.
TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
BLOCK_BYTES = 4_000_000       # text of the items that share one automaton, about
LENGTH_SHARE = 90             # how much of a document's weight depends on its length, in per cent
CELLS = 4_000_000             # scores that a task holds at once


def automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        found.add_word(f" {term} ", number)
    found.make_automaton()
    return found


def term_counts(docs: DataFrame, terms: tuple[str, ...]) -> DataFrame:
    """``(id, size, terms, times)`` for every row of ``docs (id, text)``: the number of all its terms, and
    which of ``terms`` it holds how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        guarded = resident(automaton, terms) if terms else None
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text").to_pylist():
                plain = text.translate(TERM_BYTES)
                sizes.append(len(plain.split()))
                found.append(Counter(map(itemgetter(1), guarded.iter(f" {plain.decode('latin-1')} "))) if guarded else {})
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array([list(f) for f in found], pa.list_(pa.int32())),
                 pa.array([list(f.values()) for f in found], pa.list_(pa.int64()))], ["id", "size", "terms", "times"])

    kind = docs.schema["id"].dataType.simpleString()
    return map_in_arrow(docs, count, f"id {kind}, size long, terms array<int>, times array<long>")


def best_of(items: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` best entries of each item; equal scores by ascending id."""
    order = np.lexsort((ids, -scores, items))
    first = np.searchsorted(items[order], items[order])
    return order[np.arange(len(order)) - first < count]


def search_block(docs: DataFrame, items: list[tuple], item_kind: str, count: int) -> DataFrame:
    """The best documents of ``docs (id, text)`` for each of ``items``, pairs of id and set of terms."""
    terms = tuple(sorted(set().union(*(t for _, t in items))))
    counted = cut_lineage(term_counts(docs, terms), "term-counts")
    n_docs, total = counted.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    holding = {r.term: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(terms))], np.int64)
    number = {t: i for i, t in enumerate(terms)}
    links = np.array(sorted((number[t], i) for i, (_, held) in enumerate(items) for t in held), np.int64).reshape(-1, 2)
    starts = np.searchsorted(links[:, 0], np.arange(len(terms) + 1))
    names = [i for i, _ in items]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = None
        for batch in batches:
            for at in range(0, batch.num_rows, step := max(1, CELLS // len(items))):
                top = keep(top, batch.slice(at, step))
        if top is not None:
            where, ids, scores = top
            yield pa.RecordBatch.from_arrays([pa.array([names[i] for i in where]), pa.array(ids), pa.array(scores)], ["item_id", "id", "score"])

    def keep(top, batch: pa.RecordBatch):
        held, times = batch.column("terms"), batch.column("times").flatten().to_numpy()
        doc = np.repeat(np.arange(batch.num_rows), held.value_lengths().to_numpy())
        term = held.flatten().to_numpy()
        long = 100 - LENGTH_SHARE + LENGTH_SHARE * batch.column("size").to_numpy() * n_docs // max(1, total)
        part = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * long[doc]))
        spread = starts[term + 1] - starts[term]                   # items that hold each term
        first = np.repeat(starts[term] - np.cumsum(spread) + spread, spread)
        cell = np.repeat(doc, spread) * len(items) + links[first + np.arange(len(first)), 1]
        # Sums stay below 2 ** 53, where doubles are exact.
        scores = np.bincount(cell, np.repeat(part, spread), batch.num_rows * len(items)).reshape(-1, len(items))
        least = np.partition(scores, -count, axis=0)[-count] if len(scores) > count else 0
        row, item = np.nonzero((scores >= least) & (scores > 0))
        found = item, batch.column("id").to_numpy(zero_copy_only=False)[row], scores[row, item].astype(np.int64)
        found = found if top is None else tuple(map(np.concatenate, zip(top, found)))
        best = best_of(*found, count)
        return tuple(f[best] for f in found)

    kind = counted.schema["id"].dataType.simpleString()
    return map_in_arrow(counted.where("id is not null"), score, f"item_id {item_kind}, id {kind}, score long")


def search(docs: DataFrame, items: DataFrame, count: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(item_id, rank, id, score)``: each item's ``count`` best documents, ranked by the terms they share.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. Rare terms count
    more, repeats ever less, and long documents less. Equal scores rank by ascending id, copies of a row each
    for itself. Documents that score nothing aren't listed. Rows of one item id are one item. NULL texts
    have no terms; documents without an id count in the statistics but can't be listed.

    Items are searched in blocks of about ``BLOCK_BYTES`` of text, each with a scan of the documents, so that
    an automaton fits a worker's memory however many items there are.
    """
    texts = items.select(F.col(item_col).alias("item_id"), utf8(F.col(item_text_col)).alias("text"))
    blocks = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    docs = docs.select(F.col(id_col).alias("id"), utf8(F.col(text_col)).alias("text"))
    kind = texts.schema["item_id"].dataType.simpleString()
    found = []
    for block in range(blocks):
        terms: dict = {}
        for row in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            held = bytes(row.text).translate(TERM_BYTES).split()
            terms.setdefault(row.item_id, set()).update(t.decode("latin-1") for t in held)
        if terms:
            found.append(search_block(docs, list(terms.items()), kind, count))
    if not found:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, id {docs.schema['id'].dataType.simpleString()}, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= count).select("item_id", "rank", "id", "score")
