"""Spelling variants by pivotal grams.

Two words that differ by one letter share most of their letter pairs. Every word has two pivots, rare
letter pairs that don't overlap, so that one edit leaves at least one of them whole. If the rarest
pairs of one word end before those of the other, its surviving pivot is among the other's. So it is
enough to look each word's pivots up among the rarest pairs of other words.

A pivot's place limits what can match. An edit before the second pivot leaves that pivot and all that
follows; any other leaves the first pivot and all before it. The edited side keeps one of its halves.
All these letters are looked up together, so that few words are found that differ by more, and the words
found are compared in full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagekit.llm.common import map_in_arrow
from vintagekit.operators.chains import follow_pointers
from vintagekit.runtime import cut_lineage

#: ASCII and Latin-1 letters as they are, with A-Z as a-z; all else as spaces.
LETTERS = bytes(b if chr(b).isascii() and chr(b).isalpha() or b >= 0xC0 else 32 for b in range(256)).lower()
HELD_WORDS = 300_000      # distinct words a task counts before it passes them on


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)`` over whole texts: runs of the letters A-Z, a-z and U+00C0 to U+00FF, with only A-Z
    in lower case. NULL texts have no words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update((text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split())
                if len(found) > HELD_WORDS:
                    yield as_batch(found)
                    found.clear()
        yield as_batch(found)

    def as_batch(found: Counter) -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in found], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], ["word", "n"])

    # NULL texts go along: a filter on texts that a Python function made would have them made twice.
    texts = docs.select(F.col(text_col).cast("string"))
    return map_in_arrow(texts, count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def cheapest_apart(pairs: list[tuple[int, int]]) -> tuple[int, int]:
    """Positions of the two letter pairs that don't overlap and are rarest in total.

    ``pairs`` holds ``(position, frequency)`` in order of position. Dynamic programming: the best choice that
    ends with a pair is that pair and the rarest of those that end before it starts.
    """
    best, rarest, passed = (float("inf"), 0, 0), (float("inf"), 0), 0
    for at, frequency in pairs:
        while pairs[passed][0] <= at - 2:
            rarest = min(rarest, pairs[passed][::-1])
            passed += 1
        best = min(best, (rarest[0] + frequency, rarest[1], at))
    return best[1:]


def signatures(word: str, frequency: dict[str, int]) -> tuple[list[int], tuple[int, int]]:
    """Positions of a word's rarest letter pairs, three and all as rare as the third, and of its pivots."""
    order = [(frequency[word[i: i + 2]], word[i: i + 2]) for i in range(len(word) - 1)]
    last = sorted(order)[2]
    rarest = [i for i, o in enumerate(order) if o <= last]
    return rarest, cheapest_apart([(i, order[i][0]) for i in rarest])


def unedited(at: Column, before: bool, more: tuple[int, ...] = (0,)) -> list[Column]:
    """Digests of what one edit before the letter pair at ``at``, or else after it, can leave of ``word``.

    The edit is in the first or the second half of that side. ``more`` tells how many letters more that side
    may have in the other word, whose halves count.
    """
    word, size = F.col("word"), F.length("word")
    first, rest = F.substr(word, F.lit(1), at if before else at + 2), F.substr(word, at + 1 if before else at + 3)
    still, side, length = (rest, first, at) if before else (first, rest, size - at - 2)
    digests = []
    for letters in [length + n for n in more]:
        half = F.floor(letters / 2).cast("int")
        digests += [F.xxhash64(F.lit(before), still, letters, F.lit("first"), F.substr(side, F.lit(1), half)),
                    F.xxhash64(F.lit(before), still, letters, F.lit("second"), F.right(side, letters - half))]
    return digests


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)`` for all pairs of ``words (word, n)``, in both directions, that differ by
    exactly one inserted, deleted or replaced letter.

    Words are distinct, not null and have four letters or more. Letter pairs are told apart by an
    alphabet of 90 letters, so the table of their frequencies has at most 8,100 rows.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    frequency = {r.pair: r["count"] for r in words.select(F.explode(F.array_distinct(pairs)).alias("pair")).groupBy("pair").count().collect()}

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [signatures(w, frequency) for w in batch.column("word").to_pylist()]
            lists = [pa.array([f[k] for f in found], pa.list_(pa.int32())) for k in range(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], ["word", "n", "rarest", "pivots"])

    # Words are few bytes each but take time, so they are spread over all tasks.
    spread = words.select("word", "n").repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    signed = cut_lineage(map_in_arrow(spread, sign, "word string, n long, rarest array<int>, pivots array<int>"), "signed-words")
    shifts = (-1, 0, 1)
    asks = signed.select("word", "n", F.explode(F.array(
        *unedited(F.get("pivots", 1), True, shifts), *unedited(F.get("pivots", 0), False, shifts))).alias("digest"))
    answers = (signed.select("word", "n", F.explode("rarest").alias("at"))
               .select(F.col("word").alias("other"), F.col("n").alias("other_n"),
                       F.explode(F.array(*unedited(F.col("at"), True), *unedited(F.col("at"), False))).alias("digest")))
    found = asks.join(answers, "digest").where((F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1))
    both = F.inline(F.array(F.struct("word", "n", "other", "other_n"), F.struct(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    return found.select(both).distinct()


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 5, least_count: int = 3,
                      times: int = 2) -> DataFrame:
    """Words of whole texts, each with the more frequent spelling that it is a variant of.

    Returns ``(word, form, root, n, n_near, form_n)`` for words of at least ``least_letters`` letters (four or
    more) that occur at least ``least_count`` times. ``n_near`` counts the words that differ by one letter.
    ``form`` is the most frequent of them, the smaller word of several, if it is at least ``times`` as
    frequent; else NULL. ``root`` is where the chain of forms ends, the word itself if it has none. NULL
    and empty texts have no words; no words, no rows.
    """
    if least_letters < 4 or times < 2:
        raise ValueError("words need four letters or more, and forms at least twice the frequency")
    counts = word_counts(docs, text_col).where((F.length("word") >= least_letters) & (F.col("n") >= least_count))
    words = cut_lineage(counts, "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("top"))
    found = cut_lineage(words.join(best, "word", "left").withColumn("form_n", -F.col("top.rank")).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("form_n") >= times * F.col("n"), F.struct(F.col("top.other").alias("form"), "form_n")).alias("taken")), "forms")
    roots = follow_pointers(found.where("taken is not null").select("word", "taken.form"), "word", "form")
    return (found.join(roots.select(F.col("node").alias("word"), "root"), "word", "left")
            .select("word", "taken.form", F.coalesce("root", "word").alias("root"), "n", "n_near", "taken.form_n"))
