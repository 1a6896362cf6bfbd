"""Toxicity by compression distance.

A compressor that has seen a word before stores it in fewer bytes. Two zstandard dictionaries are
built from labelled texts: one of ordinary text, and one that also holds the wordings typical of
toxic text. How many bytes the second saves on a window, against its length, tells how toxic the
window is. A window is a word or its beginning, as inflected and compound words share those. One
whole word can make a text toxic, and so can two words that only begin alike: the largest saving on
a whole word and the mean of the two largest on any windows are each calibrated to a probability,
and the higher one counts.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.llm.common import Memo, arrow_udf, resident, utf8
from vintagekit.runtime import cut_lineage

TOXIC_ROWS, ORDINARY_ROWS = 2_000, 4_000     # labelled texts that a model is fitted on, about
DICTIONARY_BYTES = 8_192
LEAST_EXCESS = 10         # how many times as frequent a toxic wording is in toxic text as in ordinary text
CHANCE = 0.05             # probability that chance alone makes any wording typical
LEAST_SHARED = 4          # bytes of the shortest beginning that words may share
SAMPLE_BYTES = 64_000_000 # text of each label that a model is fitted on, at most
STEPS = 20                # savings are calibrated in steps of 1 / STEPS

#: Letters, digits and bytes beyond ASCII as they are, with A-Z as a-z; others as spaces.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes               # dictionary contents
    toxic: bytes
    scores: tuple[tuple[float, ...], ...]     # probability at each step of each of a text's distances


def window(word: bytes) -> bytes:
    """A word as it is compressed: three times, so that the costs any block has weigh little and are
    the same with either dictionary."""
    return (b" " + word) * 3 + b" "


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=64, dict_size=len(content), min_match=4, strategy=zstandard.STRATEGY_LAZY,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def beginnings(word: bytes) -> list[bytes]:
    """Beginnings of a word of every length up to 32 bytes, and from there in steps that grow with it."""
    found, n = [], LEAST_SHARED
    while n < len(word):
        found.append(word[:n])
        n += max(1, n // 16)
    return found


class Distance:
    """The largest share of a whole word that the toxic dictionary saves in a text, and the mean of the
    two largest shares of windows in different words, each from 0 to 1."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        plain, marked = compressor(ordinary), compressor(toxic)

        def saving(word: bytes) -> float:
            text = window(word)
            return (len(plain.compress(text)) - len(marked.compress(text))) / (len(word) + 1)

        def largest(word: bytes) -> tuple[float, float]:
            whole = min(1.0, max(0.0, windows[word]))
            return whole, min(1.0, max([whole, *map(windows.__getitem__, beginnings(word))])) if whole else 0.0

        windows = Memo(saving)
        self.savings = Memo(largest)

    def __call__(self, text: bytes) -> tuple[float, float]:
        found = [s for s in map(self.savings.__getitem__, set(text.translate(WORD_BYTES).split())) if s[0]]
        return max((whole for whole, _ in found), default=0.0), sum(heapq.nlargest(2, (s for _, s in found))) / 2


def typical_wordings(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Words and beginnings of words that mark toxic texts, the strongest last.

    A word counts once for each word it follows, so many copies of one text carry no more weight
    than the text. The log-likelihood ratio tells whether a wording's share in toxic text is above
    that in ordinary text by more than chance, whatever other wordings reach. The strongest wording
    is taken first, and words that hold it no longer count for others.
    """
    def contexts(texts: list[bytes]) -> Counter:
        pairs = set()
        for text in texts:
            words = text.translate(WORD_BYTES).split()
            pairs.update(zip([b"", *words], words))
        return Counter(word for _, word in pairs)

    words, others = contexts(toxic), contexts(ordinary)
    n_here, n_there = sum(words.values()), max(1, sum(others.values()))
    wordings = lambda word: [*beginnings(word), word + b" "]       # the space tells a word from a beginning
    here, there, holders = Counter(), Counter(), defaultdict(list)
    for word, n in words.items():
        for w in wordings(word):
            here[w] += n
            holders[w].append(word)
    for word, n in others.items():
        for w in wordings(word):
            if w in here:
                there[w] += n

    def evidence(w: bytes) -> float:
        a, b = here[w], there[w]
        if a * n_there <= LEAST_EXCESS * (b + 0.5) * n_here:
            return 0.0
        share = (a + b) / (n_here + n_there)
        return 2 * (a * math.log(a / n_here / share) + (b * math.log(b / n_there / share) if b else 0.0))

    least = 2 * math.log(max(1, len(here)) / CHANCE)
    waiting = [(-e, -len(w), w) for w in here if (e := evidence(w)) > least]
    heapq.heapify(waiting)
    found, explained = [], set()
    while waiting:
        before, length, w = heapq.heappop(waiting)
        now = evidence(w)
        if now != -before:                       # some of its words have been explained since
            if now > least:
                heapq.heappush(waiting, (-now, length, w))
            continue
        found.append(w.strip())
        for word in set(holders[w]) - explained:
            explained.add(word)
            for part in wordings(word):
                here[part] -= words[word]
                there[part] -= others[word]
    return found[::-1]


def ordinary_dictionary(texts: list[bytes]) -> bytes:
    """A dictionary trained on ordinary text, which is repeated if it is short of what training needs."""
    text = b" ".join(texts) + b" "
    text *= -(-10 * DICTIONARY_BYTES // len(text))
    return zstandard.train_dictionary(DICTIONARY_BYTES, [text[i: i + 256] for i in range(0, len(text), 256)], k=64, d=8).as_bytes()


def calibrate(distances: list[float], labels: list[int]) -> tuple[float, ...]:
    """Probability of toxic text at each step of distance, never falling as the distance rises."""
    base = (sum(labels) + 0.5) / (len(labels) + 1)
    pools: list[list[float]] = []            # toxic rows, rows, steps
    for step in range(STEPS + 1):
        here = [y for d, y in zip(distances, labels) if round(d * STEPS) == step]
        pools.append([sum(here), len(here), 1])
        rate = lambda p: (p[0] + base) / (p[1] + 1)
        while len(pools) > 1 and (not pools[-1][1] or rate(pools[-2]) >= rate(pools[-1])):
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return tuple((p[0] + base) / (p[1] + 1) for p in pools for _ in range(int(p[2])))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> ToxicityModel:
    """Learn from a sample of the labelled texts, about ``TOXIC_ROWS`` toxic and ``ORDINARY_ROWS``
    others however many there are, chosen by a hash of the id, and of these whole texts up to
    ``SAMPLE_BYTES`` for each label.

    Rows without id or label are left out. With no toxic text at all, every text scores low.
    """
    labels = labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("labelled_id"), F.col(label_col).cast("int").alias("toxic"))
    n_toxic, n_ordinary = labels.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    place = F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, TOXIC_ROWS / max(1, n_toxic)).when(F.col("toxic") == 0, ORDINARY_ROWS / max(1, n_ordinary))
    chosen = labels.where(place < share)                     # bounded by the two constants
    texts = docs.select(F.col(id_col).alias("id"), utf8(F.col(text_col)).alias("text"))
    found = cut_lineage(texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled_id")).select("text", "toxic", place.alias("place")), "toxicity-sample")
    so_far = F.sum(F.octet_length("text")).over(Window.partitionBy("toxic").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    found = found.withColumn("so_far", so_far).where(F.col("so_far") <= SAMPLE_BYTES).collect()
    rows = sorted((bytes(r.text).lower(), r.toxic) for r in found)
    toxic, ordinary = [t for t, y in rows if y], [t for t, y in rows if not y]
    common = b" " * 16 + ordinary_dictionary(ordinary)
    typical = b"".join(map(window, typical_wordings(toxic, ordinary)))
    model = ToxicityModel(b" " * len(typical) + common, typical + common, ())
    distance = Distance(model.ordinary, model.toxic)
    labels_found, distances = [y for _, y in rows], [distance(t) for t, _ in rows]
    return ToxicityModel(model.ordinary, model.toxic, tuple(calibrate([d[k] for d in distances], labels_found) for k in range(2)))


def toxicity_column(text: Column, model: ToxicityModel) -> Column:
    """Probability that each text is toxic; NULL and empty texts get that of a text without any
    toxic wording."""
    @arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        distance = resident(Distance, model.ordinary, model.toxic)
        score = lambda text: max(s[round(d * STEPS)] for s, d in zip(model.scores, distance(text)))
        return pa.array(map(score, texts.to_pylist()), pa.float64())
    return run(utf8(text))
