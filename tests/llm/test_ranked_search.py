"""Ranked search against scores computed one by one. Texts are made up."""

import math
import random
import re

from tests.llm.rows import ODD_TEXTS, documents
from vintagekit.llm import ranked_search

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def plain(docs, items, count):
    held = [(i, terms(t)) for i, t in docs]
    n_docs, total = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    out = set()
    for item, text in items:
        scores = {}
        for term in set(terms(text)):
            df = sum(term in t for _, t in held)
            w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            for i, t in held:
                tf, m = t.count(term), 10 + 90 * len(t) * n_docs // max(1, total)
                if tf:
                    scores[i] = scores.get(i, 0) + w * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:count]
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return out


def test_ranks_match_plain_scores(spark, monkeypatch):
    rng = random.Random(3)
    words = ["Ab", "ab2", "c", "the", "THE", "é", "É", "straße", "x\u00a0y", "日本", "9"] + [f"w{i}" for i in range(40)]
    text = lambda k: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(k))
    texts = [text(rng.randrange(60)) for _ in range(150)] * 2 + ODD_TEXTS
    items = [(f"i{k}", text(12)) for k in range(20)] + [("none", None), ("empty", " . "), ("odd", "same words é Wörter"), ("unknown", "zzzz")]
    table = spark.createDataFrame(items, "item_id string, text string")
    want = plain(list(enumerate(texts)), items, 10)
    for size in (ranked_search.BLOCK_BYTES, 300):                  # one block of items, then several
        monkeypatch.setattr(ranked_search, "BLOCK_BYTES", size)
        found = ranked_search.search(documents(spark, texts, clashing=True), table)
        assert found.columns == ["item_id", "rank", "id", "score"]
        rows = [tuple(r) for r in found.collect()]
        assert set(rows) == want and len(rows) == len(want)


def test_empty_tables(spark):
    some = spark.createDataFrame([("i", "a b")], "item_id string, text string")
    assert ranked_search.search(documents(spark, []), some).count() == 0
    assert ranked_search.search(documents(spark, ["a b"]), some.limit(0)).count() == 0
    assert ranked_search.search(documents(spark, ["a b", "a c"], [None, 1]), some).collect() == [("i", 1, 1, ranked_search.search(documents(spark, ["a b", "a c"], [None, 1]), some).first().score)]
