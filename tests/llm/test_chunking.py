"""Chunk fingerprints: stable under edits, and each text paired with the next one."""

import random

from tests.llm.rows import ODD_TEXTS, documents
from vintagekit.llm import chunking


def text(seed, words=400):
    rng = random.Random(seed)
    return " ".join(f"{rng.randrange(10**6):x}" for _ in range(words))


def test_chunks_cover_the_text_and_keep_their_sizes():
    for data in (b"", b"a", b"x" * 5000, text(1).encode()):
        ends = chunking.cuts(data)
        sizes = [b - a for a, b in zip([0, *ends], ends)]
        assert sum(sizes) == len(data)
        assert all(chunking.SMALLEST <= s <= chunking.LARGEST for s in sizes[:-1])


def test_likeness_follows_shared_text():
    a, b = text(1), text(2)
    like = lambda x, y: chunking.likeness(chunking.fingerprint(x.encode()), chunking.fingerprint(y.encode()))
    assert like(a, a) == like("", "") == 1 and like(a, "") == 0 and like(a, b) < 0.05
    assert like(a, "new start " + a) > 0.9
    assert 0.5 < like(a, a[: len(a) * 2 // 3] + b[: len(b) // 3]) < 0.8
    assert like(a, a + b) > 0.9


def test_every_text_meets_the_next(spark):
    ids = [(i * 7) % 101 for i in range(len(ODD_TEXTS))]
    df = documents(spark, ODD_TEXTS, ids, clashing=True)
    rows = chunking.with_next_text(df, lambda i, t, n: (i, t, n), "id long, text string, next string").collect()
    order = sorted(zip(ids, (t or "" for t in ODD_TEXTS)), reverse=True)
    assert {r.id: (r.text, r.next) for r in rows} == {i: (t, n) for (i, t), (_, n) in zip(order, order[1:] + order[:1])}


def test_next_text_with_null_and_repeated_ids(spark):
    pair = lambda df: sorted((r.text, r.next) for r in chunking.with_next_text(df, lambda i, t, n: (t, n), "text string, next string").collect())
    assert pair(documents(spark, ["b", "a", "n", "z"], [5, 5, None, 9])) == [("a", "b"), ("b", "n"), ("n", "z"), ("z", "a")]
    assert pair(documents(spark, ["b", "a"], [None, None])) == [("a", "b"), ("b", "a")]
    assert pair(documents(spark, ["only"])) == [("only", "only")]
    assert pair(documents(spark, ["b"]).limit(0)) == []
