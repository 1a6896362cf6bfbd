"""Mixing: the classifier on held-out rows, and rates against their targets."""

import random

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, documents
from vintagekit.llm import mixing

PARTS = {"x": ["the", "and", "ing", "tion"], "y": ["der", "sch", "ung", "ein"], "z": ["oux", "eau", "ment", "que"]}


def labelled_texts(n):
    rng = random.Random(4)
    kinds = rng.choices("xyz", [7, 2, 1], k=n)
    return kinds, [" ".join("".join(rng.choice(PARTS[k]) for _ in range(2)) for _ in range(rng.randrange(20, 80))) for k in kinds]


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_domains_reach_their_targets(spark, least):
    kinds, texts = labelled_texts(600)
    docs = documents(spark, texts + ODD_TEXTS[:5], clashing=True)
    labels = spark.createDataFrame([(i, k) for i, k in enumerate(kinds) if i % 2] + [(3, None), (None, "x"), (7, "other")], "doc_id long, domain string")
    want = {"x": 0.4, "y": 0.4, "z": 0.2}
    mixed = mixing.mix(docs, labels, want, least)
    rows = mixed.collect()
    right = [max(r.p, key=r.p.get) == kinds[r.row.doc_id] for r in rows if r.row.doc_id < 600 and not r.row.doc_id % 2]
    assert sum(right) > 0.97 * len(right)
    total = {k: sum(r.rate * r.tokens * r.p[k] for r in rows) for k in want}
    for k, weight in want.items():
        assert abs(total[k] / sum(total.values()) - weight) < 0.02
    assert all(r.rate >= least and abs(r.copies - r.rate) < 1 for r in rows)
    again = mixing.repeat_rows(mixed)
    assert again.columns == docs.columns and again.count() == sum(r.copies for r in rows)


def test_no_rows_and_no_labels(spark):
    docs = documents(spark, ["some text", "more text"])
    labels = spark.createDataFrame([(0, "x"), (1, "y")], "doc_id long, domain string")
    assert mixing.mix(docs.limit(0), labels, {"x": 1, "y": 1}).count() == 0
    unlabelled = mixing.mix(docs, labels.limit(0), {"x": 1})
    assert [(r.tokens, r.p, r.rate, r.copies) for r in unlabelled.collect()] == [(2, None, 1.0, 1)] * 2
    assert unlabelled.schema.simpleString() == mixing.mix(docs, labels, {"x": 1, "y": 1, "unseen": 3}).schema.simpleString()


@pytest.mark.parametrize("p, shares, least, rates", [
    ([[0.55, 0.45], [0.45, 0.55]], [0.54, 0.46], 0.0, [1.8, 0.2]),       # domains overlap, yet the targets can be met
    ([[0.55, 0.45], [0.45, 0.55]], [0.60, 0.40], 0.0, [2.02, 0.0]),      # out of reach: least squares, 1.02 / 0.505
    ([[1.0, 0.0], [0.0, 1.0]], [0.75, 0.25], 1.0, [3.15, 1.05]),
])
def test_rates_worked_by_hand(spark, p, shares, least, rates):
    table = spark.createDataFrame([(i, 1000, x) for i, x in enumerate(p)], "i int, tokens long, p array<double>")
    steps = mixing.fit_rates(table, shares, least)
    found, _, _ = mixing.follow(np.array(p), steps, least)
    assert found.tolist() == pytest.approx(rates, abs=0.02)


def test_rates_match_plain_least_squares(spark):
    """Many overlapping domains: the misses are as small as those of a long plain descent."""
    rng = np.random.default_rng(3)
    p, tokens, shares = rng.dirichlet([0.3] * 4, 200), rng.integers(1, 500, 200), [0.45, 0.25, 0.2, 0.1]
    table = spark.createDataFrame([(int(t), x.tolist()) for t, x in zip(tokens, p)], "tokens long, p array<double>")
    size, rates = tokens @ p, np.ones(200)
    wanted = np.array(shares) * tokens.sum()
    cost = lambda r: (((tokens * r) @ p - wanted) ** 2 / size).sum()
    for _ in range(5_000):
        rates = np.maximum(0, rates - p @ (((tokens * rates) @ p - wanted) / size))
    found, _, _ = mixing.follow(p, mixing.fit_rates(table, shares), 0.0)
    assert (found >= 0).all() and cost(found) <= cost(rates) + 1e-4 * tokens.sum()
