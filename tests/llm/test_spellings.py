"""Spelling variants against a comparison of all words. Texts are made up."""

import random
import re
from collections import Counter

import pytest

from tests.llm.rows import ODD_TEXTS, documents
from vintagekit.llm import spellings


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain(texts):
    lower = {c: c + 32 for c in range(65, 91)}
    n = Counter(w.translate(lower) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    near = {w: [o for o in n if one_apart(w, o)] for w in n}
    form = {w: min(near[w], key=lambda o: (-n[o], o), default=None) for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_variants_match_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    letters = ["a", "b", "n", "é"]
    words = ["".join(rng.choices(letters, k=rng.randrange(4, 9))) for _ in range(500)] + ["Banana", "bananá", "BANANAS", "aaaaa", "aaaaaa", "ananan", "nanana"]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=400)) for _ in range(25)] + ODD_TEXTS
    found = spellings.spelling_variants(documents(spark, texts, clashing=True))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == plain(texts) and len(rows) == len(set(rows)) and any(r[2] != r[1] for r in rows if r[1])


def test_no_words_no_rows(spark):
    assert spellings.spelling_variants(documents(spark, [None, "", "a b c"])).count() == 0
    with pytest.raises(ValueError):
        spellings.spelling_variants(documents(spark, []), least_letters=3)


def test_pivots_are_the_cheapest_that_do_not_overlap():
    rng = random.Random(2)
    for _ in range(200):
        pairs = [(at, rng.randrange(1, 9)) for at in sorted(rng.sample(range(9), 5))]
        cost = dict(pairs)
        chosen = spellings.cheapest_apart(pairs)
        ways = [cost[a] + cost[b] for a in cost for b in cost if b - a >= 2]
        assert chosen[1] - chosen[0] >= 2 and sum(map(cost.get, chosen)) == min(ways)
