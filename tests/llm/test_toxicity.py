"""Toxicity scores on held-out texts. Words and labels are made up."""

import random

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from vintagekit.llm import toxicity

INSULTS = ["grubbert", "sneevil", "fopdoodle", "vexlout"]


def corpus(n, seed):
    rng = random.Random(seed)
    parts = ["ba", "lo", "ti", "re", "mun", "sel", "or", "en", "ka", "vi"]
    word = lambda: "".join(rng.choice(parts) for _ in range(rng.randrange(1, 5)))
    rows = []
    for i in range(n):
        words, bad = [word() for _ in range(120)], i % 6 == 0
        for _ in range(3 * bad):
            words[rng.randrange(120)] = rng.choice(INSULTS)
        rows.append((" ".join(words), int(bad)))
    return rows


def test_held_out_texts(spark):
    rows = corpus(900, 1)
    docs = documents(spark, [t for t, _ in rows], clashing=True)
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)] + [(None, 1), (5, None), (99999, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels.where("doc_id % 3 != 1 or doc_id is null"))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_column(F.col("text"), model).alias("s")).collect()}
    held = [i for i in range(len(rows)) if i % 3 == 1]
    assert all((scores[i] >= 0.7) == bool(rows[i][1]) for i in held)
    odd = documents(spark, ODD_TEXTS).select(toxicity.toxicity_column(F.col("text"), model).alias("s")).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.s < 0.7 for r in odd)


def test_rare_languages_are_learned_too(spark):
    """One language's frequent insults don't shut out those of others, which share beginnings only."""
    rng = random.Random(2)
    parts = {"x": ["ba", "lo", "ti", "re", "mun", "sel"], "y": ["der", "sch", "ung", "ein", "keit", "zu"], "z": ["oux", "eau", "ment", "que", "ier", "pa"]}
    stems, rows = {"y": "grobian", "z": "malotru"}, []
    for i in range(1500):
        lang, bad = rng.choices("xyz", [8, 1, 1])[0], rng.random() < 0.25
        word = lambda: "".join(rng.choice(parts[lang]) for _ in range(rng.randrange(1, 5)))
        words = [word() for _ in range(100)]
        for at in rng.sample(range(100), 4 * bad):
            words[at] = stems[lang] + word() if lang in stems else rng.choice(INSULTS)
        rows.append((lang, " ".join(words), int(bad)))
    docs = documents(spark, [t for _, t, _ in rows])
    labels = spark.createDataFrame([(i, y) for i, (_, _, y) in enumerate(rows) if i % 3 != 1], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_column(F.col("text"), model).alias("s")).collect()}
    for lang in parts:
        for label in (0, 1):
            held = [scores[i] >= 0.7 for i, (at, _, y) in enumerate(rows) if i % 3 == 1 and (at, y) == (lang, label)]
            assert held and sum(x == label for x in held) >= 0.9 * len(held), (lang, label)


def test_nothing_to_learn_from(spark):
    docs, none = documents(spark, ODD_TEXTS), spark.createDataFrame([], "doc_id long, toxic int")
    for labels in (none, spark.createDataFrame([(4, 0), (5, 0)], none.schema)):
        model = toxicity.fit(docs, labels)
        assert all(0 <= r.s < 0.7 for r in docs.select(toxicity.toxicity_column(F.col("text"), model).alias("s")).collect())
