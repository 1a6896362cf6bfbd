"""Mixing documents so that domains take up target shares of the tokens.

Domains are known for a labelled table only, and a text may lie between them. A classifier fitted
on the labelled rows gives every document a probability for each domain. Each document then gets a
rate, how often it should appear, such that the expected tokens of every domain match the targets:
a least squares problem over as many unknowns as documents. Projected gradient steps solve it from
rates of 1. Each step needs one sum for each domain from the corpus, lowers the rates of documents in
domains that have too much, raises others, and cuts rates off at their lower bound. A document's rate
follows from its own probabilities and the steps so far, so rates are never stored or exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagekit.llm.common import arrow_udf, map_in_arrow, utf8
from vintagekit.runtime import cut_lineage

FEATURES = 1024              # hashed byte pairs
ROWS_PER_DOMAIN = 400        # labelled rows of each domain that the classifier is fitted on, about
TOLERANCE = 1e-3             # how far from its target a domain may be, as a share of it
STILL = 1e-4                 # mean change of the rates below which a step no longer gains anything
ROOM = 1.05                  # tokens beyond the least that a lower bound on rates asks for
PAIR_FEATURE = (np.arange(1 << 16, dtype=np.uint32) * np.uint32(2654435761) >> np.uint32(22)).astype(np.int64)


@dataclass(frozen=True)
class DomainModel:
    domains: tuple[str, ...]
    weights: np.ndarray          # FEATURES + 1 rows, the last one the bias; one column per domain


def features(text: bytes) -> np.ndarray:
    """Square-rooted frequencies of a text's byte pairs, of length 1; zeros for less than a pair."""
    data = np.frombuffer(text.lower(), np.uint8).astype(np.uint16)
    if len(data) < 2:
        return np.zeros(FEATURES)
    counts = np.bincount(PAIR_FEATURE[(data[:-1] << 8) | data[1:]], minlength=FEATURES)
    return np.sqrt(counts / (len(data) - 1))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_domains(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                domain_col: str = "domain") -> DomainModel:
    """Multinomial logistic regression of the domain on byte pairs.

    ``labelled`` names the domain of some ids; rows with NULL in either are left out. Of each
    domain about ``ROWS_PER_DOMAIN`` rows are used, chosen by a hash of the id. Domains must be few.
    """
    known = labelled.select(F.col(id_col).alias("labelled_id"), F.col(domain_col).cast("string").alias("domain")).dropna()
    sizes = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}
    if not sizes:
        raise ValueError("no labelled rows to learn the domains from")
    place = F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for d, n in sizes.items() for x in (d, ROWS_PER_DOMAIN / n)])
    chosen = F.broadcast(known.where(place < share[F.col("domain")]))       # bounded per domain

    @arrow_udf("array<double>")
    def describe(texts: pa.Array) -> pa.Array:
        return pa.array([features(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    rows = (docs.select(F.col(id_col).alias("id"), utf8(F.col(text_col)).alias("text")).join(chosen, F.col("id") == F.col("labelled_id"))
            .select("id", "domain", describe("text").alias("x")).collect())
    rows.sort(key=lambda r: (r["id"], r["domain"]))
    domains = tuple(sorted(sizes))
    x = np.c_[np.array([r["x"] for r in rows]).reshape(-1, FEATURES), np.ones(len(rows))]
    y = np.array([[r["domain"] == d for d in domains] for r in rows], float).reshape(-1, len(domains))
    weights, speed = np.zeros((FEATURES + 1, len(domains))), 0.0
    for _ in range(300 if len(rows) else 0):
        slope = x.T @ (softmax(x @ weights) - y) / len(rows) + 1e-5 * weights
        speed = 0.9 * speed - 4.0 * slope
        weights = weights + speed
    return DomainModel(domains, weights)


def posterior_column(text: Column, model: DomainModel, steps: Sequence = (), least: float = 0.0) -> Column:
    """``(tokens, p, rate)``: a text's words between white space, its probability for each domain, and its
    rate after the steps that ``fit_rates`` found, never under ``least``.

    NULL and empty texts have no tokens and the probabilities that the labelled rows suggest.
    """
    @arrow_udf("struct<tokens:long,p:array<double>,rate:double>")
    def run(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        x = np.array([features(t) for t in texts]).reshape(-1, FEATURES)
        p = softmax(x @ model.weights[:-1] + model.weights[-1])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * p.shape[1], pa.int32()), pa.array(p.ravel()))
        columns = [pa.array([len(t.split()) for t in texts], pa.int64()), lists, pa.array(follow(p, steps, least)[0])]
        return pa.StructArray.from_arrays(columns, ["tokens", "p", "rate"])
    return run(utf8(text))


def follow(p: np.ndarray, steps: Sequence[tuple[tuple[float, ...], float]], least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rates after ``steps``, the rates one step before, and the point that the next step starts from.

    A step holds what each domain has too much, and how far the move goes on beyond the new rates.
    """
    rate = before = start = np.full(len(p), max(1.0, least))
    for excess, momentum in steps:
        before, rate = rate, np.maximum(least, start - p @ np.array(excess))
        start = rate + momentum * (rate - before)
    return rate, before, start


def fit_rates(posteriors: DataFrame, shares: list[float], least: float = 0.0, total: float | None = None) -> list[tuple[tuple[float, ...], float]]:
    """Steps that bring ``sum(rate * tokens * p[k])`` to ``shares[k] * total`` for each domain.

    ``posteriors`` has ``tokens`` and ``p``. ``total`` is by default what the table holds, or with
    ``least`` over 0 as much as leaves room for the rarest target without going below ``least``.
    Misses count relative to a domain's size. Then the steepest slope is 1, as each document's
    probabilities add up to 1, and steps of full length never go too far. Momentum speeds them up where
    domains overlap, and starts afresh when a miss grows. Targets that can't be met with these texts
    are met as closely as possible: steps end when rates stand still.
    """
    n = len(shares)

    def look(steps: list) -> tuple[np.ndarray, np.ndarray, float]:
        """The domains' tokens at the rates and at the next start, and how much the last step moved."""
        def add(batches):
            for batch in batches:
                if batch.num_rows:
                    t, p = batch.column("tokens").to_numpy(), batch.column("p").flatten().to_numpy().reshape(batch.num_rows, n)
                    rate, before, start = follow(p, steps, least)
                    sums = [*((t * rate) @ p), *((t * start) @ p), t @ abs(rate - before)]
                    yield pa.RecordBatch.from_arrays([pa.array(range(len(sums))), pa.array(sums, pa.float64())], ["i", "v"])

        found = dict(map_in_arrow(posteriors.select("tokens", "p"), add, "i long, v double").groupBy("i").agg(F.sum("v")).collect())
        sums = np.array([found.get(i, 0.0) for i in range(2 * n + 1)])
        return sums[:n], sums[n: 2 * n], sums[-1]

    steps: list = []
    now, ahead, _ = look(steps)
    size = now / max(1.0, least)
    if not size.sum():
        return steps
    if total is None:
        total = max([size.sum(), *(ROOM * least * s / w for s, w in zip(size, shares) if least and w)])
    wanted, worst, age = np.array(shares) * total, np.inf, 0
    while (abs(now - wanted) > TOLERANCE * np.maximum(wanted, 1.0)).any():
        excess = (ahead - wanted) / np.maximum(size, 1e-300)
        steps.append((tuple(excess.tolist()), age / (age + 3)))
        now, ahead, moved = look(steps)
        miss = float(((now - wanted) ** 2 / np.maximum(size, 1e-300)).sum())
        if moved <= STILL * size.sum():
            break
        if miss > worst:                     # the momentum overshot: go on from the rates themselves
            steps[-1], ahead, age = (steps[-1][0], 0.0), now, 0
        else:
            age += 1
        worst = miss
    return steps


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least: float = 0.0,
        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` as ``row`` with ``tokens``, ``p`` (probability of each domain, by name), ``rate`` and
    ``copies``, the whole number of times the document appears in the mix.

    ``targets`` gives each domain's weight. A domain without labelled rows can't be recognised, so the
    others share its weight; without any labelled rows all rates are 1, or ``least`` if that is more, and ``p``
    is NULL. Texts of domains without a target count for those they resemble. NULL and empty texts have no
    tokens. Copies round the rate up or down by a hash of the id and the text, so that they match it on average.
    """
    known = labelled.where(F.col("domain").isin(list(targets)))
    chance = F.pmod(F.xxhash64(F.col(f"row.{id_col}"), F.col(f"row.{text_col}")), F.lit(1_000_000)) / 1_000_000
    copies = (F.floor("rate") + F.when(chance < F.col("rate") - F.floor("rate"), 1).otherwise(0)).cast("int")
    if known.where(F.col(id_col).isNotNull()).isEmpty():
        words = F.size(F.filter(F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), r"\s+"), lambda w: w != ""))
        return (docs.select(F.struct("*").alias("row"), words.cast("long").alias("tokens"), F.lit(None).cast("map<string,double>").alias("p"),
                            F.lit(max(1.0, least)).alias("rate")).withColumn("copies", copies))
    model = fit_domains(docs, known, id_col, text_col)
    weights = [targets[d] for d in model.domains]
    narrow = cut_lineage(docs.select(posterior_column(F.col(text_col), model).alias("f")).select("f.tokens", "f.p"), "domain-posteriors")
    steps = fit_rates(narrow, [w / sum(weights) for w in weights], least)
    named = F.map_from_arrays(F.array(*[F.lit(d) for d in model.domains]), F.col("f.p"))
    return (docs.select(F.struct("*").alias("row"), posterior_column(F.col(text_col), model, steps, least).alias("f"))
            .select("row", F.col("f.tokens").alias("tokens"), named.alias("p"), F.col("f.rate").alias("rate"))
            .withColumn("copies", copies))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The rows that ``mix`` returned, each as often as its copies say, with their own columns only."""
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_")).select("row.*")
