"""Vector links against all cosines."""

import numpy as np
import pytest

from vintagekit.llm import vector_links

SCHEMA = "vec_id long, embedding array<float>, label int, key string, block int"


def table(spark, vectors, labels):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], l, "k", 1)
                                  for i, (v, l) in enumerate(zip(vectors, labels))], SCHEMA)


@pytest.mark.parametrize("block_rows", [2048, 60])
def test_links_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((150, 64))
    near = centres[:60] + rng.standard_normal((60, 64)) * rng.uniform(0.05, 0.5, (60, 1))
    good = np.r_[centres, near, np.repeat(centres[:1], 40, 0), centres[:5] * 1000].astype(np.float32)
    odd = [None, [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] + [1.0] * 63, [1.0, 0.0], [1.0, 0.01], []]
    labels = [0] * len(good) + [0] * len(odd) + [None, None]
    rows = {r.id: r for r in vector_links.link_vectors(table(spark, [*good, *odd, good[0], good[0]], labels)).collect()}
    assert len(rows) == len(labels)
    unit = good.astype(float) / np.linalg.norm(good.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.93 - 1e-12
    np.fill_diagonal(close, False)
    got = np.array([rows[i].n_links for i in range(len(good))])
    assert (got <= close.sum(1)).all() and got.sum() >= 0.95 * close.sum()
    assert all(rows[i].component_id == 0 and not rows[i].kept for i in range(210, 250))
    first_odd = len(good)
    assert [rows[first_odd + i].n_links for i in range(10)] == [0, 0, 0, 0, 0, 1, 1, 0, 0, 0]
    assert rows[first_odd + 6].component_id == first_odd + 5 and rows[first_odd + 8].kept


def test_no_rows(spark):
    assert vector_links.link_vectors(table(spark, [[1.0]], [1]).limit(0)).count() == 0
