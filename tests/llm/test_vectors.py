"""Vector links against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from pricetrail.llm.vector_links import COSINE, MISSED, codes_needed, missed, pairs_at, vector_links


def test_links_equal_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.standard_normal((20, 16))
    x = centres[np.arange(300) % 20] + 0.2 * random.standard_normal((300, 16)) * (np.arange(300) % 3)[:, None]
    label = np.arange(300) % 2
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label, strict=True))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [1.0, None], 1), (903, [float("nan")] * 16, 1), (904, [1.0], None), (905, [], 1)]
    got = {r.vec_id: r for r in vector_links(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(300, dtype=bool)
    found = np.array([got[i].n_links for i in range(300)])
    assert (found <= near.sum(axis=1)).all() and found.sum() >= 0.98 * near.sum()
    assert all(tuple(got[i])[1:] == (0, i, True) for i, *_ in odd)


def test_no_vectors(spark):
    assert vector_links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


@pytest.mark.parametrize("codewords", [16, 80, 800])
def test_few_links_at_the_least_cosine_are_missed(codewords):
    x, y = pairs_at(COSINE, 64, 6_000, seed=5)
    assert missed(x, y, codewords, codes_needed(64, codewords, COSINE)) <= 2 * MISSED * len(x)


def test_distinct_vectors_just_above_the_least_cosine(spark):
    x, y = pairs_at(COSINE + 0.001, 64, 2_000, seed=6)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([x, y]))]
    got = vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert got.where("n_links > 0").count() >= 0.998 * len(rows)
