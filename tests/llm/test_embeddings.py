"""Hard negatives and whitening against plain calculations on small, odd tables."""

import numpy as np
import pytest

from billforge.llm import hard_negatives, whitening


def expected_negatives(rows, anchors, positives, negatives):
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for own, label, v in anchors:
        ranked = sorted((-score(v, w), i, other) for i, other, w in rows if i != own)
        for top, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fitting = [(i, -s) for s, i, other in ranked if other != label and 30 * -top <= 100 * -s <= 90 * -top][:negatives]
            out += [(own, positive, rank + 1, i, -top, s) for rank, (i, s) in enumerate(fitting)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1, 10 ** 8])
def test_hard_negatives_equal_full_scores(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "SHARD_VECTORS", 60)
    monkeypatch.setattr(hard_negatives, "BATCH_ANCHORS", 7)
    rng = np.random.default_rng(8)
    rows = [(i, int(rng.integers(0, 3)), (rng.integers(-4, 9, 6) * scale).tolist()) for i in range(300)]
    odd = [rows[3], (400, None, [scale] * 6), (None, 1, [scale] * 6)]
    vectors = spark.createDataFrame(rows + odd, "id long, label int, v array<long>").repartition(3)
    found = hard_negatives.hard_negatives(vectors, vectors.where("id % 10 = 0"), 3, 4)
    assert sorted(map(tuple, found.collect())) == expected_negatives(rows, rows[::10], 3, 4)


def test_hard_negatives_of_nothing(spark):
    vectors = spark.createDataFrame([(1, 1, [1, 2])], "id long, label int, v array<long>")
    assert hard_negatives.hard_negatives(vectors, vectors).count() == 0
    assert hard_negatives.hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_whitened_components_are_those_of_the_covariance(spark):
    rng = np.random.default_rng(9)
    x = np.floor(rng.normal(size=(500, 7)) @ rng.normal(size=(7, 7)) * 40).astype(np.int64)
    x[:, 6] = x[:, 0] - x[:, 1]    # six components only
    x += 10 ** 9                   # far from the origin
    odd = [(600, [1, 2]), (601, []), (602, None), (603, [2 ** 60] * 7)]
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())] + odd, "id long, v array<long>").repartition(4)
    found = whitening.whitened_components(vectors).toPandas()
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    values, components = values[::-1][:6], components[:, ::-1][:, :6]
    w = found.pivot(index="id", columns="component", values="whitened").to_numpy()
    plain = (x - x.mean(0)) @ components / np.sqrt(values)
    assert w.shape == (500, 6)
    np.testing.assert_allclose(np.abs(w), np.abs(plain), atol=1e-6)
    np.testing.assert_allclose(found[found.id == 0].sort_values("component").explained, values / values.sum(), rtol=1e-9)
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    exact = {i: sum((500 * a - int(s)) ** 2 for a, s in zip(v, x.sum(0))) for i, v in enumerate(x.tolist())}
    assert dict(zip(found.id, found.deviation)) == exact and set(found.n) == {500}


def test_equal_or_missing_vectors_have_no_components(spark):
    same = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "id long, v array<long>")
    assert whitening.whitened_components(same).count() == 0
    assert whitening.whitened_components(same.limit(0)).count() == 0
