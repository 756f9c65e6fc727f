"""Whitened components against covariances computed in exact fractions."""

import math
from fractions import Fraction

import numpy as np
import pytest

from tagpulse.llm.whitening import fit_and_whiten, fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(vectors)], SCHEMA)


def vectors(n, dims, scale=1.0, seed=1):
    source = np.random.default_rng(seed)
    mix = source.normal(size=(dims, dims))
    return (source.normal(size=(n, dims)) @ mix * scale).astype(np.float32).tolist()


def whole(vector):
    return [math.floor(1024 * Fraction(c)) + 100_000 for c in vector]


@pytest.mark.parametrize("scale", [1.0, 3e5])
def test_components_of_exact_covariances(spark, scale):
    complete = vectors(60, 5, scale)
    broken = [None, [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0]]
    rows = fit_and_whiten(frame(spark, complete + complete[:3] + broken), components=4).collect()
    used = [whole(v) for v in complete + complete[:3]]
    n, sums = len(used), [sum(column) for column in zip(*used)]
    covariance = [[float(sum((n * v[i] - sums[i]) * (n * v[j] - sums[j]) for v in used) / Fraction(n ** 3))
                   for j in range(5)] for i in range(5)]
    variances, basis = np.linalg.eigh(np.array(covariance))
    assert sorted({(r.vec_id, r.component) for r in rows}) == [(i, c) for i in range(n) for c in range(1, 5)]
    assert len(rows) == 4 * n and {r.n for r in rows} == {n}
    assert {r.identity_error for r in rows} == {rows[0].identity_error} and rows[0].identity_error < 1e-9
    signs = {}
    for r in rows:
        centred = np.array([float(x - Fraction(s, n)) for x, s in zip(used[r.vec_id], sums)])
        value = centred @ basis[:, -r.component] / math.sqrt(variances[-r.component])
        assert signs.setdefault(r.component, np.sign(value * r.whitened)) == np.sign(value * r.whitened)
        assert abs(r.whitened) == pytest.approx(abs(value), abs=1e-9)
        assert r.explained == pytest.approx(variances[-r.component] / variances.sum())
        assert r.deviation == sum((n * x - s) ** 2 for x, s in zip(used[r.vec_id], sums))


def test_a_fit_serves_other_vectors(spark):
    fitted = vectors(50, 4)
    fit = fit_whitening(frame(spark, fitted), components=9)
    assert fit.components.shape == (4, 4)
    both = [{r.vec_id: r.whitened for r in whiten(frame(spark, some), fit).collect()} for some in (fitted, fitted[:1])]
    assert both[1][0] == pytest.approx(both[0][0])


def test_nothing_varies_and_nothing_there(spark):
    rows = fit_and_whiten(frame(spark, [[0.5, 2.0]] * 3)).collect()
    assert [(r.component, r.whitened, r.explained, r.deviation) for r in rows] == [(1, None, 0, 0), (2, None, 0, 0)] * 3
    assert fit_and_whiten(frame(spark, [None])).collect() == []


def test_lengths_must_agree(spark):
    with pytest.raises(Exception, match="one length"):
        fit_whitening(frame(spark, [[1.0, 2.0], [1.0]]))
