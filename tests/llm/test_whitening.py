import math
from fractions import Fraction

import numpy as np
import pytest

from shelfcast.llm.whitening import SCALE, SHIFT, whiten


def check(found, vectors, components):
    """Hold the result against exact fractions."""
    x = [[math.floor(SCALE * c) + SHIFT for c in v] for v in vectors.values()]
    n, size = len(x), len(x[0])
    mean = [Fraction(sum(c), n) for c in zip(*x)]
    centred = [[c - m for c, m in zip(row, mean)] for row in x]
    spread = np.array([[float(sum(r[i] * r[j] for r in centred) / n) for j in range(size)] for i in range(size)])
    values, axes = np.linalg.eigh(spread)
    z = {}
    for r in found:
        z.setdefault(r.vec_id, {})[r.component] = r.whitened
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / np.trace(spread), rel=1e-9)
        assert r.deviation == sum((n * c) ** 2 for c in centred[list(vectors).index(r.vec_id)])
    for k in range(1, components + 1):
        own = np.array([float(sum(Fraction(a) * c for a, c in zip(axes[:, -k].tolist(), row))) for row in centred]) / math.sqrt(values[-k])
        got = np.array([z[i][k] for i in vectors])
        assert min(abs(got - own).max(), abs(got + own).max()) < 1e-7


@pytest.mark.parametrize("scale", [1, 1e9])
def test_whitening_matches_exact_fractions(spark, scale):
    chance = np.random.default_rng(4)
    vectors = {i: (scale * (chance.normal(size=10) * range(1, 11) + 50)).tolist() for i in range(60)}
    odd = [(100, None), (101, [1.0] * 9 + [None]), (102, [1.0] * 9 + [math.nan]), (103, [1.0] * 9 + [-math.inf]), (104, []), (105, [1.0])]
    rows = [(i, v, 0.5) for i, v in [*vectors.items(), *odd]]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, deviation double").repartition(3)).collect()
    assert len(found) == 60 * 8
    check(found, vectors, 8)


def test_whitening_without_spread(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert whiten(frame([])).count() == 0 and whiten(frame([(1, None)])).count() == 0
    same = whiten(frame([(1, [0.5, 0.25]), (1, [0.5, 0.25])])).collect()
    assert len(same) == 4 and all((r.deviation, r.whitened, r.explained, r.identity_error) == (0, None, 0, None) for r in same)
    line = whiten(frame([(None, [0.0, 1.0]), (2, [1.0, 1.0])])).collect()
    assert sorted((r.component, r.whitened and round(abs(r.whitened), 9), round(r.explained, 9)) for r in line) == [(1, 1, 1), (1, 1, 1), (2, None, 0), (2, None, 0)]
