import math

import numpy as np
import pytest

from scorewatch.llm import whitening


def _model(x, components):
    c = x - x.mean(0)
    r = np.zeros((x.shape[1],) * 2)
    reduced = np.linalg.qr(c, mode="r")
    r[: len(reduced)] = reduced
    return whitening.whitening(len(x), x.mean(0), r, components), c.T @ c / len(x)


_R = np.random.default_rng(4)


@pytest.mark.parametrize("x", [
    _R.normal(size=(500, 40)), _R.normal(size=(500, 12)) * np.logspace(0, -5, 12), _R.normal(size=(90, 3)) @ _R.normal(size=(3, 10)), _R.normal(size=(4, 9)),
    np.vstack([np.eye(6), -np.eye(6)]), _R.normal(size=(30, 1)), np.repeat(np.eye(5), 9, 0) + 1e-9 * _R.normal(size=(45, 5)),
], ids=["random", "scaled", "few directions", "few rows", "ties", "one column", "near ties"])
def test_directions_equal_a_dense_solver(x):
    model, covariance = _model(x, x.shape[1])
    values = np.linalg.eigvalsh(covariance)[::-1]
    values = values[values > 1e-12 * values[0]]
    assert np.allclose(model.variances[: len(values)], values, rtol=1e-9)
    assert np.abs(covariance @ model.directions - model.directions * model.variances).max() < 1e-12 * values[0] * 10
    white = model.apply(x)
    assert np.abs(white.T @ white / len(x) - np.eye(white.shape[1])).max() < 1e-6


def test_whitened_vectors_equal_a_plain_computation(spark):
    # Made-up vectors with repeated rows, one of another width, and some that don't count.
    vectors = [_R.normal(size=6).astype(np.float32).tolist() for _ in range(200)]
    vectors += [vectors[0], vectors[1], None, [], [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], [2.0, 5.0], [4.0, 4.0]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)] + [(None, vectors[2], "y")], "vec_id long, embedding array<float>, component string")
    found = {(r["vec_id"], r["component"]): r for r in whitening.whitened(rows).collect()}
    usable = {i: [math.floor(256 * c) for c in v] for i, v in [*enumerate(vectors), (None, vectors[2])] if v and all(c is not None and math.isfinite(c) for c in v)}
    assert {i for i, _ in found} == usable.keys()
    for width in (2, 6):
        own = {i: np.array(v) for i, v in usable.items() if len(v) == width}
        x = np.array(sorted({tuple(v.tolist()) for v in own.values()}))
        c = x - x.mean(0)
        values, directions = np.linalg.eigh(c.T @ c / len(x))
        for k in range(min(width, 4)):
            expected = (np.array(list(own.values())) - x.mean(0)) @ directions[:, -1 - k] / np.sqrt(values[-1 - k])
            part = [found[i, k + 1] for i in own]
            white = np.array([r["whitened"] for r in part])
            assert min(np.abs(white - expected).max(), np.abs(white + expected).max()) < 1e-9
            assert all(r["n"] == len(x) and math.isclose(r["explained"], values[-1 - k] / values.sum()) and r["identity_error"] < 1e-9 for r in part)
            assert [r["deviation"] for r in part] == [sum((len(x) * int(e) - int(s)) ** 2 for e, s in zip(v, x.sum(0))) for v in own.values()]


def test_huge_and_equal_vectors_do_not_fail(spark):
    rows = spark.createDataFrame([(1, [1e38, 1.0]), (2, [-1e38, 2.0]), (3, [0.0, 0.0]), (4, [9e37, 7.0])], "vec_id long, embedding array<double>")
    found = whitening.whitened(rows).collect()
    assert {r["vec_id"] for r in found} == {1, 2, 3, 4} and all(r["deviation"] is None and r["identity_error"] < 1e-9 for r in found)
    assert whitening.whitened(spark.createDataFrame([(1, [1.0]), (2, [1.0])], "vec_id long, embedding array<double>")).collect() == []
    assert whitening.whitened(rows.limit(0)).collect() == []
