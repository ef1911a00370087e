"""Whitening of embeddings: directions without correlation, each with variance 1.

Rows are reduced block by block to one triangular factor R, with the same singular values as all centred rows; their
products, which would lose half of the digits, are never formed.  R is small.  Householder reflections make it
bidiagonal, the differential qd algorithm with shifts (dqds) finds its singular values, and twisted factorisations give
the directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.llm.tables import stored

#: Rows reduced at once, and factors that one task merges at the last step.
BLOCK, LAST = 4096, 32
_EPS = float(np.finfo(float).eps)
_TINY = float(np.finfo(float).tiny)


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The diagonal and upper diagonal of U'rV for square `r`, and V; U and V are products of Householder reflections."""
    r, n = r.astype(float), len(r)
    v = np.eye(n)

    def reflection(x: np.ndarray) -> np.ndarray:
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(w)
        return w / length if length else w

    for k in range(n):
        w = reflection(r[k:, k])
        r[k:, k:] -= 2 * np.outer(w, w @ r[k:, k:])
        if k < n - 2:
            w = reflection(r[k, k + 1 :])
            r[k:, k + 1 :] -= 2 * np.outer(r[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(r).copy(), np.diag(r, 1).copy(), v


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds step, or None when the shift is above the smallest eigenvalue."""
    d, new_q, new_e = q[0] - shift, [], []
    for i, x in enumerate(e):
        if d < 0:
            return None
        total = d + x
        kept = d / total if total else 1.0
        new_q.append(total)
        new_e.append(q[i + 1] * (x / total) if total else 0.0)
        d = q[i + 1] * kept - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of the bidiagonal matrix with diagonal `a` and upper diagonal `b`, in falling order, by dqds."""
    found, blocks = [], [((a * a).tolist(), (b * b).tolist(), 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while q:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= (100 * _EPS) ** 2 * (shifted + min(q[i], q[i + 1])) or e[i] < _TINY), None)
            if cut is not None:
                blocks.append((q[cut + 1 :], e[cut + 1 :], shifted))
                q, e = q[: cut + 1], e[:cut]
                continue
            if len(q) == 1:
                found.append(q[0] + shifted)
                break
            # The smaller eigenvalue of the last two rows is just above the one sought.
            last, before = q[-1] + e[-1], q[-2] + (e[-2] if len(e) > 1 else 0.0)
            half = (last + before) / 2
            guess = max(last * before - q[-2] * e[-1], 0.0) / (half + np.sqrt(max(half * half - last * before + q[-2] * e[-1], 0.0)))
            for part in (1 - 1e-12, 1 - 1e-6, 0.999, 0.9, 0.5, 0.1, 0.0):
                step = _shifted(q, e, part * guess)
                if step:
                    (q, e), shifted = step, shifted + part * guess
                    break
            if len(q) > 2 and q[0] < q[-1] / 4:  # small values must leave at the end
                q, e = q[::-1], e[::-1]
    return np.sort(found)[::-1]


def eigenvectors(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors, as columns, of B'B for the bidiagonal B of `a` and `b` and its largest eigenvalues `values`.

    Rows above the twist follow from factorising down to it, those below from factorising up.  The twist with the
    smallest remainder gives the vector.  Among nearly equal values, a vector leaves out what earlier ones hold.
    """
    n, aa, bb, ab = len(a), (a * a).tolist(), (b * b).tolist(), (a[:-1] * b).tolist()
    out = np.zeros((n, len(values)))
    for k, value in enumerate(map(float, values)):
        down, up, s, p = [0.0] * (n - 1), [0.0] * (n - 1), [-value] * n, [0.0] * n
        for i in range(n - 1):
            pivot = (s[i] + aa[i]) or _EPS * value or _TINY
            down[i], s[i + 1] = ab[i] / pivot, s[i] * (bb[i] / pivot) - value
        p[-1] = aa[-1] - value
        for i in reversed(range(n - 1)):
            pivot = (bb[i] + p[i + 1]) or _EPS * value or _TINY
            up[i], p[i] = ab[i] / pivot, p[i + 1] * (aa[i] / pivot) - value
        close = [j for j in range(k) if values[j] - value <= 1e-6 * values[j]]
        best = 0.0
        for twist in np.argsort(np.abs(np.array(s) + np.array(p) + value), kind="stable"):
            z = np.zeros(n)
            z[twist] = 1.0
            for i in reversed(range(twist)):
                z[i] = -down[i] * z[i + 1]
            for i in range(twist, n - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= out[:, close] @ (out[:, close].T @ z)
            left = float(np.linalg.norm(z))
            if left > best:
                best, out[:, k] = left, z / left
            if best > 0.1 or not close:
                break
    return out


class Whitening(NamedTuple):
    """What was fitted to the vectors of one width."""

    n: int
    means: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.means) @ self.directions / np.sqrt(self.variances)


def whitening(n: int, means: np.ndarray, r: np.ndarray, components: int) -> Whitening:
    """The leading directions from the triangular factor of n centred rows; those without variance are left out."""
    a, b, v = bidiagonal(r)
    values = squared_singular_values(a, b)
    values = values[:components][values[:components] > (len(r) * _EPS) ** 2 * values[0]]
    return Whitening(n, means, v @ eigenvectors(a, b, values), values / n, float((r * r).sum()) / n)


def _matrices(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of each width, with their places."""
    widths = np.diff(lists.offsets.to_numpy())
    flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(widths)
    for width in np.unique(widths[widths > 0]):
        places = np.flatnonzero(widths == width)
        yield places, flat[(ends[places] - width)[:, None] + np.arange(width)]


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """By width and place, the number of rows and the sum of their entries, in two halves so that it can't overflow."""
    for batch in batches:
        for places, x in _matrices(batch.column(0)):
            width = x.shape[1]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(width, width)), pa.array(np.arange(width)), pa.array(np.full(width, len(places))), pa.array((x >> 32).sum(0)), pa.array((x & 0xFFFFFFFF).sum(0))], ["width", "place", "n", "high", "low"])


def _reduced(centre: Callable[[np.ndarray], np.ndarray]):
    """A task's rows of each width as one triangular factor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _matrices(batch.column(0)):
                for i in range(0, len(x), BLOCK):
                    rows = centre(x[i : i + BLOCK])
                    factors[x.shape[1]] = np.linalg.qr(np.vstack([factors.get(x.shape[1], rows[:0]), rows]), mode="r")
        for r in factors.values():
            yield pa.RecordBatch.from_arrays([pa.array(list(r), pa.list_(pa.float64()))], ["x"])

    return run


def column_sums(distinct: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """By width, the number of rows and the exact sum of each dimension."""
    parts = distinct.mapInArrow(_sums, "width long, place long, n long, high long, low long")
    sums = parts.groupBy("width", "place").agg(F.sum("n"), *[F.sum(F.col(half).cast("decimal(20,0)")) for half in ("high", "low")])
    found: dict[int, tuple[int, list[int]]] = {}
    for width, _, n, high, low in sorted(sums.collect()):  # one row for each dimension
        found.setdefault(width, (n, []))[1].append((int(high) << 32) + int(low))
    return found


def fit(distinct: DataFrame, sums: dict[int, tuple[int, list[int]]], components: int) -> dict[int, Whitening]:
    """By width, the whitening of `distinct`, one column of lists of long without nulls."""
    means = {width: np.array([total / n for total in totals]) for width, (n, totals) in sums.items()}
    factors = distinct.mapInArrow(_reduced(lambda x: x - means[x.shape[1]]), "x array<double>")
    for tasks in (LAST, 1):
        factors = factors.repartition(tasks).mapInArrow(_reduced(lambda x: x), "x array<double>")
    triangles = {width: np.zeros((width, width)) for width in sums}
    filled = dict.fromkeys(sums, 0)
    for (row,) in factors.collect():
        triangles[len(row)][filled[len(row)]] = row
        filled[len(row)] += 1
    return {width: whitening(sums[width][0], means[width], r, components) for width, r in triangles.items()}


def _moments(models: dict[int, Whitening]):
    """Sums of products of whitened components over a task's rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x in _matrices(batch.column(0)):
                width, white = x.shape[1], models[x.shape[1]].apply(x)
                i, j = np.indices((white.shape[1],) * 2).reshape(2, -1)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), width)), pa.array(i), pa.array(j), pa.array((white.T @ white).ravel())], ["width", "i", "j", "product"])

    return run


def identity_errors(distinct: DataFrame, models: dict[int, Whitening]) -> dict[int, float]:
    """By width, how far the covariance of the whitened rows is from the identity, as its largest absolute entry."""
    products = distinct.mapInArrow(_moments(models), "width long, i long, j long, product double").groupBy("width", "i", "j").agg(F.sum("product"))
    errors = dict.fromkeys(models, 0.0)
    for width, i, j, product in products.collect():  # one row for each pair of components
        errors[width] = max(errors[width], abs(product / models[width].n - (i == j)))
    return errors


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """The squared distance from the mean, times n squared; exact, or null where it is no 64-bit number."""
    rough = ((x.astype(float) * n - np.array(sums, float)) ** 2).sum(1)
    # 64-bit numbers that overflow on the way still end at the right result.
    sums = np.array([total % (1 << 64) for total in sums], np.uint64).view(np.int64)
    return pa.array(((x * n - sums) ** 2).sum(1), mask=rough >= 2.0**63 * (1 - 1e-9))


def whitened(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The leading whitened components of each vector, one row for each vector and component.

    Entries count in steps of 1/256, rounded down.  Means and directions are those of the distinct vectors.  Columns:
    id_col, component (1 has the largest variance), n (distinct vectors), deviation (squared distance from the mean in
    steps, times n squared), whitened, explained (share of all variance), identity_error (largest entry by which the
    covariance of the whitened vectors misses the identity).

    Left out are null and empty vectors, and those with null, NaN or infinite entries.  Vectors of different widths are
    whitened apart.  Directions without variance have no rows, so equal vectors alone give none.  Null and repeated ids
    keep their rows; other columns are ignored.
    """
    entries = F.col(vector_col)
    finite = F.coalesce(F.forall(entries, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))), F.lit(False))
    steps = F.transform(entries, lambda c: F.floor(c.cast("double") * 256))
    rows = vectors.where(finite & (F.size(entries) > 0)).select(F.col(id_col).cast("long").alias("id"), steps.alias("x"))
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    sums = column_sums(distinct)
    models = fit(distinct, sums, components)
    errors = identity_errors(distinct, models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, x in _matrices(batch.column(1)):
                model, white = models[x.shape[1]], models[x.shape[1]].apply(x)
                ids, deviations, size = batch.column(0).take(pa.array(places)), _deviations(x, *sums[x.shape[1]]), len(places)
                for k in range(white.shape[1]):
                    yield pa.RecordBatch.from_arrays([
                        ids, pa.array(np.full(size, k + 1, np.int32)), pa.array(np.full(size, model.n)), deviations, pa.array(white[:, k]),
                        pa.array(np.full(size, model.variances[k] / model.total_variance)), pa.array(np.full(size, errors[x.shape[1]])),
                    ], [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, f"`{id_col}` long, component int, n long, deviation long, whitened double, explained double, identity_error double")
