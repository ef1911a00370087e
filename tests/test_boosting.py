import numpy as np
import pandas as pd
import pytest

from scorewatch.operators import training
from scorewatch.operators.blocks import row_blocks
from scorewatch.operators.boosting import BoostedTrees, fit_boosted_trees

INPUTS = ["a", "b", "c"]


def _rows(n, seed=5):
    """Made up for the tests: few values per input, so that every cut between two values is tried."""
    rng = np.random.default_rng(seed)
    rows = pd.DataFrame({"a": rng.integers(0, 20, n), "b": rng.integers(0, 9, n) / 4 - 1, "c": rng.integers(0, 2, n)}).astype(float)
    rows["is_fraud"] = (rows.a + 6 * rows.b * rows.c + rng.normal(0, 3, n) > 16).astype(int)
    return rows


def _plain_leaves(x, r, w, depth, min_rows):
    """The mean residual of each row's leaf, by trying every split of every node."""
    best = (1e-9, None)
    for c in range(x.shape[1]) if depth else ():
        values = np.unique(x[:, c])
        for cut in (values[1:] + values[:-1]) / 2:
            left = x[:, c] <= cut
            if min(left.sum(), (~left).sum()) >= min_rows:
                gain = sum((w * r)[s].sum() ** 2 / w[s].sum() for s in (left, ~left)) - (w * r).sum() ** 2 / w.sum()
                if gain > best[0] + 1e-6:
                    best = (gain, left)
    if best[1] is None:
        return np.full(len(x), (w * r).sum() / w.sum())
    found = np.empty(len(x))
    for s in (best[1], ~best[1]):
        found[s] = _plain_leaves(x[s], r[s], w[s], depth - 1, min_rows)
    return found


def test_trees_equal_a_plain_search_over_all_splits(spark):
    rows = _rows(900)
    x, y = rows[INPUTS].to_numpy(), rows.is_fraud.to_numpy()
    margin = np.zeros(len(x))
    for done in range(25):
        residuals = 4 * (y - 1 / (1 + np.exp(-2 * margin)))
        margin += (0.1 if done else 0.5) * _plain_leaves(x, residuals, np.where(y, 45.0, 1.0), 3, 10)
    frame = spark.createDataFrame(rows)
    model = fit_boosted_trees(row_blocks(frame, INPUTS, "is_fraud")[0], rounds=25, depth=3)
    got = training.predict_proba(BoostedTrees.from_dict(model.to_dict()), frame, INPUTS).toPandas()
    assert got.fraud_probability.to_numpy() == pytest.approx(1 / (1 + np.exp(-2 * margin)), abs=1e-4)


def test_trees_do_not_depend_on_partitions_or_order(spark):
    rows = _rows(70_000)
    rows["a"] += np.random.default_rng(1).normal(0, 1, len(rows))
    fits = []
    for shuffled, partitions in ((rows, 2), (rows.sample(frac=1, random_state=3), 7)):
        frame = spark.createDataFrame(shuffled).repartition(partitions)
        fits.append(fit_boosted_trees(row_blocks(frame, INPUTS, "is_fraud")[0], rounds=4).to_dict())
    assert fits[0] == fits[1]
