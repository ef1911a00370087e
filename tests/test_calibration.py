import random
from statistics import variance

import pytest

from scorewatch.operators.calibration import calibrate, canary_test

SCHEMA = "variant string, fraud_probability double, is_fraud boolean"


def _steps(pairs):
    """The best never-falling fit, from its definition: the greatest, over starts, of the least mean over ends."""
    scores = sorted({s for s, _ in pairs})
    by_score = [[y for s, y in pairs if s == score] for score in scores]

    def mean(i, j):
        members = [y for group in by_score[i : j + 1] for y in group]
        return sum(members) / len(members)

    last = len(scores) - 1
    fit = [max(min(mean(i, j) for j in range(k, last + 1)) for i in range(k + 1)) for k in range(last + 1)]
    return {score: value for score, value in zip(scores, fit)}


def test_calibration_is_the_best_rising_fit(spark):
    """Made-up predictions: random ones, one variant without a name, equal scores, only fraud, and scores that aren't numbers."""
    r = random.Random(4)
    rows = [(v, round(r.random(), 2), r.random() < 0.4) for v in ("stable", "canary", None) for _ in range(150)]
    rows += [("flat", 0.5, i < 3) for i in range(9)] + [("fraud", i / 10, True) for i in range(5)] + [("stable", float("nan"), True), ("stable", None, True)]
    found = calibrate(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    for variant in {v for v, *_ in rows}:
        pairs = [(s, y) for v, s, y in rows if v == variant and s is not None and s == s]
        mine = sorted((x for x in found if x["variant"] == (variant or "unknown")), key=lambda x: x["score_from"])
        assert sum(x["n_predictions"] for x in mine) == len(pairs)
        assert all(a["score_to"] < b["score_from"] and a["calibrated_probability"] < b["calibrated_probability"] for a, b in zip(mine, mine[1:]))
        for score, value in _steps(pairs).items():
            (step,) = [x for x in mine if x["score_from"] <= score <= x["score_to"]]
            assert step["calibrated_probability"] == pytest.approx(value)
    assert calibrate(spark.createDataFrame([], SCHEMA)).collect() == []


def _beats(a, b):
    return 1.0 if a > b else 0.5 if a == b else 0.0


def test_canary_test_equals_all_pairs(spark):
    # Made-up predictions with many equal scores.
    r = random.Random(5)
    rows = [(v, round(min(1.0, r.random() + 0.2 * y), 1), y) for v in ("stable", "canary", "Canary") for y in [True] * 20 + [False] * 70]
    got = canary_test(spark.createDataFrame(rows + [("stable", float("nan"), True)], SCHEMA)).first()
    areas, error = [], 0
    for variant in ("stable", "canary"):
        fraud, honest = ([s for v, s, y in rows if v == variant and y == label] for label in (True, False))
        wins = [sum(_beats(f, h) for h in honest) / len(honest) for f in fraud]
        losses = [sum(_beats(f, h) for f in fraud) / len(fraud) for h in honest]
        error += variance(wins) / len(fraud) + variance(losses) / len(honest)
        areas.append(sum(wins) / len(wins))
    assert got["stable_n"] == got["canary_n"] == 90 and got["stable_fraud"] == 20
    assert [got["stable_roc_auc"], got["canary_roc_auc"]] == pytest.approx(areas)
    assert got["standard_error"] == pytest.approx(error**0.5)
    assert got["z_score"] == pytest.approx((areas[1] - areas[0]) / error**0.5)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], (0, 0, None, 0, 0, None, None, None, None)),
        ([("stable", 0.2, False), ("stable", 0.8, True)], (2, 1, 1.0, 0, 0, None, None, None, None)),
        ([(v, y * 1.0, y) for v in ("stable", "canary") for y in (True, False)] * 2, (4, 2, 1.0, 4, 2, 1.0, 0.0, 0.0, None)),
    ],
    ids=["nothing", "one variant", "no error"],
)
def test_canary_test_without_an_answer(spark, rows, expected):
    assert tuple(canary_test(spark.createDataFrame(rows, SCHEMA)).first()) == expected
