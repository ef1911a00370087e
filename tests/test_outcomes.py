import random
from decimal import Decimal

import pytest

from scorewatch.operators import outcomes
from scorewatch.plans import predictions as jobs

LOG = "prediction_id string, ts timestamp, variant string, fraud_probability double"
CASES = "case_id long, prediction_id string, status string, reason string, amount_usd decimal(18,2)"


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up predictions and cases: reversed, repeated and second cases, other reasons, no amounts, unknown payments."""
    import datetime as dt

    r = random.Random(2)
    scores = [0.0, 0.29, 0.28999999, 0.5, 0.49999999, 1.0, 0.57, 0.07, float("nan"), 1.5, -0.5]
    log = [(f"p{i}", dt.datetime(2026, 11, 1 + i % 3), [None, "stable", "canary"][i % 3 - 1], r.choice(scores)) for i in range(400)]
    cases = []
    for case in range(150):
        opened = (case, f"p{r.randrange(420)}", "opened", r.choice(["fraud", "fraud", "not_received"]), r.choice([None, Decimal("12.34"), Decimal("0.05")]))
        cases += [opened] * r.choice([1, 1, 2]) + [(*opened[:2], "reversed", *opened[3:])] * r.choice([0, 0, 1])
    taken_back = {c[0] for c in cases if c[2] == "reversed"}
    money = {}
    for case, payment, _, reason, amount in set(cases):
        if reason == "fraud" and case not in taken_back:
            money[payment] = money.get(payment, 0) + (amount or 0)
    rows = outcomes.labelled(spark.createDataFrame(log + log[:20], LOG), spark.createDataFrame(cases, CASES), ["ts", "variant", "fraud_probability"]).cache()
    return log, money, rows


def _measures(log, money, threshold):
    flagged = {p for p, _, _, score in log if score >= threshold}
    fraud = {p for p, *_ in log if p in money}
    tp, fp, fn = len(flagged & fraud), len(flagged - fraud), len(fraud - flagged)
    return tp, fp, fn, tp / (tp + fp) if tp + fp else 0.0, tp / (tp + fn) if tp + fn else 0.0, sum(money[p] for p in fraud - flagged)


def test_quality_equals_a_plain_count(made_up):
    log, money, rows = made_up
    found = {(str(r["day"]), r["variant"]): tuple(r)[2:] for r in outcomes.live_quality(rows).collect()}
    groups = {}
    for row in log:
        groups.setdefault((str(row[1].date()), row[2] or "unknown"), []).append(row)
    assert found == {key: (len(own), *_measures(own, money, 0.5)) for key, own in groups.items()}


def test_review_flags_at_each_threshold_as_written(made_up):
    log, money, rows = made_up
    found = outcomes.threshold_review(rows).orderBy("threshold").collect()
    assert [r["threshold"] for r in found] == [Decimal(i) / 100 for i in range(101)]
    for r in found:
        limit = float(str(r["threshold"]))
        assert r["n_flagged"] == sum(score >= limit for *_, score in log)
        assert tuple(r)[2:] == _measures(log, money, limit)


def test_review_at_one_half_equals_the_daily_quality(spark, small):
    daily = jobs.live_model_quality(spark, small).toPandas()
    half = jobs.threshold_review(spark, small).where("threshold = 0.50").first()
    assert half["true_positives"] == daily["true_positives"].sum() > 0
    assert (half["false_positives"], half["false_negatives"], half["missed_usd"]) == tuple(daily[c].sum() for c in ("false_positives", "false_negatives", "missed_usd"))


def test_review_without_predictions(spark, made_up):
    found = outcomes.threshold_review(made_up[2].limit(0)).collect()
    assert len(found) == 101 and all(r["n_flagged"] == r["missed_usd"] == r["recall"] == 0 for r in found)
