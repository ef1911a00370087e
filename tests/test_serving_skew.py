import datetime as dt
import random

import pytest

from scorewatch.operators.feature_store import RECORD_FEATURES, serving_skew

START = dt.datetime(2026, 11, 1)


def test_skew_equals_a_search_through_the_history(spark):
    """Made-up history over four hours: equal times, missing values, times that don't parse, and a busy transaction."""
    r = random.Random(6)
    value = lambda: r.choice([None, float("nan"), 1.0, 1.0005, 2.0, 3.5])
    moment = lambda: START + dt.timedelta(minutes=r.randrange(240))
    ids = ["busy"] * 6 + ["a", "b", "c"]
    stored = [(r.choice(ids), moment(), *[value() for _ in RECORD_FEATURES]) for _ in range(60)]
    asked = [(r.choice([*ids, "unknown"]), moment(), *[r.choice([1.0, 2.0]) for _ in RECORD_FEATURES]) for _ in range(80)]
    columns = ", ".join(f"{c} double" for c in RECORD_FEATURES)
    history = [(i, t.isoformat() + "Z", *v) for i, t, *v in stored] + [("busy", "yesterday", *[9.0] * 6), ("busy", None, *[9.0] * 6)]
    rows = serving_skew(
        spark.createDataFrame(asked, f"transaction_id string, received_at timestamp, {columns}"),
        spark.createDataFrame(history, f"transaction_id string, event_time string, {columns}"),
    ).collect()
    assert [x["feature"] for x in rows] == RECORD_FEATURES
    for k, row in enumerate(rows, 2):
        apart = []
        for request in asked:
            past = [s for s in stored if s[0] == request[0] and s[1] <= request[1]]
            newest = [s[k] for s in past if s[1] == max(p[1] for p in past) and s[k] is not None and s[k] == s[k]]
            apart += [abs(max(newest) - request[k])] if newest else []
        assert row["n_requests"] == 80 and row["n_compared"] == len(apart) > 10
        assert row["n_different"] == sum(d > 0.001 for d in apart)
        assert row["mean_abs_difference"] == pytest.approx(sum(apart) / len(apart))
