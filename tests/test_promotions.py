import datetime as dt
import random

from scorewatch.operators.promotions import promotion_audit

SCHEMA = "model_group string, version int, created_at timestamp, status_at timestamp, approval_status string, roc_auc double"
START = dt.datetime(2026, 11, 1)


def _expected(rows, least):
    found = {}
    for group, version in {r[:2] for r in rows}:
        own = sorted((r for r in rows if r[:2] == (group, version)), key=lambda r: r[3])
        score = lambda r: r[5] if r[5] is not None and r[5] == r[5] else 0.0
        created = own[0][2]
        bars = []
        for other in {r[1] for r in rows if r[0] == group and r[2] < created}:
            past = sorted((r for r in rows if r[:2] == (group, other)), key=lambda r: r[3])
            known = [r for r in past if r[3] <= created]
            if known and known[-1][4] == "Approved":
                bars.append((past[0][2], other, score(past[0])))
        best = max(bars, default=(None, None, 0.0))
        found[group, version] = (created, score(own[0]), own[-1][4], best[1], best[2], score(own[0]) > best[2] + least)
    return found


def test_audit_equals_a_replay_of_the_registry(spark):
    """Made-up groups with equal times, approvals taken back, missing scores and repeated rows."""
    r, rows = random.Random(8), []
    for group in ("busy", "small", "new"):
        for version in range(1, {"busy": 60, "small": 6, "new": 2}[group]):
            created = START + dt.timedelta(minutes=r.randrange(80))
            at, score = created, r.choice([None, float("nan"), 0.5, 0.9, r.random()])
            for status in r.choice([["P"], ["P", "Approved"], ["Approved"], ["P", "Approved", "Rejected"], ["P", "Rejected", "Approved"], ["P", "approved"]]):
                rows.append((group, version, created, at, status, score))
                at += dt.timedelta(minutes=r.randrange(1, 30), microseconds=r.randrange(3))
    for least in (0.0, 0.1):
        found = {(x["model_group"], x["version"]): tuple(x)[2:] for x in promotion_audit(spark.createDataFrame(rows + rows[:9], SCHEMA), least).collect()}
        assert found == _expected(rows, least)
    assert sum(v[3] is not None for v in found.values()) > 30


def test_audit_of_no_versions(spark):
    assert promotion_audit(spark.createDataFrame([], SCHEMA)).collect() == []
