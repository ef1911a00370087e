import datetime as dt
import random
from collections import Counter

import pytest

from scorewatch.operators import incidents

START = dt.datetime(2026, 11, 1, 10, 20)
SCHEMA = "ts timestamp, job string, instance string, handler string, status string, duration_s double"
PERIOD = dt.timedelta(minutes=5)


@pytest.fixture(scope="module")
def requests():
    """Made-up requests of three jobs with spells of failures and slowness, empty periods and an open incident at the end."""
    r, rows = random.Random(1), []
    for job in ("a", "b", "c"):
        bad = False
        for k in range(150):
            bad = r.random() < (0.8 if bad else 0.15) or (job == "a" and k > 145)
            for _ in range(0 if r.random() < 0.1 and k < 145 else r.randrange(1, 12)):
                status = r.choice(["500", "503", "200"]) if bad else r.choice(["200", "404", "5000"])
                duration = r.choice([None, float("nan"), 0.25, 0.1, 0.9 if bad else 0.2])
                rows.append((START + k * PERIOD + dt.timedelta(seconds=r.randrange(300)), job, f"i{r.randrange(3)}", r.choice(["/x", "/é", "/X"]), status, duration))
    return rows


def _period(t):
    return t - dt.timedelta(minutes=t.minute % 5, seconds=t.second)


def test_incidents_equal_a_period_by_period_walk(spark, requests):
    first, last = (_period(f(r[0] for r in requests)) for f in (min, max))
    expected = {}
    for job in "abc":
        by_period = {}
        for r in requests:
            if r[1] == job:
                by_period.setdefault(_period(r[0]), []).append(r)
        share = lambda rows: 100.0 * sum(x[4] in ("500", "503") for x in rows) / len(rows) if rows else 0.0
        t, before, begun = first, False, None
        while t <= last + PERIOD:
            breach = share(by_period.get(t, [])) > 1
            alarm = breach and before and t <= last
            if alarm and begun is None:
                begun = t
            if not alarm and begun is not None:
                inside = {p: rows for p, rows in by_period.items() if begun <= p < t}
                rows = [x for part in inside.values() for x in part]
                failed = [x for x in rows if x[4] in ("500", "503")]
                worst = Counter(x[3] for x in failed)
                expected[job, begun] = (t if t <= last else None, len(rows), len(failed), max(map(share, inside.values())), len({x[2] for x in failed}), min(worst, key=lambda h: (-worst[h], h)))
                begun = None
            t, before = t + PERIOD, breach
    found = {(r["job"], r["started_at"]): tuple(r)[2:] for r in incidents.incident_report(spark.createDataFrame(requests, SCHEMA)).collect()}
    assert found == expected and len(expected) > 10 and any(e[0] is None for e in expected.values())


def test_burn_alarm_equals_sums_over_raw_requests(spark, requests):
    periods = incidents.latency_burn_periods(spark.createDataFrame(requests, SCHEMA)).cache()
    found = {(r["job"], r["hour_start"]): tuple(r)[2:] for r in incidents.latency_slo_burn(periods).collect()}
    hours, hour = [], min(r[0] for r in requests).replace(minute=0, second=0)
    while hour <= max(r[0] for r in requests):
        hours.append(hour)
        hour += dt.timedelta(hours=1)
    assert found.keys() == {(job, h) for job in "abc" for h in hours}
    for (job, hour), row in found.items():
        own = [(r[0], r[5] > 0.25) for r in requests if r[1] == job and r[5] is not None and r[5] == r[5]]

        def over(end, minutes, thousandths):
            part = [slow for t, slow in own if end - dt.timedelta(minutes=minutes) <= t < end]
            return 1000 * sum(part) > thousandths * len(part)

        ends = [hour + k * PERIOD for k in range(1, 13)]
        alarms = sum((over(e, 60, 144) and over(e, 5, 144)) or (over(e, 360, 60) and over(e, 30, 60)) for e in ends)
        part = [slow for t, slow in own if hour <= t < hour + dt.timedelta(hours=1)]
        share = sum(part) / len(part) if part else None
        assert row[:3] == (len(part), sum(part), share) and row[4] == alarms
        assert row[3] is None if share is None else abs(row[3] - 100 * share) < 1e-9
