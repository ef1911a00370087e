import datetime as dt

import pytest
from pyspark.sql import functions as F

from scorewatch.operators import timeseries as ts
from scorewatch.schemas import METRIC_SAMPLES

EPOCH = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def _samples(spark, rows):
    full = [("c", EPOCH + dt.timedelta(seconds=s), v, "j", "i", "h", "GET", "200", "production", "p", None) for s, v in rows]
    return spark.createDataFrame(full, METRIC_SAMPLES)


def test_rate_with_reset_and_extrapolation(spark):
    # the range (0, 300] after the epoch-aligned start; a later sample only sets the last time
    rows = [(15, 100.0), (75, 160.0), (135, 20.0), (195, 80.0), (255, 140.0), (600, 150.0), (660, 155.0)]
    got = ts.counter_rate(_samples(spark, rows)).orderBy("t").collect()
    assert got[0]["t"].replace(tzinfo=dt.timezone.utc) == EPOCH + dt.timedelta(seconds=300)
    assert got[0]["rate"] == pytest.approx(0.833333, abs=1e-6)


def test_histogram_quantiles_hand_case(spark):
    rows = [("j", EPOCH, le, v) for le, v in [(0.1, 50.0), (0.5, 90.0), (1.0, 98.0), (float("inf"), 100.0)]]
    df = spark.createDataFrame(rows, "job string, t timestamp, le double, rate double")
    r = ts.histogram_quantiles(df, ["job"], [0.5, 0.95, 0.99]).first()
    assert (r["p50"], r["p95"], r["p99"]) == pytest.approx((0.1, 0.8125, 1.0))


def test_alarm_changes_hand_case(spark):
    pct = [2.0, 2.0, 1.0, 2.0, None, 2.0]
    rows = [("j", EPOCH + dt.timedelta(seconds=300 * i), None if p is None else 100, None if p is None else int(p)) for i, p in enumerate(pct)]
    counts = spark.createDataFrame([r for r in rows if r[2] is not None], "job string, period_start timestamp, requests long, errors long")
    got = ts.error_rate_alarm(counts).orderBy("period_start").collect()
    assert [(r["period_start"].replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds() // 300 for r in got] == [1, 2]
    assert [r["state"] for r in got] == ["ALARM", "OK"]


def test_select_series_is_anchored(spark):
    rows = [("http_requests_total", EPOCH, 1.0, "j", "i", "h", "GET", s, ns, "p", None) for s, ns in [("500", "production"), ("5000", "production"), ("503", None), (None, "production")]]
    got = ts.select_series(spark.createDataFrame(rows, METRIC_SAMPLES), "http_requests_total", {"namespace": "production"}, {"status": "5.."})
    assert [r["status"] for r in got.collect()] == ["500"]


def test_http_metrics_counters_are_cumulative(spark, small):
    from scorewatch.plans import monitoring

    out = monitoring.http_metrics(spark, small).toPandas()
    import pandas as pd

    raw = pd.read_parquet(f"{small}/http_requests.parquet")
    last = out.sort_values("ts").groupby(["job", "instance", "handler", "method", "status"]).tail(1)
    assert last["requests_total"].sum() == len(raw)
    assert last["duration_count"].sum() == raw["duration_s"].notna().sum()


def _python_rates(samples, range_s=300, step_s=300):
    """Per-series rates computed one series and one range at a time."""
    import collections
    import math as m

    points = collections.defaultdict(dict)
    for row in samples:
        if row["value"] is None or m.isnan(row["value"]):
            continue
        key = tuple(row[c] for c in ts.SERIES_KEYS)
        t_us = row["ts"]
        points[key][t_us] = max(points[key].get(t_us, -m.inf), row["value"])
    last = max(t for series in points.values() for t in series)
    step, rng = step_s * 10**6, range_s * 10**6
    out = {}
    for key, series in points.items():
        times = sorted(series)
        ends = {((t + step - 1) // step) * step + k * step for t in times for k in range(m.ceil(range_s / step_s))}
        for end in ends:
            if end > last:
                continue
            window = [(t, series[t]) for t in times if end - rng < t <= end]
            if len(window) < 2:
                continue
            inc = 0.0
            for (_, a), (_, b) in zip(window, window[1:]):
                inc += b if b < a else b - a
            s1, v1 = window[0]
            sn = window[-1][0]
            span = (sn - s1) / 1e6
            avg = span / (len(window) - 1)
            start_gap = (s1 - (end - rng)) / 1e6
            end_gap = (end - sn) / 1e6
            start_gap = start_gap if start_gap < 1.1 * avg else avg / 2
            if inc > 0:
                start_gap = min(start_gap, span * v1 / inc)
            end_gap = end_gap if end_gap < 1.1 * avg else avg / 2
            out[key + (end,)] = inc * (span + start_gap + end_gap) / span / range_s
    return out


@pytest.mark.parametrize("range_s", [300, 900])
def test_counter_rate_matches_a_series_by_series_computation(spark, small, range_s):
    from scorewatch.sources import tables

    samples = ts.select_series(tables.read_table(spark, small, "metric_samples"), "http_requests_total")
    rows = samples.select(*ts.SERIES_KEYS, F.unix_micros("ts").alias("ts"), "value").collect()
    expected = _python_rates(rows, range_s)
    got = {
        tuple(r[c] for c in ts.SERIES_KEYS) + (r["t_us"],): r["rate"]
        for r in ts.counter_rate(samples, range_s, 300).select("*", F.unix_micros("t").alias("t_us")).collect()
    }
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def _alarm_changes(values, breach, need):
    """State changes of an all-of-the-last-`need` alarm over an ordered list of period values."""
    changes, state, run = [], "OK", 0
    for period, value in values:
        run = run + 1 if (value is not None and breach(value)) else 0
        new = "ALARM" if run >= need else "OK"
        if new != state:
            changes.append((period, new, value))
        state = new
    return changes


def test_error_rate_alarm_matches_a_period_loop(spark, medium):
    import pandas as pd

    from scorewatch.plans import monitoring

    raw = pd.read_parquet(f"{medium}/http_requests.parquet")
    us = raw["ts"].astype("int64") // 1000 if str(raw["ts"].dtype).startswith("datetime64[ns") else raw["ts"].astype("int64")
    raw["p"] = (us // (300 * 10**6)) * 300
    raw["err"] = raw["status"].str.len().eq(3) & raw["status"].str.startswith("5")
    lo, hi = raw["p"].min(), raw["p"].max()
    expected = set()
    for job, g in raw.groupby("job", observed=True):
        per = g.groupby("p").agg(n=("err", "size"), e=("err", "sum"))
        values = [(p, 100.0 * per.loc[p, "e"] / per.loc[p, "n"] if p in per.index else None) for p in range(lo, hi + 1, 300)]
        for period, state, _ in _alarm_changes(values, lambda v: v > 1, 2):
            expected.add((job, period, state))
    got = {
        (r["job"], r["p"], r["state"])
        for r in monitoring.error_rate_alarm(spark, medium).select("job", F.unix_seconds("period_start").alias("p"), "state").collect()
    }
    assert got == expected


def test_cpu_alarms_match_a_period_loop(spark, small):
    import math

    import pandas as pd

    from scorewatch.plans import monitoring

    raw = pd.read_parquet(f"{small}/metric_samples.parquet")
    raw = raw[(raw["name"] == "cpu_utilization") & raw["value"].notna()].astype({"job": object, "pod": object})
    raw = raw[~raw["value"].apply(math.isnan)]
    raw["s"] = raw["ts"].astype("int64") // 10**9 if str(raw["ts"].dtype).startswith("datetime64[ns") else raw["ts"].astype("int64") // 10**6
    raw = raw.groupby(["job", "pod", "ts", "s"], as_index=False, observed=True)["value"].max()
    raw["p"] = (raw["s"] // 60) * 60
    lo, hi = raw["p"].min(), raw["p"].max()
    expected = set()
    for job, g in raw.groupby("job"):
        per = g.groupby("p")["value"].mean()
        values = [(p, per.get(p)) for p in range(lo, hi + 1, 60)]
        for period, state, _ in _alarm_changes(values, lambda v: v > 70, 2):
            expected.add((job, "high_cpu", period, state))
        for period, state, _ in _alarm_changes(values, lambda v: v < 20, 3):
            expected.add((job, "low_cpu", period, state))
    got = {
        (r["job"], r["alarm"], r["p"], r["state"])
        for r in monitoring.cpu_alarms(spark, small).select("job", "alarm", F.unix_seconds("period_start").alias("p"), "state").collect()
    }
    assert got == expected


def test_pod_count_matches_a_time_loop(spark, small):
    import collections
    import math

    import pandas as pd

    from scorewatch.plans import monitoring

    raw = pd.read_parquet(f"{small}/metric_samples.parquet")
    raw = raw[(raw["name"] == "kube_pod_info") & raw["namespace"].isin(["dev", "staging", "production"])]
    us = raw["ts"].astype("int64") // 1000 if str(raw["ts"].dtype).startswith("datetime64[ns") else raw["ts"].astype("int64")
    raw = raw.assign(us=us)
    step = 300 * 10**6
    last = raw["us"].max()
    latest = {}
    for r in raw.itertuples():
        t = -(-r.us // step) * step
        if t > last:
            continue
        key = (r.job, r.instance, r.namespace, r.pod, t)
        if key not in latest or r.us > latest[key][0]:
            latest[key] = (r.us, r.value)
    expected = collections.Counter()
    for (job, inst, ns, pod, t), (_, v) in latest.items():
        if not math.isnan(v):
            expected[(ns, t // 10**6)] += 1
    got = {
        (r["namespace"], r["t"]): r["pods"]
        for r in monitoring.pod_count(spark, small).select("namespace", F.unix_seconds("t").alias("t"), "pods").collect()
    }
    assert got == dict(expected)


def _python_quantile(buckets, q):
    """Interpolated quantile from (le, cumulative) pairs sorted by le, +Inf last."""
    sums, best = [], 0.0
    for le, v in buckets:
        best = max(best, v)
        sums.append((le, best))
    total = sums[-1][1]
    if total <= 0:
        return None
    rank = q * total
    prev_le, prev_c = 0.0, 0.0
    for i, (le, c) in enumerate(sums):
        if c >= rank:
            if le == float("inf"):
                finite = [b for b, _ in sums if b != float("inf")]
                return finite[-1] if finite else None
            return prev_le + (le - prev_le) * (rank - prev_c) / (c - prev_c)
        prev_le, prev_c = le, c
    return None


def test_latency_quantiles_match_a_bucket_loop(spark, small):
    import collections

    from scorewatch.plans import monitoring
    from scorewatch.sources import tables

    samples = ts.select_series(tables.read_table(spark, small, "metric_samples"), "http_request_duration_seconds_bucket")
    rows = samples.select(*ts.SERIES_KEYS, F.unix_micros("ts").alias("ts"), "value").collect()
    rates = _python_rates(rows)
    per = collections.defaultdict(lambda: collections.defaultdict(float))
    for key, rate in rates.items():
        labels = dict(zip(ts.SERIES_KEYS, key[:-1]))
        per[(labels["job"], key[-1])][labels["le"]] += rate
    expected = {}
    for (job, t), sums in per.items():
        if float("inf") not in sums:
            continue
        buckets = sorted(sums.items())
        expected[(job, t // 10**6)] = tuple(_python_quantile(buckets, q) for q in (0.5, 0.95, 0.99))
    got = {
        (r["job"], r["t"]): (r["p50"], r["p95"], r["p99"])
        for r in monitoring.latency_quantiles(spark, small).select("job", F.unix_seconds("t").alias("t"), "p50", "p95", "p99").collect()
    }
    assert set(got) == set(expected)
    for k, v in expected.items():
        for a, b in zip(got[k], v):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-12)


def test_http_metrics_match_minute_by_minute_counts(spark, small):
    import pandas as pd

    from scorewatch.plans import monitoring

    raw = pd.read_parquet(f"{small}/http_requests.parquet")
    keys = ["job", "instance", "handler", "method", "status"]
    raw[keys] = raw[keys].astype(object)
    us = raw["ts"].astype("int64") // 1000 if str(raw["ts"].dtype).startswith("datetime64[ns") else raw["ts"].astype("int64")
    raw["end"] = (us // (60 * 10**6) + 1) * 60
    d = raw["duration_s"]
    raw["has"] = d.notna()
    raw["dsum"] = d.fillna(0.0)
    for b, name in [(0.1, "b1"), (0.5, "b5"), (1.0, "b10")]:
        raw[name] = (d <= b).fillna(False)
    per = raw.groupby(keys + ["end"], observed=True).agg(n=("end", "size"), c=("has", "sum"), s=("dsum", "sum"), b1=("b1", "sum"), b5=("b5", "sum"), b10=("b10", "sum"))
    cum = per.groupby(level=keys, observed=True).cumsum().reset_index()
    expected = {tuple(r[k] for k in keys) + (r["end"],): (r["n"], r["c"], r["b1"], r["b5"], r["b10"], r["s"]) for _, r in cum.iterrows()}
    got = {
        tuple(r[k] for k in keys) + (r["e"],): (r["requests_total"], r["duration_count"], r["bucket_0_1"], r["bucket_0_5"], r["bucket_1_0"], r["duration_sum"])
        for r in monitoring.http_metrics(spark, small).select("*", F.unix_seconds("ts").alias("e")).collect()
    }
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k][:5] == tuple(int(x) for x in v[:5])
        assert got[k][5] == pytest.approx(v[5], rel=1e-9, abs=1e-12)


def test_approx_latency_percentiles_meet_the_rank_bound(spark, medium):
    import math as m

    import pandas as pd

    from scorewatch.plans import monitoring

    raw = pd.read_parquet(f"{medium}/http_requests.parquet")
    raw["job"] = raw["job"].astype(object)
    raw = raw[raw["duration_s"].notna()]
    us = raw["ts"].astype("int64") // 1000 if str(raw["ts"].dtype).startswith("datetime64[ns") else raw["ts"].astype("int64")
    raw = raw.assign(hour=(us // (3600 * 10**6)) * 3600)
    groups = {k: g["duration_s"].to_numpy() for k, g in raw.groupby(["job", "hour"])}
    got = monitoring.approx_latency_percentiles(spark, medium).select("job", F.unix_seconds("hour").alias("h"), "n", "p50", "p95", "p99").collect()
    assert len(got) == len(groups)
    for r in got:
        v = groups[(r["job"], r["h"])]
        n = len(v)
        assert r["n"] == n
        for q, value in [(0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])]:
            assert (v == value).any()
            assert (v < value).sum() <= m.ceil(q * n + 0.01 * n)
            assert (v <= value).sum() >= m.floor(q * n - 0.01 * n)


def test_series_patterns_match_whole_values(spark):
    from scorewatch.operators.timeseries import full_match

    # Made-up labels; one ends in a line feed.
    rows = spark.createDataFrame([("500",), ("500\n",), ("5000",)], "status string")
    assert [r[0] for r in rows.where(full_match(rows["status"], "5..")).collect()] == ["500"]
