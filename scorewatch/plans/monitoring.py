"""Service-monitoring jobs: the dashboards' panels and the alarms, over request events and scraped samples."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.operators import archive, drift, incidents
from scorewatch.operators import timeseries as ts
from scorewatch.session import scratch_dir, use_utc
from scorewatch.sources import tables

REQUESTS_TOTAL = "http_requests_total"
DURATION_BUCKETS = "http_request_duration_seconds_bucket"
FLAGGED_TOTAL = "model_fraud_flagged_total"


def _samples(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.read_table(spark, root, "metric_samples")


def _requests(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.read_table(spark, root, "http_requests")


def http_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-series request counters and latency buckets, as the services' instrumentation exposes them."""
    return ts.http_metrics(_requests(spark, root))


def metric_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive the metric samples as one row per series and hour, before the samples expire; return the whole archive."""
    path = os.path.join(out or scratch_dir(spark, "metric-archive"), "hours")
    archive.append_hours(archive.hourly(_samples(spark, root)), path)
    return archive.read_hours(spark, path)


def select_series(spark: SparkSession, root: str) -> DataFrame:
    """5xx request counters of the production namespace."""
    return ts.select_series(_samples(spark, root), REQUESTS_TOTAL, {"namespace": "production"}, {"status": "5.."})


def _request_rates(spark: SparkSession, root: str) -> DataFrame:
    return ts.counter_rate(ts.select_series(_samples(spark, root), REQUESTS_TOTAL))


def counter_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per-series request rates over trailing five-minute ranges."""
    return _request_rates(spark, root)


def request_rate(spark: SparkSession, root: str) -> DataFrame:
    """Requests per second by job."""
    return ts.sum_rates(_request_rates(spark, root), ["job"], "requests_per_second")


def error_percent(spark: SparkSession, root: str) -> DataFrame:
    """5xx share of requests by job, with the panel's colour band (1 and 5 percent)."""
    pct = ts.error_percent(_request_rates(spark, root))
    return pct.withColumn("band", drift.severity_band(F.col("error_percent"), 1.0, 5.0))


def latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """p50, p95 and p99 request latency by job from the duration histogram."""
    rates = ts.counter_rate(ts.select_series(_samples(spark, root), DURATION_BUCKETS))
    return ts.histogram_quantiles(rates, ["job"], [0.5, 0.95, 0.99])


def approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p95 and p99 of raw request durations by job and hour."""
    return ts.approx_latency_percentiles(_requests(spark, root))


def flagged_rate(
    spark: SparkSession,
    root: str,
    flagged: dict | None = None,
    requests: dict | None = None,
    range_s: int = 900,
) -> DataFrame:
    """Flagged predictions per second over prediction requests per second, over fifteen-minute ranges.

    Both selectors are parameters: `flagged` and `requests` are keyword
    arguments for `select_series` (defaults: every flagged counter, and the
    request counters of the /predict handler).
    """
    samples = _samples(spark, root)
    flagged = flagged or {"name": FLAGGED_TOTAL}
    # Both rates are evaluated on one time grid, up to the newest sample of either selection.
    requests = requests or {"name": REQUESTS_TOTAL, "equals": {"handler": "/predict"}}
    num_samples = ts.select_series(samples, **flagged)
    den_samples = ts.select_series(samples, **requests)
    last = ts.last_sample_micros(num_samples.unionByName(den_samples))
    num = ts.sum_rates(ts.counter_rate(num_samples, range_s, 300, last_us=last), [], "flagged_per_second")
    den = ts.sum_rates(ts.counter_rate(den_samples, range_s, 300, last_us=last), [], "predict_per_second")
    ratio = ts.series_ratio(num, den, ["t"], "flagged_per_second", "predict_per_second", "flagged_rate")
    return ratio.select("t", "flagged_per_second", "predict_per_second", "flagged_rate")


def pod_count(spark: SparkSession, root: str) -> DataFrame:
    """Live pods per namespace (dev, staging, production) every five minutes."""
    pods = ts.select_series(_samples(spark, root), "kube_pod_info", matches={"namespace": "dev|staging|production"})
    return ts.pod_count(pods)


def error_rate_alarm(spark: SparkSession, root: str, notifications: str | None = None) -> DataFrame:
    """Error-rate alarm state changes per job; every change is also written as a notification."""
    changes = ts.error_rate_alarm(ts.error_rate_periods(_requests(spark, root))).cache()
    notify(changes, "error_rate", notifications or scratch_dir(spark, "notifications"))
    return changes


def cpu_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Scale-out and scale-in CPU alarm state changes per service."""
    cpu = ts.select_series(_samples(spark, root), "cpu_utilization")
    return ts.cpu_alarms(cpu)


def incident_report(spark: SparkSession, root: str) -> DataFrame:
    """One line per error-rate incident: when it began and ended, how many requests failed, and where."""
    return incidents.incident_report(_requests(spark, root))


def latency_slo_burn(spark: SparkSession, root: str, notifications: str | None = None) -> DataFrame:
    """Slow requests per job and hour, with burn-rate alarms; each start and end of an alarm is written as a notification."""
    periods = incidents.latency_burn_periods(_requests(spark, root)).persist()
    notify(ts.alarm_changes(periods, ["job"], F.col("alarm"), 1, "slow_requests"), "latency_burn", notifications or scratch_dir(spark, "notifications"))
    return incidents.latency_slo_burn(periods)


def notify(changes: DataFrame, alarm: str, path: str) -> None:
    """Append one notification row per alarm state change (to ALARM and back to OK)."""
    changes.select(
        F.lit(alarm).alias("alarm"),
        *[c for c in changes.columns],
        F.format_string("%s is now %s", F.lit(alarm), F.col("state")).alias("message"),
    ).write.mode("append").parquet(os.path.join(path, alarm))


# Equivalent SQL (DuckDB dialect) for the series selector: equality and fully anchored regex, null as ''.
SELECT_SERIES_SQL = """
SELECT * FROM metric_samples
WHERE name = 'http_requests_total'
  AND regexp_full_match(coalesce(status, ''), '5..')
  AND coalesce(namespace, '') = 'production'
"""

METRIC_ARCHIVE_SQL = """
WITH s AS (
       SELECT name, job, instance, handler, method, status, namespace, pod, le, ts, MAX(value) AS value
       FROM metric_samples WHERE CAST(value AS VARCHAR) <> 'nan' GROUP BY ALL),
     d AS (
       SELECT *, lag(value) OVER (PARTITION BY name, job, instance, handler, method, status, namespace, pod, le ORDER BY ts) AS before FROM s)
SELECT name, job, instance, handler, method, status, namespace, pod, le, date_trunc('hour', ts) AS hour_start,
       COUNT(*) AS n_samples, MIN(value) AS min_value, MAX(value) AS max_value, AVG(value) AS mean_value,
       arg_max(value, ts) AS last_value,
       CASE WHEN any_value(regexp_matches(name, '_(total|bucket)$'))
            THEN SUM(CASE WHEN before IS NULL THEN 0 WHEN value < before THEN value ELSE value - before END) END AS increase
FROM d GROUP BY ALL
"""
