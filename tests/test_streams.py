import pandas as pd
from pyspark.sql import functions as F

from scorewatch.operators import timeseries as ts
from scorewatch.sources import tables
from scorewatch.streaming import jobs, partials


def _rows(df, cols):
    return sorted(map(tuple, df.select(*cols).toPandas().astype(str).values.tolist()))


def _windows(requests):
    """The same metrics from every request copied into each of its windows."""
    d = F.col("duration_s")
    counts = requests.groupBy("job", F.window("ts", "300 seconds", "30 seconds").start.alias("window_start")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("status").startswith("5")).alias("errors"),
        F.count_if(d <= 0.1).alias("le_0_1"), F.count_if(d <= 0.5).alias("le_0_5"), F.count_if(d <= 1).alias("le_1_0"), F.count(d).alias("le_inf"),
    )
    return counts.withColumn("error_percent", 100.0 * F.col("errors") / F.col("requests"))


def test_counts_are_added_once_and_read_from_few_parts(spark, tmp_out, monkeypatch):
    import os

    monkeypatch.setattr(partials, "MERGED", 3)
    keys, rows = ["k"], [[(f"k{i % 4}", i), ("hot", 1)] for i in range(11)]

    def batch(i):
        return spark.createDataFrame(rows[i], "k string, n long").coalesce(1)

    assert partials.read_counts(spark, tmp_out, keys) is None
    for i in range(11):
        partials.add_counts(batch(i), tmp_out, keys, i)
        if i == 8:
            # As if stopped while merging: the merged part has files and no marker, and the batch is replayed.
            top = os.path.join(tmp_out, "level=2", "part=0")
            os.remove(os.path.join(top, os.listdir(top)[0], "_SUCCESS"))
            assert len(partials.finished_parts(tmp_out)) == 3
            partials.add_counts(batch(i), tmp_out, keys, i)
        want = {}
        for k, n in (r for part in rows[: i + 1] for r in part):
            want[k] = want.get(k, 0) + n
        assert {r["k"]: r["n"] for r in partials.read_counts(spark, tmp_out, keys).collect()} == want
    assert len(partials.finished_parts(tmp_out)) == 3


def test_stream_service_metrics_equals_batch(spark, small, tmp_out):
    streamed = jobs.stream_service_metrics(spark, small, tmp_out + "/s")
    batch = _windows(tables.read_table(spark, small, "http_requests"))
    cols = ["job", "window_start", "requests", "errors", "error_percent", "le_0_1", "le_0_5", "le_1_0", "le_inf"]
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_stream_alarms_equal_batch_and_restart_adds_nothing(spark, small, tmp_out):
    first = jobs.stream_alarms(spark, small, tmp_out + "/a")
    batch = ts.error_rate_alarm(ts.error_rate_periods(tables.read_table(spark, small, "http_requests")))
    cols = ["job", "period_start", "state"]
    assert _rows(first, cols) == _rows(batch, cols)
    again = jobs.stream_alarms(spark, small, tmp_out + "/a")
    assert again.count() == first.count()


def test_stream_drift_equals_backfill(spark, small, tmp_out):
    from scorewatch.plans import drift

    streamed = jobs.stream_drift(spark, small, tmp_out + "/d")
    batch = drift.drift_backfill(spark, small)
    cols = ["window_start", "status", "reason", "sample_size", "max_drift_feature"]
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_streams_with_late_rows_across_batches_equal_batch(spark, small, tmp_out):
    from scorewatch.plans import drift

    root = tmp_out + "/tables"
    # Shuffle rows into several files so that later files hold rows of windows already reported.
    log = tables.read_table(spark, small, "prediction_log")
    log.orderBy(F.rand(7)).repartition(5).write.parquet(root + "/prediction_log")
    tables.read_table(spark, small, "card_txns").write.parquet(root + "/card_txns")
    reqs = tables.read_table(spark, small, "http_requests")
    reqs.orderBy(F.rand(3)).repartition(4).write.parquet(root + "/http_requests")

    streamed = jobs.stream_drift(spark, root, tmp_out + "/d", lateness_hours=1, max_files_per_trigger=1)
    batch = drift.drift_backfill(spark, root)
    cols = ["window_start", "status", "reason", "sample_size", "max_drift_feature"]
    assert _rows(streamed, cols) == _rows(batch, cols)

    metrics = jobs.stream_service_metrics(spark, root, tmp_out + "/s", max_files_per_trigger=1)
    twin = _windows(tables.read_table(spark, root, "http_requests"))
    assert _rows(metrics, ["job", "window_start", "requests", "errors"]) == _rows(twin, ["job", "window_start", "requests", "errors"])


def test_stream_drift_reports_rows_that_arrive_after_a_restart(spark, small, tmp_out):
    from scorewatch.plans import drift

    root = tmp_out + "/tables"
    tables.read_table(spark, small, "card_txns").write.parquet(root + "/card_txns")
    log = tables.read_table(spark, small, "prediction_log")
    first = F.pmod(F.xxhash64("prediction_id"), F.lit(2)) == 0
    log.where(first).write.parquet(root + "/prediction_log")
    jobs.stream_drift(spark, root, tmp_out + "/d")
    log.where(~first).write.mode("append").parquet(root + "/prediction_log")
    streamed = jobs.stream_drift(spark, root, tmp_out + "/d")
    cols = ["window_start", "status", "reason", "sample_size", "max_drift_feature"]
    assert _rows(streamed, cols) == _rows(drift.drift_backfill(spark, root), cols)


def test_repeated_requests_get_their_own_prediction_ids_in_batch_and_stream(spark, small, tmp_out):
    from scorewatch.plans import scoring

    root = tmp_out + "/tables"
    requests = tables.read_table(spark, small, "score_requests")
    requests.union(requests.limit(20)).coalesce(1).write.parquet(root + "/score_requests")
    bundle = scoring.train_scoring_bundle(spark, small, tmp_out + "/bundle")
    batch = scoring.batch_score_job(spark, root, tmp_out + "/b", bundle)
    streamed = jobs.stream_score(spark, root, tmp_out + "/s", bundle)
    assert batch.select("prediction_id").distinct().count() == batch.count() > 0
    cols = ["prediction_id", "request_id", "fraud_probability", "variant"]
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_late_file_undoes_an_alarm(spark, tmp_out):
    import datetime as dt
    import os

    start = dt.datetime(2026, 11, 1)
    schema = "ts timestamp, job string, instance string, handler string, method string, status string, duration_s double"

    def deliver(name, rows, age):
        # Made-up requests: (minute, status, how many).
        data = [(start + dt.timedelta(minutes=m), "shop", "i", "/x", "GET", status, 0.1) for m, status, n in rows for _ in range(n)]
        path = f"{tmp_out}/t/http_requests/{name}.parquet"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        spark.createDataFrame(data, schema).toPandas().to_parquet(path, coerce_timestamps="us")
        os.utime(path, (age, age))

    deliver("a", [(0, "500", 1), (5, "500", 1), (10, "200", 1), (600, "200", 1)], 1_000_000_000)
    first = jobs.stream_alarms(spark, tmp_out + "/t", tmp_out + "/s", lateness_hours=1)
    assert [r["state"] for r in first.orderBy("period_start").collect()] == ["ALARM", "OK"]
    deliver("b", [(5, "200", 300), (20, "500", 1), (25, "500", 2)], 1_000_000_100)
    second = jobs.stream_alarms(spark, tmp_out + "/t", tmp_out + "/s", lateness_hours=1)
    batch = ts.error_rate_alarm(ts.error_rate_periods(tables.read_table(spark, tmp_out + "/t", "http_requests")))
    cols = ["job", "period_start", "state", "error_percent"]
    assert _rows(second, cols) == _rows(batch, cols) and second.count() == 2
    notes = spark.read.parquet(tmp_out + "/s/notifications/error_rate").groupBy("state").count().collect()
    assert {r["state"]: r["count"] for r in notes} == {"ALARM": 2, "OK": 2, "WITHDRAWN": 2}
