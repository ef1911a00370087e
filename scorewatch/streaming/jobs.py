"""Streaming jobs over the request and prediction tables.

Sources are file streams with declared schemas.  Stateless scoring writes
to exactly-once file sinks with checkpoints.  The stateful jobs do not keep
their aggregates in streaming state with a watermark, because late rows
must never be dropped: each micro-batch instead appends its partial counts
(or rows) under its batch id, and readers keep one finished attempt per
batch, so a restart from the checkpoint neither loses nor double counts a
batch and no file is ever rewritten.
Reports and alarm changes are emitted when their window or period is
closed (older than the allowed lateness behind the newest event) and at the
end of the input; an anti-join against what was already emitted makes each
emission happen once.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.operators import drift
from scorewatch.operators import predictions as preds
from scorewatch.operators import timeseries as ts
from scorewatch.operators.training import ModelBundle
from scorewatch.plans import drift as drift_jobs
from scorewatch.plans import scoring
from scorewatch.plans.monitoring import notify
from scorewatch.schemas import DRIFT_FEATURES, TABLES
from scorewatch.session import scratch_dir, use_utc
from scorewatch.sources import files
from scorewatch.sources.tables import table_path
from scorewatch.streaming.partials import add_counts, read_counts, sum_counts


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of table `name` under `root`, with its declared schema, in file order."""
    use_utc(spark)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if files.is_file(path):
        # A file source lists a folder or a glob; a one-character class makes
        # the single file a glob that matches only itself.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _exists(path: str) -> bool:
    return files.has_data(path)


# ---------------------------------------------------------------- scoring


def stream_score(spark: SparkSession, root: str, out: str | None = None, bundle_path: str | None = None) -> DataFrame:
    """Score requests as they arrive and append predictions (by log_date) and refusals to exactly-once sinks.

    Prediction ids derive from the request's place in the files, so a replayed batch writes the
    same ids; the checkpoint makes the file sinks skip committed batches.
    """
    out = out or scratch_dir(spark, "stream-score")
    bundle_path = bundle_path or scoring.train_scoring_bundle(spark, root, os.path.join(out, "bundle"))
    bundle = ModelBundle.load(spark, bundle_path)
    predictions, refused = scoring.score_requests(read_stream(spark, root, "score_requests"), bundle)
    log_path = os.path.join(out, "prediction_log")
    q1 = (
        predictions.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(out, "checkpoints", "predictions"))
        .partitionBy("log_date")
        .trigger(availableNow=True)
        .start(log_path)
    )
    q2 = (
        refused.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(out, "checkpoints", "quarantine"))
        .trigger(availableNow=True)
        .start(os.path.join(out, "quarantine"))
    )
    q1.awaitTermination()
    q2.awaitTermination()
    return spark.read.parquet(log_path).select(
        "prediction_id", "request_id", "ts", "expires_at", "fraud_probability", "is_fraud", "variant", "log_date"
    )


# ---------------------------------------------------------------- drift


WINDOW_SECONDS = drift_jobs.WINDOW_HOURS * 3600


def _window_id(ts_col: str = "ts"):
    return F.floor(F.unix_micros(ts_col) / F.lit(WINDOW_SECONDS * 1_000_000)).cast("long")


def emit_drift_reports(spark: SparkSession, state: str, baseline: DataFrame, closed_before_us: int | None) -> None:
    """Append a report for every closed window that holds rows of a newer batch than its last report, or has none.

    Windows are closed when they end by `closed_before_us`; without it, all are.  Each report names the newest batch
    whose rows it covers (-1 for an empty window), so a replayed batch adds nothing and rows that arrive after a restart
    are reported.  Reports are written last: a stop before that repeats metric points and alerts, and loses none.
    """
    rows_path = os.path.join(state, "rows")
    reports_path = os.path.join(state, "reports")
    if not _exists(rows_path):
        return
    # Rows of a replayed attempt are copies with the same prediction ids, and
    # the dedup below collapses them, so every attempt can be read.
    rows = spark.read.parquet(rows_path)
    newest = {r[0]: r[1] for r in rows.where("window_id is not null").groupBy("window_id").agg(F.max("batch")).collect()}
    if not newest:
        return
    covered = {}
    if _exists(reports_path):
        done = spark.read.parquet(reports_path).groupBy(_window_id("window_start")).agg(F.max("covered_batch"))
        covered = {r[0]: r[1] for r in done.collect()}
    last = max(newest)
    if closed_before_us is not None:
        last = min(last, closed_before_us // (WINDOW_SECONDS * 1_000_000) - 1)
    wanted = [(w, newest.get(w, -1)) for w in range(min(newest), last + 1) if w not in covered or newest.get(w, -1) > covered[w]]
    if not wanted:
        return
    selected = preds.unique_predictions(rows.drop("batch", "attempt").where(F.col("window_id").isin([w for w, _ in wanted])))
    start = F.timestamp_seconds(F.col("window_id") * F.lit(WINDOW_SECONDS)).alias("window_start")
    reports = drift_jobs.window_reports(selected.withColumn("window_start", start), baseline, ["window_start"])
    frame = spark.createDataFrame(wanted, "window_id long, covered_batch long").select(start, "covered_batch")
    new = drift_jobs.fill_empty_windows(frame.select("window_start"), reports).join(F.broadcast(frame), "window_start").cache()
    drift_jobs.drift_metric_points(new, "window_end").write.mode("append").parquet(os.path.join(state, "metric_points"))
    drift_jobs.alerts_from_reports(new).write.mode("append").parquet(os.path.join(state, "alerts"))
    new.write.mode("append").parquet(reports_path)
    new.unpersist()


def latest_reports(spark: SparkSession, state: str) -> DataFrame:
    """The newest report per window."""
    reports = spark.read.parquet(os.path.join(state, "reports"))
    newest = reports.groupBy("window_start").agg(F.max("covered_batch").alias("covered_batch"))
    return reports.join(newest, ["window_start", "covered_batch"]).drop("covered_batch").dropDuplicates(["window_start"])


def stream_drift(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    lateness_hours: float = 24.0,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Drift reports per six-hour window, computed as predictions are logged.

    Each batch appends its predictions' drift features by window; windows
    that closed more than `lateness_hours` before the newest prediction are
    reported, and the rest when the input ends.  A late row for a window
    already reported produces a corrected report, so no row is dropped for
    lateness and the final reports equal the batch replay.
    """
    out = out or scratch_dir(spark, "stream-drift")
    baseline = drift_jobs.saved_baseline(spark, root)
    cols = ["prediction_id", "ts", *DRIFT_FEATURES]
    lateness_us = int(lateness_hours * 3600 * 1_000_000)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*cols).dropDuplicates(["prediction_id"]).withColumn("window_id", _window_id()).cache()
        # Rebalance by window so each window is written as a few files; adaptive
        # execution splits a window that holds a large share of the batch.
        rows.hint("rebalance", "window_id").write.partitionBy("window_id").parquet(
            os.path.join(out, "rows", f"batch={batch_id}", f"attempt={uuid.uuid4().hex}")
        )
        newest = rows.agg(F.max(F.unix_micros("ts"))).first()[0]
        rows.unpersist()
        if newest is not None:
            emit_drift_reports(spark, out, baseline, newest - lateness_us)

    query = (
        read_stream(spark, root, "prediction_log", max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", os.path.join(out, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    emit_drift_reports(spark, out, baseline, None)
    return latest_reports(spark, out)


# ---------------------------------------------------------------- service metrics


def service_slot_counts(requests: DataFrame, slot_s: int = 30) -> DataFrame:
    """Request, error and latency-bucket counts per job and slot [s, s + slot_s); requests without a time have no slot."""
    d = F.col("duration_s")
    timed = requests.where(F.col("ts").isNotNull())
    return timed.groupBy("job", ts.window_start(F.col("ts"), slot_s).alias("slot_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").startswith("5")).alias("errors"),
        F.count_if(d <= 0.1).alias("le_0_1"),
        F.count_if(d <= 0.5).alias("le_0_5"),
        F.count_if(d <= 1.0).alias("le_1_0"),
        F.count(d).alias("le_inf"),
    )


def sliding_metrics(slots: DataFrame, size_s: int = 300, slot_s: int = 30) -> DataFrame:
    """Counts and error share per job and window [s, s + size_s), one starting with every slot, from one row per slot.

    A slot's counts go to each window that holds it, so the requests themselves are never copied.
    """
    back = F.make_dt_interval(secs=F.lit(size_s - slot_s))
    starts = F.sequence(F.col("slot_start") - back, F.col("slot_start"), F.make_dt_interval(secs=F.lit(slot_s)))
    total = sum_counts(slots.withColumn("window_start", F.explode(starts)).drop("slot_start"), ["job", "window_start"])
    share = (F.lit(100.0) * F.col("errors") / F.col("requests")).alias("error_percent")
    return total.select("job", "window_start", "requests", "errors", share, "le_0_1", "le_0_5", "le_1_0", "le_inf")


def stream_service_metrics(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sliding five-minute request counts, error share and latency buckets per job, every thirty seconds."""
    out = out or scratch_dir(spark, "stream-service-metrics")
    partials, keys = os.path.join(out, "partials"), ["job", "slot_start"]

    def process(batch: DataFrame, batch_id: int) -> None:
        add_counts(service_slot_counts(batch), partials, keys, batch_id)

    query = (
        read_stream(spark, root, "http_requests", max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", os.path.join(out, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    slots = read_counts(spark, partials, keys)
    if slots is None:
        slots = service_slot_counts(spark.createDataFrame([], TABLES["http_requests"]))
    return sliding_metrics(slots)


# ---------------------------------------------------------------- alarms


#: State of a change that was emitted and that late rows undid.
WITHDRAWN = "WITHDRAWN"

#: What the alarm's request counts are kept by.
PERIOD = ["job", "period_start"]


def alarm_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """The newest verdict on each job and period of which a change was ever emitted: (job, period_start, state, error_percent)."""
    emitted = spark.read.parquet(path).groupBy("job", "period_start")
    return emitted.agg(F.max_by(F.struct("state", "error_percent"), "emission").alias("v")).select("job", "period_start", "v.*")


def emit_alarm_changes(spark: SparkSession, state: str, closed_before_us: int | None) -> None:
    """Append what is new about the error-rate alarm in closed periods, and notify each new or withdrawn change.

    Late rows can add a change, undo one or alter its percentage.  Nothing emitted is rewritten: a correction is one more
    row for its job and period, and the newest row holds.
    """
    changes_path = os.path.join(state, "changes")
    counts = read_counts(spark, os.path.join(state, "partials"), PERIOD)
    if counts is None:
        return
    changes = ts.error_rate_alarm(counts)
    closed = F.lit(True)
    if closed_before_us is not None:
        closed = F.unix_micros("period_start") + F.lit(300 * 1_000_000) <= F.lit(closed_before_us)
    changes = changes.where(closed)
    emission, known = 0, changes.limit(0)
    if _exists(changes_path):
        emission = (spark.read.parquet(changes_path).agg(F.max("emission")).first()[0] or 0) + 1
        known = alarm_verdicts(spark, changes_path).where(closed)
    known = known.select("job", "period_start", F.col("state").alias("old_state"), F.col("error_percent").alias("old_percent"))
    both = changes.join(known, ["job", "period_start"], "full").withColumn("state", F.coalesce("state", F.lit(WITHDRAWN)))
    differs = ~F.col("state").eqNullSafe(F.col("old_state")) | ~F.col("error_percent").eqNullSafe(F.col("old_percent"))
    new = both.where(differs).withColumn("emission", F.lit(emission).cast("long")).persist()
    # Written last, so that a stop in between repeats a notification and loses none.
    changed = new.where(~F.col("state").eqNullSafe(F.col("old_state")))
    notify(changed.select("job", "period_start", "state", "error_percent"), "error_rate", os.path.join(state, "notifications"))
    new.select("job", "period_start", "state", "error_percent", "emission").write.mode("append").parquet(changes_path)
    new.unpersist()


def stream_alarms(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    lateness_hours: float = 24.0,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Error-rate alarm changes per job, kept up to date as requests stream in, late ones included."""
    out = out or scratch_dir(spark, "stream-alarms")
    lateness_us = int(lateness_hours * 3600 * 1_000_000)

    def process(batch: DataFrame, batch_id: int) -> None:
        add_counts(ts.error_rate_periods(batch), os.path.join(out, "partials"), PERIOD, batch_id)
        newest = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
        if newest is not None:
            emit_alarm_changes(spark, out, newest - lateness_us)

    query = (
        read_stream(spark, root, "http_requests", max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", os.path.join(out, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    emit_alarm_changes(spark, out, None)
    return alarm_verdicts(spark, os.path.join(out, "changes")).where(F.col("state") != WITHDRAWN)
