"""Drift jobs: baseline from training features, PSI of logged predictions, reports, alerts and panels."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.operators import drift
from scorewatch.operators import predictions as preds
from scorewatch.operators.ranking import exact_quantiles
from scorewatch.plans.features import card_features
from scorewatch.schemas import DRIFT_FEATURES
from scorewatch.session import scratch_dir, shared_root, use_utc
from scorewatch.sources import tables

WINDOW_HOURS = 6


def baseline_from_training(spark: SparkSession, root: str, digits: int | None = drift.DEFAULT_DIGITS) -> DataFrame:
    """Exact quantile baseline of the training features engineered from `card_txns`."""
    return drift.compute_baseline(card_features(spark, root), DRIFT_FEATURES, digits)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_fingerprint(spark: SparkSession, path: str) -> str:
    """A key that changes whenever a file of the table at `path` is added, removed or rewritten (metadata only)."""
    hpath, fs = _fs(spark, path)
    files = fs.listFiles(hpath, True)
    entries = []
    while files.hasNext():
        status = files.next()
        entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:20]


def _published_documents(spark: SparkSession, folder: str) -> list[str]:
    """Complete baseline documents (those with a success marker) under `folder`, oldest first."""
    hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    docs = []
    for status in fs.listStatus(hpath):
        sub = status.getPath()
        if status.isDirectory() and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(sub, "_SUCCESS")):
            docs.append((status.getModificationTime(), sub.toString()))
    return [d for _, d in sorted(docs)]


def _baseline_folder(spark: SparkSession, root: str, digits: int | None) -> str:
    key = table_fingerprint(spark, tables.table_path(root, "card_txns"))
    return os.path.join(shared_root(spark), "baselines", f"{key}-d{digits}")


def publish_baseline(spark: SparkSession, root: str, digits: int | None = drift.DEFAULT_DIGITS) -> str:
    """Compute the baseline of the training table under `root` and publish it as a new document; returns its path.

    Documents live in the shared folder under a key of the training table's
    files, so drift jobs find the baseline of exactly the data they were
    trained on.
    """
    out = os.path.join(_baseline_folder(spark, root, digits), uuid.uuid4().hex)
    drift.write_baseline_document(baseline_from_training(spark, root, digits), out)
    return out


def compute_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Build the drift baseline, publish it as a JSON document and read it back."""
    use_utc(spark)
    doc = drift.read_baseline_document(spark, publish_baseline(spark, root))
    return doc.orderBy(drift._feature_order(DRIFT_FEATURES))


def approx_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Baseline edges from approximate quantiles of the training features."""
    use_utc(spark)
    return drift.approx_baseline(card_features(spark, root))


def saved_baseline(spark: SparkSession, root: str, digits: int | None = drift.DEFAULT_DIGITS) -> DataFrame:
    """The baseline document of the training table under `root`, as the scheduled check reads it.

    The newest published document for the table's current files is read; if
    there is none, the baseline is computed and published first.
    """
    use_utc(spark)
    docs = _published_documents(spark, _baseline_folder(spark, root, digits))
    path = docs[-1] if docs else publish_baseline(spark, root, digits)
    return drift.read_baseline_document(spark, path).cache()


def unique_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The prediction log with repeated prediction ids counted once."""
    use_utc(spark)
    return preds.unique_predictions(tables.read_table(spark, root, "prediction_log"))


def assign_bins(spark: SparkSession, root: str) -> DataFrame:
    """Every logged feature value of every prediction with its baseline bin."""
    baseline = saved_baseline(spark, root)
    values = drift.feature_values(unique_predictions(spark, root), DRIFT_FEATURES, ["prediction_id"])
    return drift.assign_bins(values, baseline).select("prediction_id", "feature", "value", "bin")


def _binned_log(spark: SparkSession, root: str, baseline: DataFrame) -> DataFrame:
    values = drift.feature_values(unique_predictions(spark, root), DRIFT_FEATURES)
    return drift.assign_bins(values, baseline)


def bin_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of logged predictions per baseline bin, empty bins included."""
    baseline = saved_baseline(spark, root)
    return drift.bin_distribution(_binned_log(spark, root, baseline))


def psi_uniform(spark: SparkSession, root: str) -> DataFrame:
    """PSI of each logged feature, assuming each baseline bin held a tenth."""
    baseline = saved_baseline(spark, root)
    return drift.feature_psi(_binned_log(spark, root, baseline), baseline, mode="uniform")


def psi_empirical(spark: SparkSession, root: str) -> DataFrame:
    """PSI of each logged feature against the baseline's real bin shares."""
    baseline = saved_baseline(spark, root)
    return drift.feature_psi(_binned_log(spark, root, baseline), baseline, mode="empirical")


def window_reports(predictions: DataFrame, baseline: DataFrame, keys: list[str]) -> DataFrame:
    """Drift reports of deduplicated predictions grouped by `keys` (e.g. a window start)."""
    sizes = predictions.groupBy(*keys).agg(F.count(F.lit(1)).alias("sample_size"))
    values = drift.feature_values(predictions, DRIFT_FEATURES, keys)
    psi = drift.feature_psi(drift.assign_bins(values, baseline), baseline, keys, mode="uniform")
    return drift.drift_reports(psi, sizes, keys)


def drift_check(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime | None = None,
    lookback_hours: float = WINDOW_HOURS,
    metrics_out: str | None = None,
    reports_out: str | None = None,
) -> DataFrame:
    """The scheduled drift check over the look-back period ending at `as_of` (default: newest ts)."""
    use_utc(spark)
    log = tables.read_table(spark, root, "prediction_log")
    as_of_us = preds.to_micros(as_of) if as_of is not None else log.agg(F.unix_micros(F.max("ts"))).first()[0]
    baseline = saved_baseline(spark, root)
    as_of_col = F.timestamp_micros(F.lit(as_of_us))
    recent = preds.unique_predictions(preds.recent(log, as_of_us, lookback_hours)).withColumn("as_of", as_of_col)
    sizes = spark.range(1).select(as_of_col.alias("as_of"))
    counted = recent.groupBy("as_of").agg(F.count(F.lit(1)).alias("sample_size"))
    sizes = sizes.join(counted, "as_of", "left").select("as_of", F.coalesce("sample_size", F.lit(0)).alias("sample_size"))
    values = drift.feature_values(recent, DRIFT_FEATURES, ["as_of"])
    psi = drift.feature_psi(drift.assign_bins(values, baseline), baseline, ["as_of"], mode="uniform")
    report = drift.drift_reports(psi, sizes, ["as_of"]).withColumn("threshold", F.lit(drift.DRIFT_THRESHOLD))
    report = report.cache()
    points = drift_metric_points(report, "as_of")
    points.write.mode("append").parquet(metrics_out or scratch_dir(spark, "metric-points"))
    report.write.mode("append").parquet(reports_out or scratch_dir(spark, "drift-reports"))
    return report


def drift_metric_points(reports: DataFrame, ts_col: str) -> DataFrame:
    """PSI per feature of each evaluated report as long metric rows."""
    return reports.where(F.col("psi_scores").isNotNull()).select(
        F.lit("MLOps/DriftDetection").alias("namespace"),
        F.lit("PSI").alias("name"),
        F.lit("Feature").alias("dimension_name"),
        F.explode("psi_scores").alias("dimension_value", "value"),
        F.col(ts_col).alias("ts"),
    ).select("namespace", "name", "dimension_name", "dimension_value", "ts", "value")


def fill_empty_windows(grid: DataFrame, reports: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """Reports for every window of `grid`; windows without predictions are 'skipped' with sample size 0."""
    empty = F.col("status").isNull()
    return grid.join(reports, "window_start", "left").select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {hours} HOURS")).alias("window_end"),
        F.when(empty, F.lit("skipped")).otherwise(F.col("status")).alias("status"),
        F.when(empty, F.lit("insufficient_data")).otherwise(F.col("reason")).alias("reason"),
        F.coalesce(F.col("sample_size"), F.lit(0).cast("long")).alias("sample_size"),
        "psi_scores",
        "max_drift_feature",
        "max_psi",
    )


def backfill_reports(predictions: DataFrame, baseline: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """Reports for every window from the first to the last, empty windows 'skipped' with sample size 0."""
    windowed = predictions.withColumn("window_start", preds.window_start(F.col("ts"), hours * 3600))
    reports = window_reports(windowed, baseline, ["window_start"])
    bounds = windowed.agg(F.unix_micros(F.min("window_start")), F.unix_micros(F.max("window_start"))).first()
    if bounds[0] is None:
        return fill_empty_windows(reports.select("window_start").limit(0), reports, hours)
    grid = preds.time_grid(predictions.sparkSession, bounds[0], bounds[1], hours * 3600, "window_start")
    return fill_empty_windows(grid, reports, hours)


def drift_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Drift reports for every six-hour window of the whole prediction log."""
    baseline = saved_baseline(spark, root)
    return backfill_reports(unique_predictions(spark, root), baseline)


def alerts_from_reports(reports: DataFrame) -> DataFrame:
    """An alert row for each report that detected drift."""
    psi3 = F.format_string("%.3f", F.col("max_psi"))
    return reports.where(F.col("status") == "drift_detected").select(
        "window_start",
        "max_drift_feature",
        "max_psi",
        "sample_size",
        F.concat(F.lit("Drift detected: "), F.col("max_drift_feature"), F.lit(" (PSI="), psi3, F.lit(")")).alias("subject"),
        F.concat(F.lit("drift:"), F.col("max_drift_feature"), F.lit(":psi="), psi3).alias("trigger_reason"),
    )


def drift_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Alerts and retraining requests for every drifted window; both are appended to tables under `out`."""
    out = out or scratch_dir(spark, "drift-alerts")
    alerts = alerts_from_reports(drift_backfill(spark, root)).cache()
    alerts.write.mode("append").parquet(os.path.join(out, "alerts"))
    alerts.select(
        "window_start",
        F.col("trigger_reason").alias("reason"),
        F.lit("retrain").alias("action"),
    ).write.mode("append").parquet(os.path.join(out, "retrain_requests"))
    return alerts


def _window_psi(spark: SparkSession, root: str) -> DataFrame:
    reports = drift_backfill(spark, root).where(F.col("psi_scores").isNotNull())
    return reports.select("window_start", F.explode("psi_scores").alias("feature", "psi"))


def severity_bands(spark: SparkSession, root: str) -> DataFrame:
    """Green, yellow or red band for each feature's PSI in each evaluated window."""
    return _window_psi(spark, root).select("window_start", "feature", "psi", drift.severity_band(F.col("psi")).alias("band"))


def psi_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Average and largest PSI per feature per UTC day over the evaluated windows."""
    return (
        _window_psi(spark, root)
        .groupBy(F.to_date("window_start").alias("day"), "feature")
        .agg(
            F.count(F.lit(1)).alias("n_windows"),
            F.avg("psi").alias("avg_psi"),
            F.max("psi").alias("max_psi"),
        )
    )


def score_drift_between(reference: DataFrame, candidate: DataFrame, keys: list[str], digits: int | None = drift.DEFAULT_DIGITS) -> DataFrame:
    """PSI of candidate scores against the reference scores' own deciles, per key.

    Both frames have keys… and `score`.  Edges are the exact deciles of the
    reference per key; the reference's real bin shares are the expected
    shares, so identical distributions give 0 even with repeated scores.
    """
    group = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    ref = reference.withColumn("feature", group)
    cand = candidate.withColumn("feature", group)
    q = exact_quantiles(ref.select("feature", F.col("score").alias("value")), "feature", "value", drift.QUANTILES, "_q")
    inner = [drift._rounded(F.element_at("_q", k + 1), digits) for k in range(1, drift.N_BINS)]
    edges = q.select("feature", F.array(F.lit(float("-inf")), *inner, F.lit(float("inf"))).alias("bin_edges"))
    expected = drift.bin_shares(ref.select("feature", F.col("score").alias("value")), edges, digits)
    baseline = edges.join(expected, "feature")
    binned = drift.assign_bins(cand.select(*keys, "feature", F.col("score").alias("value")), baseline, digits)
    counts = drift.count_array(binned, [*keys, "feature"])
    scored = counts.join(baseline.select("feature", "expected"), "feature")
    ref_sizes = ref.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_reference"))
    return scored.join(ref_sizes, keys).select(
        *keys,
        "n_reference",
        F.col("_n").cast("long").alias("n_candidate"),
        drift.psi_expr(F.col("_counts"), F.col("_n"), F.col("expected")).alias("psi"),
    )


def canary_score_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, PSI of the canary model's fraud probabilities against the stable model's that day.

    A canary that scores the same traffic differently shows a high PSI even
    when the input features have not drifted; the band colours it like the
    feature-drift panel.
    """
    log = unique_predictions(spark, root).select(
        F.to_date("ts").alias("day"), "variant", F.col("fraud_probability").alias("score")
    )
    stable = log.where(F.col("variant") == "stable")
    canary = log.where(F.col("variant") == "canary")
    out = score_drift_between(stable, canary, ["day"])
    return out.withColumn("band", drift.severity_band(F.col("psi")))
