"""Jobs over the prediction log: look-back fetch, retention, score panels, canary comparison."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.operators import calibration, outcomes
from scorewatch.operators import predictions as preds
from scorewatch.session import scratch_dir, use_utc
from scorewatch.sources import files, tables

DEFAULT_RETENTION_AS_OF = dt.datetime(2026, 12, 15, tzinfo=dt.timezone.utc)


def _log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.read_table(spark, root, "prediction_log")


def recent_predictions(
    spark: SparkSession, root: str, as_of: dt.datetime | None = None, lookback_hours: float = 6
) -> DataFrame:
    """Logged predictions of the look-back period ending at `as_of` (default: the newest ts)."""
    log = _log(spark, root)
    as_of_us = preds.to_micros(as_of) if as_of is not None else log.agg(F.unix_micros(F.max("ts"))).first()[0]
    window = preds.unique_predictions(preds.recent(log, as_of_us, lookback_hours))
    return window.select("prediction_id", "ts", "fraud_probability", "variant", "log_date")


def retention_rewrite(spark: SparkSession, log_path: str, staging: str, as_of: dt.datetime | int) -> list:
    """Stage the retained rows of every log_date partition that loses rows; return those log dates.

    Only partitions with an expired row are read back and written, to the new
    folder `staging` (partitioned by log_date); a partition whose rows all
    expired is listed but has no staged rows.  The log itself is only read.
    """
    log = spark.read.parquet(log_path)
    cutoff = preds.to_micros(as_of) // 1_000_000
    losing = [r[0] for r in log.where(F.col("expires_at") < cutoff).select("log_date").distinct().collect()]
    if losing:
        keep = preds.unique_predictions(preds.retained(log.where(F.col("log_date").isin(losing)), as_of))
        keep.hint("rebalance", "log_date").write.partitionBy("log_date").parquet(staging)
    return losing


def _replace_partitions(spark: SparkSession, table: str, staging: str, dates: list) -> None:
    """Swap the staged log_date partitions into `table`, a log this job wrote in the same run.

    Partitions with staged rows are replaced by a dynamic partition
    overwrite; partitions whose rows all expired are removed.
    """
    staged_dates = set()
    if any(d.startswith("log_date=") for d in files.list_names(staging)):
        staged = spark.read.parquet(staging)
        staged_dates = {r[0] for r in staged.select("log_date").distinct().collect()}
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log_date").parquet(table)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for day in dates:
        if day not in staged_dates:
            folder = jvm.org.apache.hadoop.fs.Path(os.path.join(table, f"log_date={day.isoformat()}"))
            folder.getFileSystem(conf).delete(folder, True)


def apply_retention(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_RETENTION_AS_OF, out: str | None = None) -> DataFrame:
    """Drop predictions past their expiry from a log partitioned by log_date, rewriting only the losing partitions.

    The job first writes the log, partitioned by log_date, into a folder of
    its own; the staged partitions are then swapped into that copy, so no
    path is overwritten while the same plan reads it and nothing outside the
    job's own output is removed.  Returns each kept prediction once.
    """
    out = out or scratch_dir(spark, "retention")
    table = os.path.join(out, "prediction_log")
    _log(spark, root).hint("rebalance", "log_date").write.partitionBy("log_date").parquet(table)
    losing = retention_rewrite(spark, table, os.path.join(out, "staging"), as_of)
    _replace_partitions(spark, table, os.path.join(out, "staging"), losing)
    kept = preds.unique_predictions(spark.read.parquet(table))
    return kept.select("prediction_id", "ts", "expires_at", "log_date", "fraud_probability")


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative histogram of logged fraud probabilities."""
    return preds.score_histogram(preds.unique_predictions(_log(spark, root)))


def flagged_count(spark: SparkSession, root: str) -> DataFrame:
    """Predictions flagged as fraud per day."""
    return preds.flagged_count(preds.unique_predictions(_log(spark, root)))


def canary_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Canary against stable per day: traffic, flagged rate, mean score."""
    return preds.canary_comparison(preds.unique_predictions(_log(spark, root)))


def labelled_predictions(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Each logged prediction once, with whether a fraud chargeback stands against it and the money disputed."""
    return outcomes.labelled(_log(spark, root), tables.read_table(spark, root, "chargebacks"), columns)


def live_model_quality(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and missed fraud money of the served models per day and variant, by later chargebacks."""
    return outcomes.live_quality(labelled_predictions(spark, root, ["ts", "variant", "fraud_probability"]))


def threshold_review(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and missed fraud money at every flagging threshold, to choose the cut-off."""
    return outcomes.threshold_review(labelled_predictions(spark, root, ["fraud_probability"]))


def calibrate_scores(spark: SparkSession, root: str) -> DataFrame:
    """What share of payments was fraud at each served score, per model variant."""
    return calibration.calibrate(labelled_predictions(spark, root, ["variant", "fraud_probability"]))


def canary_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether the canary model ranks live fraud better than the stable one by more than chance."""
    return calibration.canary_test(labelled_predictions(spark, root, ["variant", "fraud_probability"]))


# Equivalent SQL (DuckDB dialect) for the prediction-log panels; repeated prediction ids count once.
FLAGGED_COUNT_SQL = """
WITH p AS (SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY prediction_id) = 1)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
       CAST(COUNT(*) AS BIGINT) AS n_predictions,
       CAST(COUNT(*) FILTER (WHERE fraud_probability >= 0.5) AS BIGINT) AS n_flagged
FROM p GROUP BY 1
"""

CANARY_COMPARISON_SQL = """
WITH p AS (SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY prediction_id) = 1)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
       coalesce(variant, 'unknown') AS variant,
       CAST(COUNT(*) AS BIGINT) AS n_predictions,
       CAST(COUNT(*) FILTER (WHERE fraud_probability >= 0.5) AS BIGINT) AS n_flagged,
       CAST(COUNT(*) FILTER (WHERE fraud_probability >= 0.5) AS DOUBLE) / COUNT(*) AS flagged_rate,
       AVG(fraud_probability) AS mean_probability
FROM p GROUP BY 1, 2
"""

SCORE_HISTOGRAM_SQL = """
WITH p AS (SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY prediction_id) = 1),
     b AS (SELECT unnest([0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 'Infinity'::DOUBLE]) AS le)
SELECT b.le,
       CAST((SELECT COUNT(*) FROM p WHERE p.fraud_probability <= b.le) AS BIGINT) AS cumulative_count,
       (SELECT SUM(fraud_probability) FROM p) AS score_sum
FROM b
"""

RECENT_PREDICTIONS_SQL = """
WITH p AS (SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY prediction_id) = 1),
     m AS (SELECT MAX(ts) AS as_of FROM prediction_log)
SELECT p.prediction_id, p.ts, p.fraud_probability, p.variant, p.log_date
FROM p, m
WHERE p.ts >= m.as_of - INTERVAL 6 HOUR AND p.ts <= m.as_of
"""

LIVE_MODEL_QUALITY_SQL = """
WITH p AS (SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY prediction_id) = 1),
     cases AS (
       SELECT DISTINCT case_id, prediction_id, coalesce(amount_usd, 0) AS usd FROM chargebacks
       WHERE status = 'opened' AND reason = 'fraud'
         AND case_id NOT IN (SELECT case_id FROM chargebacks WHERE status = 'reversed')),
     fraud AS (SELECT prediction_id, SUM(usd) AS usd FROM cases GROUP BY 1),
     labelled AS (
       SELECT CAST(timezone('UTC', ts) AS DATE) AS day, coalesce(variant, 'unknown') AS variant,
              fraud_probability >= 0.5 AND NOT isnan(fraud_probability) AS flagged, fraud.usd
       FROM p LEFT JOIN fraud USING (prediction_id)),
     counts AS (
       SELECT day, variant, COUNT(*) AS n_predictions,
              COUNT(*) FILTER (WHERE flagged AND usd IS NOT NULL) AS true_positives,
              COUNT(*) FILTER (WHERE flagged AND usd IS NULL) AS false_positives,
              COUNT(*) FILTER (WHERE NOT flagged AND usd IS NOT NULL) AS false_negatives,
              CAST(coalesce(SUM(usd) FILTER (WHERE NOT flagged), 0) AS DECIMAL(28, 2)) AS missed_usd
       FROM labelled GROUP BY 1, 2)
SELECT day, variant, n_predictions, true_positives, false_positives, false_negatives,
       coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS precision,
       coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall,
       missed_usd
FROM counts
"""
