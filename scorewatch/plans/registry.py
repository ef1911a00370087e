"""Model selection jobs: candidates, winner, champion, evaluation report, registration and quality panels."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.operators import promotions
from scorewatch.operators import registry as reg
from scorewatch.plans import drift
from scorewatch.session import scratch_dir, use_utc
from scorewatch.sources import tables

DEFAULT_REGISTER_AS_OF = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def _runs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.read_table(spark, root, "training_runs")


def _registry(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.read_table(spark, root, "model_registry")


def latest_run_per_type(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, the newest run of each model type among its twenty newest runs."""
    return reg.latest_run_per_type(_runs(spark, root)).drop("metrics")


def select_best(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, the candidate with the highest ROC area (missing counts as 0.0)."""
    best = reg.select_best(reg.latest_run_per_type(_runs(spark, root)))
    return best.select("experiment", "model_type", "run_id", "start_time", "roc_auc", "score")


def current_champion(spark: SparkSession, root: str) -> DataFrame:
    """Per model group, the ROC area of the newest approved version."""
    return reg.current_champion(_registry(spark, root))


def promotion_audit(spark: SparkSession, root: str, min_improvement: float = 0.0) -> DataFrame:
    """For every registered version, the champion at its creation and whether it cleared that bar."""
    return promotions.promotion_audit(_registry(spark, root), min_improvement)


def evaluation(spark: SparkSession, root: str, min_improvement: float = 0.0) -> DataFrame:
    """Winner against champion per experiment, with the metrics map kept for registration and points."""
    best = reg.select_best(reg.latest_run_per_type(_runs(spark, root)))
    return reg.evaluate_candidates(best, reg.current_champion(_registry(spark, root)), min_improvement)


def evaluation_job(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    as_of: dt.datetime = DEFAULT_REGISTER_AS_OF,
    min_improvement: float = 0.0,
) -> DataFrame:
    """Write the evaluation report, publish the winners' metrics and register improved winners.

    A winner has improved when it beats the champion's ROC area by more than `min_improvement`.
    """
    out = out or scratch_dir(spark, "evaluation")
    runs = _runs(spark, root)
    candidates = reg.latest_run_per_type(runs).cache()
    best = reg.select_best(candidates)
    report = reg.evaluate_candidates(best, reg.current_champion(_registry(spark, root)), min_improvement).cache()
    listed = candidates.groupBy("experiment").agg(
        F.collect_list(F.struct("model_type", "run_id", "start_time", "roc_auc", "f1")).alias("candidates")
    )
    report.join(listed, "experiment", "left").drop("metrics").write.json(os.path.join(out, "report"))
    reg.winner_metric_points(best).write.mode("append").parquet(os.path.join(out, "metric_points"))
    reg.new_versions(report, _registry(spark, root), as_of).write.mode("append").parquet(os.path.join(out, "registry"))
    return report.select(
        "experiment", "n_candidates", "best_model_type", "best_run_id", "best_score", "champion_roc_auc", "improved"
    )


def register_model(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime = DEFAULT_REGISTER_AS_OF,
    out: str | None = None,
    min_improvement: float = 0.0,
) -> DataFrame:
    """New pending registry versions for every improved winner, appended to a copy of the registry."""
    rows = reg.new_versions(evaluation(spark, root, min_improvement), _registry(spark, root), as_of).cache()
    rows.write.mode("append").parquet(out or scratch_dir(spark, "registry-append"))
    return rows


def model_quality_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Average validation metrics per model type per day."""
    return reg.model_quality_by_period(_runs(spark, root))


def metric_points(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """PSI per feature per drift window and each experiment's winning metrics, as long metric rows."""
    reports = drift.drift_backfill(spark, root)
    psi = drift.drift_metric_points(reports, "window_end")
    winners = reg.winner_metric_points(reg.select_best(reg.latest_run_per_type(_runs(spark, root))))
    points = psi.unionByName(winners).cache()
    points.write.mode("append").parquet(out or scratch_dir(spark, "metric-points"))
    return points
