"""Model selection and the model registry.

Runs are an experiment-tracking table; the registry is an append-only log of
status rows per (group, version).  Selection, champion lookup and promotion
are aggregates and top-k windows, so one job serves every experiment at once.
The top-20 window is filtered with `row_number() <= k`, which Spark runs as a
per-partition group limit before the shuffle, so a busy experiment does not
move all of its runs into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_RUNS = 20
APPROVED = "Approved"
PENDING = "PendingManualApproval"


def _metric(name: str) -> Column:
    return F.try_element_at(F.col("metrics"), F.lit(name))


def latest_run_per_type(runs: DataFrame, top_n: int = TOP_RUNS) -> DataFrame:
    """Per experiment, the newest run of each model type among its `top_n` newest runs.

    Runs are ordered by start_time, then run_id, both descending.  Runs
    without a model type are dropped only after the cut, so a type whose
    newest run is 21st is not a candidate.
    """
    newest = Window.partitionBy("experiment").orderBy(F.col("start_time").desc(), F.col("run_id").desc())
    top = runs.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= top_n)
    typed = top.withColumn("model_type", F.try_element_at(F.col("params"), F.lit("model_type"))).where(
        F.col("model_type").isNotNull() & (F.col("model_type") != "")
    )
    per_type = typed.groupBy("experiment", "model_type").agg(
        F.min_by(F.struct("run_id", "start_time", "metrics"), F.col("_rn")).alias("_r")
    )
    return per_type.select(
        "experiment",
        "model_type",
        F.col("_r.run_id").alias("run_id"),
        F.col("_r.start_time").alias("start_time"),
        F.try_element_at(F.col("_r.metrics"), F.lit("roc_auc")).alias("roc_auc"),
        F.try_element_at(F.col("_r.metrics"), F.lit("f1")).alias("f1"),
        F.col("_r.metrics").alias("metrics"),
    )


def select_best(candidates: DataFrame, metric: str = "roc_auc") -> DataFrame:
    """Per experiment, the candidate with the highest metric (missing counts as 0.0); later start, then greater run id, win ties."""
    score = F.coalesce(F.col(metric), F.lit(0.0))
    best = candidates.groupBy("experiment").agg(
        F.max_by(
            F.struct(score.alias("score"), F.col("start_time"), F.col("run_id"), F.col("model_type"), F.col(metric).alias("raw"), F.col("metrics")),
            F.struct(score, F.col("start_time"), F.col("run_id")),
        ).alias("_b"),
        F.count(F.lit(1)).alias("n_candidates"),
    )
    return best.select(
        "experiment",
        F.col("_b.model_type").alias("model_type"),
        F.col("_b.run_id").alias("run_id"),
        F.col("_b.start_time").alias("start_time"),
        F.col("_b.raw").alias(metric),
        F.col("_b.score").alias("score"),
        F.col("_b.metrics").alias("metrics"),
        F.col("n_candidates").cast("int"),
    )


def version_status(registry: DataFrame) -> DataFrame:
    """Current status of every (group, version): the status of its row with the latest status_at."""
    return registry.groupBy("model_group", "version").agg(
        F.max_by(F.col("approval_status"), F.col("status_at")).alias("status"),
        F.max("created_at").alias("created_at"),
        F.max_by(F.col("roc_auc"), F.col("status_at")).alias("roc_auc"),
    )


def current_champion(registry: DataFrame) -> DataFrame:
    """Per model group: the newest approved version (by created_at, then version) and its ROC area, 0.0 if none."""
    status = version_status(registry)
    approved = F.col("status") == APPROVED
    per_group = status.groupBy("model_group").agg(
        F.max(F.when(approved, F.struct(F.col("created_at"), F.col("version"), F.col("roc_auc")))).alias("_c")
    )
    return per_group.select(
        "model_group",
        F.col("_c.version").cast("int").alias("champion_version"),
        F.coalesce(F.col("_c.roc_auc"), F.lit(0.0)).alias("champion_roc_auc"),
    )


def evaluate_candidates(best: DataFrame, champions: DataFrame, min_improvement: float = 0.0) -> DataFrame:
    """Winner per experiment against the champion of the group named like it; improved only when strictly better."""
    joined = best.join(champions, best["experiment"] == champions["model_group"], "left")
    champion = F.coalesce(F.col("champion_roc_auc"), F.lit(0.0))
    return joined.select(
        "experiment",
        "n_candidates",
        F.col("model_type").alias("best_model_type"),
        F.col("run_id").alias("best_run_id"),
        F.col("score").alias("best_score"),
        champion.alias("champion_roc_auc"),
        (F.col("score") > champion + F.lit(min_improvement)).alias("improved"),
        "metrics",
        "start_time",
    )


def new_versions(evaluation: DataFrame, registry: DataFrame, as_of: dt.datetime, artifact_root: str = "models") -> DataFrame:
    """Registry rows for every improved winner: next version of its group, pending manual approval."""
    latest = registry.groupBy("model_group").agg(F.max("version").alias("_v"))
    improved = evaluation.where(F.col("improved"))
    joined = improved.join(latest, improved["experiment"] == latest["model_group"], "left")
    version = (F.coalesce(F.col("_v"), F.lit(0)) + 1).cast("int")
    ts = F.lit(as_of).cast("timestamp")
    return joined.select(
        F.col("experiment").alias("model_group"),
        version.alias("version"),
        ts.alias("created_at"),
        ts.alias("status_at"),
        F.lit(PENDING).alias("approval_status"),
        F.col("best_model_type").alias("model_type"),
        F.col("best_run_id").alias("run_id"),
        F.try_element_at(F.col("metrics"), F.lit("roc_auc")).alias("roc_auc"),
        F.try_element_at(F.col("metrics"), F.lit("f1")).alias("f1"),
        F.concat_ws("/", F.lit(artifact_root), F.col("experiment"), F.concat(F.lit("v"), version.cast("string")), F.col("best_run_id")).alias(
            "artifact_path"
        ),
    )


def winner_metric_points(best: DataFrame) -> DataFrame:
    """One metric row per key of each winner's metrics map."""
    return best.where(F.col("metrics").isNotNull()).select(
        F.lit("MLOps/ModelQuality").alias("namespace"),
        F.explode("metrics").alias("name", "value"),
        F.lit("ModelType").alias("dimension_name"),
        F.col("model_type").alias("dimension_value"),
        F.col("start_time").alias("ts"),
    ).select("namespace", "name", "dimension_name", "dimension_value", "ts", "value")


def model_quality_by_period(runs: DataFrame) -> DataFrame:
    """Average ROC area, F1 and accuracy per UTC day and model type; NaN and missing values are left out."""
    mt = F.try_element_at(F.col("params"), F.lit("model_type"))

    def clean(name: str) -> Column:
        v = _metric(name)
        return F.when(~F.isnan(v), v)

    typed = runs.select(
        F.to_date("start_time").alias("day"),
        mt.alias("model_type"),
        clean("roc_auc").alias("roc_auc"),
        clean("f1").alias("f1"),
        clean("accuracy").alias("accuracy"),
    ).where(F.col("model_type").isNotNull() & (F.col("model_type") != ""))
    return typed.groupBy("day", "model_type").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("roc_auc").alias("avg_roc_auc"),
        F.avg("f1").alias("avg_f1"),
        F.avg("accuracy").alias("avg_accuracy"),
    )
