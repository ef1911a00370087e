"""Retraining on drift: a plain function that chains the Spark jobs, with no scheduler of its own.

When the drift check over the prediction log reports drift, the features are
rebuilt from the raw transactions, the three candidates are trained and
logged as runs, the latest candidates are compared with the champion, and
an improved winner is registered as pending approval.  The outcome is
recorded as one row of a retraining log; an error is recorded there too, and
then raised.
"""

from __future__ import annotations

import datetime as dt
import os
import traceback

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewatch.operators import registry as reg
from scorewatch.plans import drift, models
from scorewatch.plans.features import feature_job
from scorewatch.plans.registry import DEFAULT_REGISTER_AS_OF
from scorewatch.schemas import MODEL_REGISTRY, TRAINING_RUNS
from scorewatch.session import scratch_dir, use_utc
from scorewatch.sources import tables

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("as_of", T.TimestampType()),
        T.StructField("drift_status", T.StringType()),
        T.StructField("max_drift_feature", T.StringType()),
        T.StructField("max_psi", T.DoubleType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("best_model_type", T.StringType()),
        T.StructField("best_score", T.DoubleType()),
        T.StructField("champion_roc_auc", T.DoubleType()),
        T.StructField("improved", T.BooleanType()),
        T.StructField("registered_version", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)


def _log_outcome(spark: SparkSession, out: str, record: dict) -> DataFrame:
    row = spark.createDataFrame([tuple(record.get(f.name) for f in OUTCOME_SCHEMA.fields)], OUTCOME_SCHEMA)
    row.write.mode("append").parquet(os.path.join(out, "retraining_log"))
    return row


def retrain_on_drift(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    experiment: str = "card-risk",
    as_of: dt.datetime | None = None,
    register_at: dt.datetime = DEFAULT_REGISTER_AS_OF,
    min_improvement: float = 0.0,
) -> DataFrame:
    """Run the drift check; on drift retrain, evaluate and register; return the recorded outcome row.

    A new model is registered when it beats the champion's ROC area by more than `min_improvement`.
    """
    use_utc(spark)
    out = out or scratch_dir(spark, "retraining")
    report = drift.drift_check(
        spark, root, as_of, metrics_out=os.path.join(out, "metric_points"), reports_out=os.path.join(out, "drift_reports")
    ).first()
    record = {
        "as_of": report["as_of"],
        "drift_status": report["status"],
        "max_drift_feature": report["max_drift_feature"],
        "max_psi": report["max_psi"],
        "outcome": "no_drift",
        "experiment": experiment,
    }
    if report["status"] == "drift_detected":
        try:
            features = feature_job(spark, root, os.path.join(out, "features"))
            runs_path = os.path.join(out, "runs")
            tables.read_table(spark, root, "training_runs").write.parquet(runs_path)
            models.train_candidates(spark, features, os.path.join(out, "models"), runs_path, experiment)
            runs = tables._conform(spark.read.parquet(runs_path), TRAINING_RUNS)
            registry_path = os.path.join(out, "registry")
            tables.read_table(spark, root, "model_registry").write.parquet(registry_path)
            registry = tables._conform(spark.read.parquet(registry_path), MODEL_REGISTRY)
            best = reg.select_best(reg.latest_run_per_type(runs.where(F.col("experiment") == experiment)))
            evaluation = reg.evaluate_candidates(best, reg.current_champion(registry), min_improvement).cache()
            row = evaluation.first()
            new = reg.new_versions(evaluation, registry, register_at).cache()
            registered = new.first()
            new.write.mode("append").parquet(registry_path)
            record.update(
                outcome="registered" if registered else "not_improved",
                best_model_type=row["best_model_type"],
                best_score=row["best_score"],
                champion_roc_auc=row["champion_roc_auc"],
                improved=row["improved"],
                registered_version=registered["version"] if registered else None,
            )
        except Exception:
            _log_outcome(spark, out, {**record, "outcome": "failed", "error": traceback.format_exc(limit=3)})
            raise
    return _log_outcome(spark, out, record)
