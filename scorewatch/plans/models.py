"""Model jobs: split, scaling, metrics, ROC areas, the three trainers, the training job and the bundle round trip."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewatch.operators import evaluation as ev
from scorewatch.operators import training as tr
from scorewatch.plans.features import card_features, feature_job
from scorewatch.schemas import MODEL_INPUTS
from scorewatch.session import scratch_dir, use_utc
from scorewatch.sources import tables

SEED = 42
VALIDATION_SHARE = 0.2
RISK_COLUMNS = ["txn_count_last_hour", "distance_from_home_km", "amount"]


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return card_features(spark, root).where(F.col("is_fraud").isNotNull())


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split of the labelled feature rows that keeps each class's share."""
    split = ev.stratified_split(_labelled(spark, root), "is_fraud", VALIDATION_SHARE, SEED)
    return split.select("transaction_id", "is_fraud", "split")


def standardize(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Z-score the 16 inputs of the labelled rows with their own mean and population deviation.

    The statistics are saved (under `out`) as they would be with a model.
    """
    rows = _labelled(spark, root)
    stats = ev.fit_scaler(rows, MODEL_INPUTS)
    out = out or scratch_dir(spark, "scaler")
    spark.createDataFrame(
        [(c, m, s) for c, (m, s) in stats.items()], "input string, mean double, deviation double"
    ).coalesce(1).write.parquet(out)
    scaled = ev.apply_scaler(rows, stats)
    return scaled.select("transaction_id", "is_fraud", *[F.col(c).cast("double") for c in MODEL_INPUTS])


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the high-velocity flag against the label."""
    return ev.classification_metrics(_labelled(spark, root), "is_fraud", "high_velocity")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC area of raw risk columns used as fraud scores."""
    use_utc(spark)
    txns = tables.read_table(spark, root, "card_txns")
    return ev.every_column(ev.roc_auc(ev.score_rows(txns, RISK_COLUMNS, "is_fraud")), RISK_COLUMNS)


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Binned ROC area of the same risk columns, for very large validation sets."""
    use_utc(spark)
    txns = tables.read_table(spark, root, "card_txns")
    return ev.approx_roc_auc(txns, RISK_COLUMNS, "is_fraud")


def complete_features(spark: SparkSession, root: str) -> DataFrame:
    """Labelled feature rows with every input present."""
    return tr.complete_rows(card_features(spark, root))


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the balanced, L2-penalised logistic regression on standardised inputs."""
    bundle = tr.train_bundle("logistic_regression", complete_features(spark, root).cache())
    terms = tr.logistic_coefficients(bundle.model)
    return spark.createDataFrame(terms, "term string, coefficient double")


def split_and_scale(rows: DataFrame) -> tuple[DataFrame, dict]:
    """Stratified split of `rows`, then scaler statistics fitted on the training rows only."""
    split = ev.stratified_split(rows, "is_fraud", VALIDATION_SHARE, SEED).cache()
    stats = ev.fit_scaler(split.where(F.col("split") == "train"), MODEL_INPUTS)
    return split, stats


def _train_and_score(spark: SparkSession, root: str, model_type: str) -> DataFrame:
    split, stats = split_and_scale(complete_features(spark, root))
    scaled = ev.apply_scaler(split, stats)
    model = tr.fit_candidate(model_type, scaled.where(F.col("split") == "train"))
    scored = tr.predict_proba(model, scaled)
    return scored.select("transaction_id", "is_fraud", "split", "fraud_probability")


def train_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees fitted on the training split; every labelled complete row scored."""
    return _train_and_score(spark, root, "xgboost")


def train_mlp(spark: SparkSession, root: str) -> DataFrame:
    """The 64-32 network fitted on the training split; every labelled complete row scored."""
    return _train_and_score(spark, root, "neural_net")


RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    ]
)


def evaluate_candidate(scored_validation: DataFrame) -> dict[str, float]:
    """Accuracy, precision, recall, F1 (flag at probability >= 0.5) and exact ROC area of validation rows."""
    flagged = scored_validation.withColumn("_flag", (F.col("fraud_probability") >= 0.5).cast("int"))
    m = ev.classification_metrics(flagged, "is_fraud", "_flag").first()
    auc = ev.roc_auc(
        flagged.select(F.lit("model").alias("score_column"), F.col("fraud_probability").alias("score"), F.col("is_fraud").alias("label"))
    ).first()
    return {
        "accuracy": m["accuracy"],
        "precision": m["precision"],
        "recall": m["recall"],
        "f1": m["f1"],
        "roc_auc": auc["roc_auc"] if auc else None,
    }


def train_candidates(
    spark: SparkSession,
    features: DataFrame,
    model_dir: str,
    runs_path: str,
    experiment: str = "fraud-detection",
    model_types: list[str] | None = None,
) -> tuple[DataFrame, dict[str, tr.ModelBundle]]:
    """Split once, fit every candidate, measure it on the validation rows, save its bundle and log a run."""
    split, stats = split_and_scale(tr.complete_rows(features))
    return fit_candidates(spark, split, stats, model_dir, runs_path, experiment, model_types)


def fit_candidates(
    spark: SparkSession,
    split: DataFrame,
    stats: dict,
    model_dir: str,
    runs_path: str,
    experiment: str,
    model_types: list[str] | None = None,
) -> tuple[DataFrame, dict[str, tr.ModelBundle]]:
    """The same for complete rows whose column `split` already says 'train' or 'validation'."""
    model_types = model_types or tr.MODEL_TYPES
    scaled = ev.apply_scaler(split, stats).cache()
    train = scaled.where(F.col("split") == "train")
    validation = scaled.where(F.col("split") == "validation")
    sizes = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    rows, runs, bundles = [], [], {}
    for model_type in model_types:
        started = dt.datetime.now(dt.timezone.utc)
        model = tr.fit_candidate(model_type, train)
        metrics = evaluate_candidate(tr.predict_proba(model, validation))
        run_id = uuid.uuid4().hex
        bundle = tr.ModelBundle(model_type, model, stats, list(MODEL_INPUTS), metrics, run_id)
        bundle.save(os.path.join(model_dir, model_type))
        bundles[model_type] = bundle
        params = {
            "model_type": model_type,
            "train_rows": str(sizes.get("train", 0)),
            "val_rows": str(sizes.get("validation", 0)),
            "n_features": str(len(MODEL_INPUTS)),
        }
        runs.append((run_id, experiment, started, params, {k: v for k, v in metrics.items() if v is not None}))
        rows.append(
            (run_id, model_type, sizes.get("train", 0), sizes.get("validation", 0), len(MODEL_INPUTS),
             metrics["accuracy"], metrics["precision"], metrics["recall"], metrics["f1"], metrics["roc_auc"])
        )
    scaled.unpersist()
    spark.createDataFrame(runs, RUN_SCHEMA).write.mode("append").parquet(runs_path)
    result = spark.createDataFrame(
        rows,
        "run_id string, model_type string, train_rows bigint, val_rows bigint, n_features int, "
        "accuracy double, precision double, recall double, f1 double, roc_auc double",
    )
    return result, bundles


def training_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the features table, read every file of it back, train the three candidates and log one run each."""
    out = out or scratch_dir(spark, "training")
    features = feature_job(spark, root, os.path.join(out, "features"))
    result, _ = train_candidates(spark, features, os.path.join(out, "models"), os.path.join(out, "runs"))
    return result


def logistic_bundle(spark: SparkSession, root: str) -> tr.ModelBundle:
    """The logistic model fitted on all complete labelled rows, bundled with its scaler and metrics."""
    rows = complete_features(spark, root).cache()
    bundle = tr.train_bundle("logistic_regression", rows)
    scored = bundle.score(rows)
    bundle.metrics = evaluate_candidate(scored)
    return bundle


def model_bundle_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save the logistic bundle, load it in a new session, and score every row with complete inputs, labelled or not, with both."""
    out = out or scratch_dir(spark, "bundle")
    bundle = logistic_bundle(spark, root)
    bundle.save(out)
    fresh = spark.newSession()
    loaded = tr.ModelBundle.load(fresh, out)
    rows = card_features(spark, root).select("transaction_id", *MODEL_INPUTS).dropna(subset=list(MODEL_INPUTS))
    before = bundle.score(rows, "score_before")
    both = loaded.score(before, "score_after")
    return both.select("transaction_id", "score_before", "score_after")
