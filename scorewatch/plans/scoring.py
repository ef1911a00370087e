"""Scoring jobs: request validation, alignment, routing, the fixed model and batch scoring with a bundle."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.functions import requests as rq
from scorewatch.operators import predictions as preds
from scorewatch.operators import scoring as sc
from scorewatch.operators.feature_store import RECORD_FEATURES, serving_skew
from scorewatch.operators.frames import keep_where
from scorewatch.operators.training import ModelBundle
from scorewatch.plans import models
from scorewatch.plans.features import card_features
from scorewatch.schemas import MODEL_INPUTS
from scorewatch.session import scratch_dir, use_utc
from scorewatch.sources import tables


def _requests(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.read_table(spark, root, "score_requests")


def validate_score_requests(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Every request checked against the request model; refused rows are also quarantined with their reason."""
    checked = sc.validate_requests(_requests(spark, root)).drop("body").cache()
    checked.where(~F.col("valid")).select("request_id", "received_at", "endpoint", "reason").write.mode("append").parquet(
        quarantine or scratch_dir(spark, "score-quarantine")
    )
    return checked


def align_features(spark: SparkSession, root: str) -> DataFrame:
    """Raw payloads reordered to the model's inputs; absent keys 0, other JSON types null."""
    return sc.align_features(_requests(spark, root)).drop("endpoint")


def assign_variant(spark: SparkSession, root: str) -> DataFrame:
    """Stable or canary per distinct request id, 80 to 20."""
    ids = _requests(spark, root).select("request_id").distinct()
    return ids.select("request_id", sc.variant_of(F.col("request_id")).alias("variant"))


def score_fixed_model(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests scored by the fixed linear model; flagged at probability >= 0.5."""
    valid = keep_where(sc.validate_requests(_requests(spark, root)), F.col("valid"))
    p = sc.fixed_model_probability()
    return valid.select("request_id", "received_at", p.alias("fraud_probability"), (p >= 0.5).alias("is_fraud"))


def train_scoring_bundle(spark: SparkSession, root: str, path: str) -> str:
    """Train the logistic candidate as the training job does (split, train-row scaling) and save its bundle under `path`."""
    features = card_features(spark, root)
    models.train_candidates(spark, features, os.path.join(path, "models"), os.path.join(path, "runs"), model_types=["logistic_regression"])
    return os.path.join(path, "models", "logistic_regression")


def score_requests(requests: DataFrame, bundle: ModelBundle, weights: dict[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """(prediction rows, refused rows) for a batch or stream of raw requests read from files.

    A request is told from its repeats by its place in the files, which a replay or another job finds again.
    """
    place = F.concat_ws("#", "_metadata.file_path", "_metadata.row_index")
    checked = sc.validate_requests(requests.withColumn("request_place", place))
    valid = keep_where(checked, F.col("valid")).withColumn("variant", sc.variant_of(F.col("request_id"), weights))
    scored = bundle.score(valid, "_p")
    refused = keep_where(checked, ~F.col("valid")).select("request_id", "received_at", "endpoint", "reason")
    return sc.prediction_rows(scored), refused


def batch_score_job(spark: SparkSession, root: str, out: str | None = None, bundle_path: str | None = None) -> DataFrame:
    """Validate, route and score a batch of requests with the saved bundle; append to the prediction log.

    Refused requests go to a quarantine table; the flagged count and score
    histogram panels are refreshed from the appended log.
    """
    out = out or scratch_dir(spark, "batch-score")
    bundle_path = bundle_path or train_scoring_bundle(spark, root, os.path.join(out, "bundle"))
    bundle = ModelBundle.load(spark, bundle_path)
    predictions, refused = score_requests(_requests(spark, root), bundle)
    log_path = os.path.join(out, "prediction_log")
    predictions.hint("rebalance", "log_date").write.mode("append").partitionBy("log_date").parquet(log_path)
    refused.write.mode("append").parquet(os.path.join(out, "quarantine"))
    log = spark.read.parquet(log_path)
    preds.flagged_count(preds.unique_predictions(log)).write.parquet(tables.new_snapshot(os.path.join(out, "flagged_count")))
    preds.score_histogram(preds.unique_predictions(log)).write.parquet(tables.new_snapshot(os.path.join(out, "score_histogram")))
    return log.select(
        "prediction_id", "request_id", "ts", "expires_at", "fraud_probability", "is_fraud", "variant", "log_date", *MODEL_INPUTS
    )


def served_feature_check(spark: SparkSession, root: str, tolerance: float = 0.001) -> DataFrame:
    """Whether valid scoring requests carried the features that the feature store held for their transaction."""
    checked = sc.validate_requests(_requests(spark, root))
    named = rq.field(rq.parse_object(F.col("body")), "transaction_id")
    transaction = F.when(F.col("valid") & rq.is_json_string(named), F.try_variant_get(named, "$", "string"))
    asked = checked.select(transaction.alias("transaction_id"), "received_at", *RECORD_FEATURES)
    # Cached, since the check reads the requests twice and parsing the bodies is its costliest part.
    asked = keep_where(asked, F.col("transaction_id").isNotNull()).cache()
    return serving_skew(asked, tables.read_table(spark, root, "feature_records"), tolerance)
