"""Models and live outcomes: retraining on chargebacks, replaying traffic through a challenger, and how models age."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.operators import evaluation as ev
from scorewatch.operators import outcomes
from scorewatch.operators import registry as reg
from scorewatch.operators import training as tr
from scorewatch.plans import models
from scorewatch.plans.predictions import labelled_predictions
from scorewatch.plans.registry import DEFAULT_REGISTER_AS_OF
from scorewatch.schemas import MODEL_INPUTS
from scorewatch.session import scratch_dir, use_utc
from scorewatch.sources import tables

VALIDATION_DAYS = 7


def _usable_predictions(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    use_utc(spark)
    return outcomes.usable_rows(labelled_predictions(spark, root, [*columns, "fraud_probability", *MODEL_INPUTS]))


def _register(spark: SparkSession, root: str, path: str, experiment: str, best: tr.ModelBundle, at: dt.datetime) -> None:
    """Write the registry to `path` with the model as a new version that waits for approval."""
    registry = tables.read_table(spark, root, "model_registry")
    winner = spark.createDataFrame(
        [(experiment, True, best.model_type, best.run_id, {k: v for k, v in best.metrics.items() if v is not None})],
        "experiment string, improved boolean, best_model_type string, best_run_id string, metrics map<string,double>",
    )
    registry.unionByName(reg.new_versions(winner, registry, at)).write.parquet(path)


def retrain_on_live_labels(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    experiment: str = "card-risk",
    min_improvement: float = 0.0,
    register_at: dt.datetime = DEFAULT_REGISTER_AS_OF,
) -> DataFrame:
    """Train the candidates on served traffic labelled by chargebacks; register the best if it beats the served scores.

    The newest seven days are held back to measure on.  Under `out` the job leaves the labelled features, one run per
    candidate, the models, the best model and, when it improved, the registry with its new version.  Nothing is trained
    when the older or the newer part lacks fraud or honest payments.
    """
    rows = _usable_predictions(spark, root, "ts")
    out = out or scratch_dir(spark, "live-retraining")
    last_day = tables.read_table(spark, root, "prediction_log").agg(F.to_date(F.max("ts"))).first()[0]
    held_back = F.to_date("ts") > F.date_sub(F.lit(last_day).cast("date"), VALIDATION_DAYS)
    features_path = os.path.join(out, "features")
    tables.write_features(rows.withColumn("split", F.when(held_back, "validation").otherwise("train")), features_path)
    features = tables.read_features(spark, features_path)
    sizes = {r["split"]: r for r in features.groupBy("split").agg(F.count("*").alias("n"), F.sum("is_fraud").alias("fraud")).collect()}
    n_train, train_fraud = (sizes["train"][1:]) if "train" in sizes else (0, 0)
    n_validation, validation_fraud = (sizes["validation"][1:]) if "validation" in sizes else (0, 0)
    served = best = None
    if 0 < validation_fraud < n_validation:
        served = models.evaluate_candidate(features.where("split = 'validation'"))["roc_auc"]
        if 0 < train_fraud < n_train:
            stats = ev.fit_scaler(features.where("split = 'train'"), MODEL_INPUTS)
            split = features.drop("fraud_probability")
            _, bundles = models.fit_candidates(spark, split, stats, os.path.join(out, "models"), os.path.join(out, "runs"), experiment)
            best = max(bundles.values(), key=lambda b: b.metrics["roc_auc"])
            best.save(os.path.join(out, "best_model"))
    improved = best is not None and best.metrics["roc_auc"] > served + min_improvement
    if improved:
        _register(spark, root, os.path.join(out, "registry"), experiment, best, register_at)
    result = (n_train, n_validation, validation_fraud, served, best and best.model_type, best and best.metrics["roc_auc"], improved)
    return spark.createDataFrame(
        [result],
        "n_train long, n_validation long, n_validation_fraud long, served_roc_auc double, "
        "best_model_type string, best_roc_auc double, improved boolean",
    )


def challenger_replay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Which decisions a newly trained logistic model would change in the logged traffic, and the fraud that each model catches.

    Predictions whose flag changes are written under `out`, with both probabilities.
    """
    challenger = tr.train_bundle("logistic_regression", models.complete_features(spark, root).cache())
    replayed = challenger.score(_usable_predictions(spark, root), "challenger_probability")
    replayed = replayed.select("prediction_id", "fraud_probability", "challenger_probability", "is_fraud", "disputed_usd").cache()
    changed = (F.col("fraud_probability") >= 0.5) != (F.col("challenger_probability") >= 0.5)
    replayed.where(changed).write.parquet(os.path.join(out or scratch_dir(spark, "challenger"), "changed_decisions"))
    return outcomes.decision_changes(replayed)


def model_aging(spark: SparkSession, root: str) -> DataFrame:
    """How well a model trained on one week of live traffic ranks fraud in every later week, beside the served scores.

    One logistic model is fitted per week.  All of them score a later week's rows in one pass, and one job finds all
    the areas.
    """
    week = F.to_date(F.date_trunc("week", "ts"))
    rows = _usable_predictions(spark, root, "ts").withColumn("week", week).drop("ts").cache()
    counts = rows.groupBy("week").agg(F.count("*").alias("n"), F.sum("is_fraud").alias("fraud")).orderBy("week").collect()
    scores = [F.struct(F.lit(None).cast("date").alias("trained_week"), F.col("fraud_probability").alias("score"))]
    for r in counts[:-1]:
        if 0 < r["fraud"] < r["n"]:
            bundle = tr.train_bundle("logistic_regression", rows.where(F.col("week") == r["week"]))
            inputs = [(F.col(c).cast("double") - mean) / deviation for c, (mean, deviation) in bundle.scaler.items()]
            trained = F.when(F.col("week") > r["week"], F.lit(r["week"])).alias("trained_week")
            scores.append(F.struct(trained, bundle.model.log_odds(inputs).alias("score")))
    # The first entry holds the served score; later ones without a trained week belong to weeks that aren't later.
    long = rows.select("week", F.col("is_fraud").alias("label"), F.posexplode(F.array(*scores)).alias("model", "s"))
    long = long.where("model = 0 or s.trained_week is not null")
    areas = ev.roc_auc(long.select(F.struct("week", "s.trained_week").alias("weeks"), "s.score", "label"), "weeks")
    found = {tuple(r["weeks"]): r["roc_auc"] for r in areas.collect()}
    pairs = [
        (a["week"], b["week"], a["n"], b["n"], found.get((b["week"], a["week"])), found.get((b["week"], None)))
        for i, a in enumerate(counts) for b in counts[i + 1 :]
    ]
    return spark.createDataFrame(pairs, "trained_week date, tested_week date, n_train long, n_test long, roc_auc double, served_roc_auc double")
