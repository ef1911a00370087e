"""Training the candidate classifiers and the model bundle.

Each fit is distributed over the partitions of its rows:

* ``logistic_regression``: balanced class weights n / (2 * n_class) and an L2
  penalty with C = 1.  Spark minimises (1 / sum(w)) * sum(w * loss) +
  reg / 2 * |beta|^2 and sum(w) = n under balanced weights, so reg = 1 / n
  gives the same minimiser as sum(w * loss) + |beta|^2 / 2.
* ``xgboost``: gradient-boosted trees on log-loss, depth 5, step 0.1, with
  positives weighted 45 (first-order boosting stands in for XGBoost).
* ``neural_net``: a 64-32 multilayer perceptron, unweighted, fitted by L-BFGS.

The bundle saves the fitted model with the scaler statistics, the input
order and the metrics, so scoring needs nothing else.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.operators.blocks import row_blocks
from scorewatch.operators.boosting import BoostedTrees, fit_boosted_trees
from scorewatch.operators.evaluation import apply_scaler, fit_scaler
from scorewatch.operators.network import fit_network
from scorewatch.schemas import MODEL_INPUTS

MODEL_TYPES = ["logistic_regression", "xgboost", "neural_net"]
_MODEL_CLASSES = {
    "logistic_regression": LogisticRegressionModel,
    "xgboost": GBTClassificationModel,
    "neural_net": MultilayerPerceptronClassificationModel,
}


def complete_rows(features: DataFrame, inputs: Sequence[str] = MODEL_INPUTS, label_col: str = "is_fraud") -> DataFrame:
    """Labelled rows with every model input present."""
    cond = F.col(label_col).isNotNull()
    for c in inputs:
        cond = cond & F.col(c).isNotNull()
    return features.where(cond)


def balanced_weights(df: DataFrame, label_col: str = "is_fraud", out: str = "_weight") -> DataFrame:
    """Add w = n / (2 * n_class) per row (class counts come from one small aggregation)."""
    counts = {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}
    n = sum(counts.values())
    expr = F.lit(None).cast("double")
    for label, k in counts.items():
        expr = F.when(F.col(label_col) == label, F.lit(n / (2.0 * k))).otherwise(expr)
    return df.withColumn(out, expr)


def assemble(df: DataFrame, inputs: Sequence[str] = MODEL_INPUTS, out: str = "_features") -> DataFrame:
    return VectorAssembler(inputCols=list(inputs), outputCol=out, handleInvalid="keep").transform(df)


def logistic_estimator(n_rows: int, max_iter: int = 1000, tol: float = 1e-10) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        weightCol="_weight",
        maxIter=max_iter,
        regParam=1.0 / n_rows,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        tol=tol,
    )


def newton_polish(
    data: DataFrame,
    inputs: Sequence[str],
    intercept: float,
    coefficients: Sequence[float],
    label_col: str = "_label",
    weight_col: str = "_weight",
    steps: int = 25,
) -> tuple[float, list[float]]:
    """Newton steps on sum(w * logloss) + |beta|^2 / 2 (intercept unpenalised).

    Each step is one pass in which every partition sums its gradient and
    Hessian with NumPy (as MLlib's own gradient aggregation does per task)
    and returns one row; only (d + 1)^2 numbers per partition reach the
    driver, where the small linear solve runs.  Starting from L-BFGS, a few
    steps reach the unique minimiser to machine precision.
    """
    d = len(inputs)
    cols = list(inputs)
    frame = data.select(*[F.col(c).cast("double") for c in cols], F.col(label_col).cast("double").alias("_y"), F.col(weight_col).cast("double").alias("_w"))
    beta = np.array([intercept, *coefficients], dtype=float)
    for _ in range(steps):
        current = beta.copy()

        def partial_sums(batches, current=current):
            import pandas as pd

            grad = np.zeros(d + 1)
            hess = np.zeros((d + 1, d + 1))
            for pdf in batches:
                x = np.column_stack([np.ones(len(pdf)), pdf[cols].to_numpy(dtype=float)])
                y = pdf["_y"].to_numpy(dtype=float)
                w = pdf["_w"].to_numpy(dtype=float)
                p = 1.0 / (1.0 + np.exp(-(x @ current)))
                grad += x.T @ (w * (p - y))
                hess += (x * (w * p * (1.0 - p))[:, None]).T @ x
            yield pd.DataFrame({"stats": [np.concatenate([grad, hess.ravel()]).tolist()]})

        parts = frame.mapInPandas(partial_sums, "stats array<double>").collect()
        total = np.sum([np.array(r["stats"]) for r in parts], axis=0)
        grad = total[: d + 1].copy()
        hess = total[d + 1 :].reshape(d + 1, d + 1)
        grad[1:] += beta[1:]
        hess[1:, 1:] += np.eye(d)
        step = np.linalg.solve(hess, grad)
        beta = beta - step
        if np.max(np.abs(step)) < 1e-12:
            break
    return float(beta[0]), [float(b) for b in beta[1:]]


@dataclass
class LinearLogit:
    """A logistic model held as coefficients and scored as a column expression (no UDF, no vector)."""

    intercept: float
    coefficients: list[float]
    inputs: list[str]

    def log_odds(self, values: Sequence[Column]) -> Column:
        z = F.lit(self.intercept)
        for value, b in zip(values, self.coefficients):
            z = z + F.lit(b) * value.cast("double")
        return z

    def probability(self, cols: Sequence[str] | None = None) -> Column:
        z = self.log_odds([F.col(c) for c in cols or self.inputs])
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def mlp_estimator(n_inputs: int, max_iter: int = 300, seed: int = 42) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(
        featuresCol="_features",
        labelCol="_label",
        layers=[n_inputs, 64, 32, 2],
        maxIter=max_iter,
        seed=seed,
    )


def _fit_mlp(data: DataFrame, inputs: Sequence[str], label_col: str) -> MultilayerPerceptronClassificationModel:
    """The network of `mlp_estimator`, which supplies the first weights and holds the fitted ones; the fit runs on blocks of rows."""
    estimator, one_row = mlp_estimator(len(inputs)), data.limit(1).cache()
    start = estimator.copy({estimator.maxIter: 0}).fit(one_row).weights.toArray()
    blocks, n = row_blocks(data, inputs, label_col)
    weights = fit_network(blocks, n, estimator.getLayers(), start, estimator.getMaxIter(), estimator.getTol())
    model = estimator.copy({estimator.maxIter: 0, estimator.initialWeights: Vectors.dense(weights)}).fit(one_row)
    one_row.unpersist()
    return model


def fit_candidate(
    model_type: str,
    train: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    label_col: str = "is_fraud",
    positive_weight: float = 45.0,
) -> Model | LinearLogit | BoostedTrees:
    """Fit one candidate on standardised training rows."""
    if model_type == "xgboost":
        blocks, _ = row_blocks(train, inputs, label_col)
        return fit_boosted_trees(blocks, positive_weight=positive_weight)
    data = assemble(train, inputs).withColumn("_label", F.col(label_col).cast("double"))
    if model_type == "logistic_regression":
        data = balanced_weights(data, label_col).cache()
        n = data.count()
        warm = logistic_estimator(n, max_iter=15, tol=1e-6).fit(data)
        b0, coefs = newton_polish(data, inputs, warm.intercept, warm.coefficients.toArray().tolist())
        data.unpersist()
        return LinearLogit(b0, coefs, list(inputs))
    if model_type == "neural_net":
        return _fit_mlp(data, inputs, label_col)
    raise ValueError(f"unknown model type {model_type!r}")


def predict_proba(model, df: DataFrame, inputs: Sequence[str] = MODEL_INPUTS, out: str = "fraud_probability") -> DataFrame:
    """Add the class-1 probability of `model` for already standardised inputs."""
    if isinstance(model, LinearLogit | BoostedTrees):
        return df.withColumn(out, model.probability(inputs))
    tag = os.urandom(4).hex()
    prob, raw, pred = f"_prob_{tag}", f"_raw_{tag}", f"_pred_{tag}"
    model = model.copy()
    model.setProbabilityCol(prob).setRawPredictionCol(raw).setPredictionCol(pred).setFeaturesCol(f"_features_{tag}")
    scored = model.transform(assemble(df, inputs, f"_features_{tag}"))
    return scored.withColumn(out, vector_to_array(F.col(prob))[1]).drop(prob, raw, pred, f"_features_{tag}")


@dataclass
class ModelBundle:
    """A fitted model with everything needed to score raw inputs."""

    model_type: str
    model: object
    scaler: dict[str, tuple[float | None, float | None]]
    inputs: list[str] = field(default_factory=lambda: list(MODEL_INPUTS))
    metrics: dict[str, float] = field(default_factory=dict)
    run_id: str | None = None

    def score(self, df: DataFrame, out: str = "fraud_probability") -> DataFrame:
        """Class-1 probability of raw (unscaled) inputs; the input columns are left unchanged."""
        keep = df.columns
        scaled = apply_scaler(df.select(*keep, *[F.col(c).alias(f"_in_{c}") for c in self.inputs]), {
            f"_in_{c}": v for c, v in self.scaler.items()
        })
        scored = predict_proba(self.model, scaled, [f"_in_{c}" for c in self.inputs], out)
        return scored.select(*keep, out)

    def save(self, path: str) -> None:
        """Write the model and a metadata document (scaler, input order, metrics) under `path`."""
        linear = trees = None
        if isinstance(self.model, LinearLogit):
            linear = {"intercept": self.model.intercept, "coefficients": self.model.coefficients}
        elif isinstance(self.model, BoostedTrees):
            trees = self.model.to_dict()
        else:
            self.model.write().save(os.path.join(path, "model"))
        meta = {
            "linear": linear,
            "trees": trees,
            "model_type": self.model_type,
            "inputs": self.inputs,
            "scaler": {c: list(v) for c, v in self.scaler.items()},
            "metrics": self.metrics,
            "run_id": self.run_id,
        }
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(meta),)], "bundle string").coalesce(1).write.text(
            os.path.join(path, "bundle")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelBundle":
        meta = json.loads(spark.read.text(os.path.join(path, "bundle")).first()[0])
        if meta.get("linear"):
            model = LinearLogit(meta["linear"]["intercept"], meta["linear"]["coefficients"], meta["inputs"])
        elif meta.get("trees"):
            model = BoostedTrees.from_dict(meta["trees"])
        else:
            model = _MODEL_CLASSES[meta["model_type"]].load(os.path.join(path, "model"))
        return cls(
            model_type=meta["model_type"],
            model=model,
            scaler={c: tuple(v) for c, v in meta["scaler"].items()},
            inputs=meta["inputs"],
            metrics=meta.get("metrics", {}),
            run_id=meta.get("run_id"),
        )


def train_bundle(
    model_type: str,
    train: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    label_col: str = "is_fraud",
) -> ModelBundle:
    """Fit scaler statistics on `train`, standardise, fit the model, and bundle them."""
    stats = fit_scaler(train, inputs)
    scaled = apply_scaler(train, stats)
    model = fit_candidate(model_type, scaled, inputs, label_col)
    return ModelBundle(model_type=model_type, model=model, scaler=stats, inputs=list(inputs))


def logistic_coefficients(model: LinearLogit) -> list[tuple[str, float]]:
    """(term, coefficient) pairs: the intercept, then one per input."""
    return [("intercept", float(model.intercept))] + [(c, float(v)) for c, v in zip(model.inputs, model.coefficients)]
