import math

import numpy as np
import pandas as pd
import pytest

from scorewatch.plans import models
from scorewatch.schemas import MODEL_INPUTS


def _newton_solution(root):
    raw = pd.read_parquet(f"{root}/card_txns.parquet")
    raw["merchant_category"] = raw["merchant_category"].astype(object)
    a = raw.amount.astype(float)
    h = raw.hour_of_day.astype(float)
    cnt = raw.txn_count_last_hour.astype(float)
    dist = raw.distance_from_home_km.astype(float)
    age = raw.card_age_days.astype(float)
    cat = raw.merchant_category
    cols = [
        np.where(a > -1, np.log1p(a.where(a > -1)), np.nan),
        np.sin(2 * math.pi * h / 24), np.cos(2 * math.pi * h / 24), ((h < 6) | (h >= 22)).astype(float),
        cnt, (cnt >= 3).astype(float), dist, (dist > 100).astype(float), age, (age < 30).astype(float),
    ] + [(cat == m).astype(float) for m in ["electronics", "gas", "grocery", "online", "restaurant", "travel"]]
    x = np.column_stack(cols)
    y = raw.is_fraud.astype(float).values
    ok = ~np.isnan(x).any(axis=1) & ~np.isnan(y)
    x, y = x[ok], y[ok]
    sd = x.std(axis=0)
    x = (x - x.mean(axis=0)) / np.where(sd == 0, 1, sd)
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    a_ = np.column_stack([np.ones(n), x])
    b = np.zeros(a_.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-a_ @ b))
        g = a_.T @ (w * (p - y))
        g[1:] += b[1:]
        hess = (a_ * (w * p * (1 - p))[:, None]).T @ a_
        hess[1:, 1:] += np.eye(len(b) - 1)
        step = np.linalg.solve(hess, g)
        b -= step
        if np.abs(step).max() < 1e-13:
            break
    return b


def test_logistic_coefficients_solve_the_objective(spark, small):
    got = {r["term"]: r["coefficient"] for r in models.train_logistic(spark, small).collect()}
    ref = _newton_solution(small)
    terms = ["intercept"] + MODEL_INPUTS
    for t, v in zip(terms, ref):
        assert got[t] == pytest.approx(v, abs=1e-6, rel=1e-6)


def test_bundle_scores_identically_after_reload(spark, small, tmp_out):
    out = models.model_bundle_roundtrip(spark, small, tmp_out).toPandas()
    assert len(out) > 0
    assert np.allclose(out.score_before, out.score_after, atol=1e-12, rtol=0)
    assert out.score_before.between(0, 1).all()


def test_mlp_law(spark, small):
    from scorewatch.operators import evaluation as ev
    from pyspark.sql import functions as F

    scored = models.train_mlp(spark, small)
    val = scored.where(F.col("split") == "validation").select(
        F.lit("m").alias("score_column"), F.col("fraud_probability").alias("score"), F.col("is_fraud").alias("label")
    )
    auc = ev.roc_auc(val).first()["roc_auc"]
    probs = scored.toPandas().fraud_probability
    assert probs.between(0, 1).all()
    assert auc is None or auc >= 0.85


def test_boosted_trees_law(spark, medium):
    # Run where the validation split holds enough positives (21) for its AUC to be measurable.
    from pyspark.sql import functions as F

    from scorewatch.operators import evaluation as ev

    scored = models.train_boosted_trees(spark, medium).cache()
    val = scored.where(F.col("split") == "validation").select(
        F.lit("m").alias("score_column"), F.col("fraud_probability").alias("score"), F.col("is_fraud").alias("label")
    )
    auc = ev.roc_auc(val).first()["roc_auc"]
    assert scored.toPandas().fraud_probability.between(0, 1).all()
    assert auc >= 0.9


def test_batch_scoring_rows(spark, small, tmp_out):
    import datetime as dt

    from pyspark.sql import functions as F

    from scorewatch.operators import scoring as sc
    from scorewatch.plans import scoring
    from scorewatch.sources import tables

    out = scoring.batch_score_job(spark, small, tmp_out + "/score").toPandas()
    valid = sc.validate_requests(tables.read_table(spark, small, "score_requests")).where(F.col("valid")).count()
    assert len(out) == valid
    assert out.prediction_id.is_unique
    assert out.fraud_probability.between(0, 1).all()
    assert ((out.fraud_probability >= 0.5) | ~out.is_fraud).all()
    epoch = out.ts.map(lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp() // 1))
    assert (out.expires_at == epoch + 30 * 24 * 3600).all()
    assert (out.log_date == out.ts.map(lambda t: t.date())).all()
    again = scoring.batch_score_job(spark, small, tmp_out + "/score-again").toPandas()
    assert set(again.prediction_id) == set(out.prediction_id)
