import os

import duckdb
import numpy as np
import pytest

from scorewatch.operators import training
from scorewatch.plans import live_models, retraining
from scorewatch.schemas import MODEL_INPUTS

LABELLED = """
WITH p AS (SELECT * FROM '{0}/prediction_log.parquet' QUALIFY row_number() OVER (PARTITION BY prediction_id) = 1),
     f AS (SELECT DISTINCT prediction_id FROM '{0}/chargebacks.parquet' WHERE status = 'opened' AND reason = 'fraud'
           AND case_id NOT IN (SELECT case_id FROM '{0}/chargebacks.parquet' WHERE status = 'reversed'))
SELECT CAST(date_trunc('week', ts) AS DATE) AS week, ts > (SELECT date_trunc('day', max(ts)) FROM p) - INTERVAL 6 DAY AS newest,
       f.prediction_id IS NOT NULL AS fraud, p.* FROM p LEFT JOIN f USING (prediction_id)
"""


def _labelled(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(LABELLED.format(root)).df()
    return rows[np.isfinite(rows[["fraud_probability", *MODEL_INPUTS]].astype(float)).all(axis=1)]


def _area(scores, fraud):
    a, b = scores[fraud][:, None], scores[~fraud]
    return (a > b).mean() + (a == b).mean() / 2


def _weights(x, y):
    """Damped Newton steps on the penalised loss with balanced classes."""
    w = np.where(y, len(y) / (2 * y.sum()), len(y) / (2 * (~y).sum()))
    z, ridge = np.c_[np.ones(len(x)), x], np.diag([0.0] + [1.0] * x.shape[1])
    loss = lambda b: (w * np.logaddexp(0, np.where(y, -1, 1) * (z @ b))).sum() + b @ ridge @ b / 2
    b = np.zeros(z.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-z @ b))
        step = np.linalg.solve((z * (w * p * (1 - p))[:, None]).T @ z + ridge, z.T @ (w * (p - y)) + ridge @ b)
        while loss(b - step) > loss(b) and np.abs(step).max() > 1e-12:
            step /= 2
        b = b - step
    return b[1:]


def test_aging_equals_an_independent_fit(spark, medium):
    rows = _labelled(medium)
    found = {(str(r["trained_week"]), str(r["tested_week"])): r for r in live_models.model_aging(spark, medium).collect()}
    weeks = sorted(rows.week.unique())
    assert len(found) == len(weeks) * (len(weeks) - 1) // 2
    for i, week in enumerate(weeks[:-1]):
        train = rows[rows.week == week]
        x = train[MODEL_INPUTS].to_numpy(float)
        mean, deviation = x.mean(0), np.where(x.std(0) == 0, 1, x.std(0))
        b = _weights((x - mean) / deviation, train.fraud.to_numpy())
        for later in weeks[i + 1 :]:
            test = rows[rows.week == later]
            fraud, got = test.fraud.to_numpy(), found[str(week)[:10], str(later)[:10]]
            assert (got["n_train"], got["n_test"]) == (len(train), len(test))
            assert got["roc_auc"] == pytest.approx(_area((test[MODEL_INPUTS].to_numpy(float) - mean) / deviation @ b, fraud), abs=1e-4)
            assert got["served_roc_auc"] == pytest.approx(_area(test.fraud_probability.to_numpy(), fraud))


def test_live_retraining_leaves_everything_a_review_needs(spark, medium, tmp_out, monkeypatch):
    monkeypatch.setattr(training, "MODEL_TYPES", ["logistic_regression"])
    got = live_models.retrain_on_live_labels(spark, medium, tmp_out, min_improvement=-1.0).first()
    rows = _labelled(medium)
    newest = rows[rows.newest]
    assert (got["n_train"], got["n_validation"], got["n_validation_fraud"]) == (len(rows) - len(newest), len(newest), newest.fraud.sum())
    assert got["served_roc_auc"] == pytest.approx(_area(newest.fraud_probability.to_numpy(), newest.fraud.to_numpy()))
    assert got["improved"] and got["best_model_type"] == "logistic_regression"
    (run,) = spark.read.parquet(tmp_out + "/runs").collect()
    assert run["metrics"]["roc_auc"] == got["best_roc_auc"] and run["params"]["train_rows"] == str(got["n_train"])
    assert training.ModelBundle.load(spark, tmp_out + "/best_model").run_id == run["run_id"]
    (new,) = spark.read.parquet(tmp_out + "/registry").where(f"run_id = '{run['run_id']}'").collect()
    assert new["approval_status"] == "PendingManualApproval"


def test_nothing_is_trained_without_fraud(spark, medium, tmp_path):
    for name in ("prediction_log", "chargebacks", "model_registry"):
        rows = spark.read.parquet(os.path.join(medium, name + ".parquet"))
        rows.where("reason = 'other'" if name == "chargebacks" else "true").write.parquet(str(tmp_path / f"{name}.parquet"))
    got = live_models.retrain_on_live_labels(spark, str(tmp_path), str(tmp_path / "out")).first()
    assert got["n_train"] > 0 and tuple(got)[2:] == (0, None, None, None, False)
    assert not (tmp_path / "out" / "models").exists()


def test_replay_splits_fraud_and_money_between_the_models(spark, medium, tmp_out):
    got = live_models.challenger_replay(spark, medium, tmp_out).collect()
    rows = _labelled(medium)
    assert len(got) == 8
    for flagged in (True, False):
        for fraud in (True, False):
            expected = ((rows.fraud_probability >= 0.5) == flagged) & (rows.fraud == fraud)
            assert sum(r["n_predictions"] for r in got if (r["served_flagged"], r["is_fraud"]) == (flagged, fraud)) == expected.sum()
    changed = spark.read.parquet(tmp_out + "/changed_decisions").count()
    assert changed == sum(r["n_predictions"] for r in got if r["served_flagged"] != r["challenger_flagged"])


def test_failed_retraining_is_logged_and_raised(spark, small, tmp_out, monkeypatch):
    report = "SELECT timestamp'2026-11-30' AS as_of, 'drift_detected' AS status, 'amount_log' AS max_drift_feature, 0.4D AS max_psi"
    monkeypatch.setattr(retraining.drift, "drift_check", lambda *args, **kwargs: spark.sql(report))

    def broken(*args):
        raise RuntimeError("no space left")

    monkeypatch.setattr(retraining.models, "train_candidates", broken)
    with pytest.raises(RuntimeError, match="no space left"):
        retraining.retrain_on_drift(spark, small, tmp_out)
    (row,) = spark.read.parquet(tmp_out + "/retraining_log").collect()
    assert row["outcome"] == "failed" and "no space left" in row["error"]
