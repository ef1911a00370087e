import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scorewatch.operators import drift


def _baseline(spark, inner, expected=None):
    edges = [float("-inf")] + [float(e) for e in inner] + [float("inf")]
    return spark.createDataFrame([("x", edges, expected or [0.1] * 10)], drift.BASELINE_SCHEMA)


def test_bins_with_repeated_edges(spark):
    base = _baseline(spark, [0, 0, 0, 0, 0, 0, 0, 1, 1])
    values = spark.createDataFrame([("x", -1.0), ("x", 0.0), ("x", 1.0), ("x", 0.5), ("x", 7.0)], "feature string, value double")
    got = [r["bin"] for r in drift.assign_bins(values, base).orderBy("value").collect()]
    assert got == [0, 7, 7, 9, 9]


def test_psi_uniform_edge_cases(spark):
    base = _baseline(spark, [float(i) for i in range(1, 10)])
    even = spark.createDataFrame([("x", float(i) + 0.5) for i in range(10)], "feature string, value double")
    one_bin = spark.createDataFrame([("x", 0.5)] * 7, "feature string, value double")
    psi_even = drift.feature_psi(drift.assign_bins(even, base), base).first()["psi"]
    psi_one = drift.feature_psi(drift.assign_bins(one_bin, base), base).first()["psi"]
    assert psi_even == pytest.approx(0.0, abs=1e-12)
    assert psi_one == pytest.approx(8.283089, abs=1e-6)


def test_psi_empirical_of_own_baseline_is_zero(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"amount_log": rng.normal(size=800), "txn_count_last_hour": rng.poisson(0.4, 800).astype(float)})
    df = spark.createDataFrame(pdf)
    base = drift.compute_baseline(df, ["amount_log", "txn_count_last_hour"])
    values = drift.feature_values(df, ["amount_log", "txn_count_last_hour"])
    psi = drift.feature_psi(drift.assign_bins(values, base), base, mode="empirical").collect()
    assert all(abs(r["psi"]) < 1e-12 for r in psi)
    uniform = {r["feature"]: r["psi"] for r in drift.feature_psi(drift.assign_bins(values, base), base).collect()}
    assert uniform["txn_count_last_hour"] > 1.0


def test_baseline_matches_numpy(spark):
    rng = np.random.default_rng(5)
    v = np.round(rng.lognormal(3, 1, 1000), 2)
    df = spark.createDataFrame(pd.DataFrame({"amount_log": v}))
    row = drift.compute_baseline(df, ["amount_log"]).first()
    e = np.round(np.quantile(v, np.linspace(0, 1, 11)), 9)
    assert row["bin_edges"][0] == float("-inf") and row["bin_edges"][-1] == float("inf")
    assert np.allclose(row["bin_edges"][1:10], e[1:10], atol=1e-12, rtol=0)
    bins = np.array([np.sum(e[1:10] <= x) for x in np.round(v, 9)])
    assert np.allclose(row["expected"], np.bincount(bins, minlength=10) / len(v))


def test_report_guard_and_threshold(spark):
    psi = spark.createDataFrame(
        [(1, "amount_log", 0.25), (2, "amount_log", 0.25), (2, "hour_sin", 0.25), (3, "amount_log", 0.3)],
        "k int, feature string, psi double",
    )
    sizes = spark.createDataFrame([(1, 29), (2, 30), (3, 30), (4, 40)], "k int, sample_size long")
    got = {r["k"]: r for r in drift.drift_reports(psi, sizes, ["k"]).collect()}
    assert got[1]["status"] == "skipped" and got[1]["reason"] == "insufficient_data" and got[1]["psi_scores"] is None
    assert got[2]["status"] == "ok" and got[2]["max_drift_feature"] == "amount_log"
    assert got[3]["status"] == "drift_detected"
    assert got[4]["status"] == "skipped" and got[4]["reason"] == "no_features"


def test_baseline_document_round_trip(spark, tmp_out):
    base = _baseline(spark, [float(i) for i in range(1, 10)])
    drift.write_baseline_document(base, tmp_out + "/b")
    back = drift.read_baseline_document(spark, tmp_out + "/b").first()
    assert back["bin_edges"] == [float("-inf")] + [float(i) for i in range(1, 10)] + [float("inf")]


def test_drift_backfill_counts_every_prediction_once(spark, small):
    from scorewatch.plans import drift as jobs

    reports = jobs.drift_backfill(spark, small).collect()
    log = pd.read_parquet(f"{small}/prediction_log.parquet")
    assert sum(r["sample_size"] for r in reports) == log["prediction_id"].nunique()
    starts = sorted(r["window_start"] for r in reports)
    assert all((b - a).total_seconds() == 6 * 3600 for a, b in zip(starts, starts[1:]))


def test_score_drift_of_identical_distributions_is_zero(spark):
    from scorewatch.plans import drift as jobs

    rows = [("d1", float(i % 37) / 37) for i in range(500)] + [("d2", 0.5)] * 50 + [("d2", 0.9)] * 10
    ref = spark.createDataFrame(rows, "day string, score double")
    same = jobs.score_drift_between(ref, ref, ["day"]).collect()
    assert all(abs(r["psi"]) < 1e-12 for r in same)
    shifted = spark.createDataFrame([("d1", 0.99)] * 40, "day string, score double")
    moved = jobs.score_drift_between(ref, shifted, ["day"]).first()
    assert moved["psi"] > 1.0 and moved["n_candidate"] == 40 and moved["n_reference"] == 500


def test_approx_baseline_edges_meet_the_rank_bound(spark, medium):
    import math as m

    from scorewatch.plans import drift as jobs
    from scorewatch.plans.features import card_features
    from scorewatch.schemas import DRIFT_FEATURES

    values = drift.feature_values(card_features(spark, medium), DRIFT_FEATURES).toPandas()
    for row in jobs.approx_baseline(spark, medium).collect():
        v = values.loc[values.feature == row["feature"], "value"].to_numpy()
        n = len(v)
        edges = row["bin_edges"]
        assert edges[0] == float("-inf") and edges[-1] == float("inf")
        assert all(a <= b for a, b in zip(edges[1:10], edges[2:10]))
        for k in range(1, 10):
            e = edges[k]
            assert (v == e).any()
            assert (v < e).sum() <= m.ceil(0.1 * k * n + 0.001 * n)
            assert (v <= e).sum() >= m.floor(0.1 * k * n - 0.001 * n)


def test_training_features_have_zero_empirical_psi_against_their_baseline(spark, medium):
    from scorewatch.plans import drift as jobs
    from scorewatch.plans.features import card_features
    from scorewatch.schemas import DRIFT_FEATURES

    baseline = jobs.saved_baseline(spark, medium)
    values = drift.feature_values(card_features(spark, medium), DRIFT_FEATURES)
    psi = drift.feature_psi(drift.assign_bins(values, baseline), baseline, mode="empirical").collect()
    assert len(psi) == len(DRIFT_FEATURES)
    assert all(abs(r["psi"]) < 1e-12 for r in psi)
