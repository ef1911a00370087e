import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scorewatch.operators import evaluation as ev


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    total = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_auc_hand_case(spark):
    rows = spark.createDataFrame([("m", 0.1, 0), ("m", 0.4, 0), ("m", 0.4, 1), ("m", 0.8, 1)], "score_column string, score double, label int")
    assert ev.roc_auc(rows).first()["roc_auc"] == pytest.approx(0.875)


def test_auc_matches_brute_force_on_card_txns(spark, small):
    from scorewatch.plans import models

    got = {r["score_column"]: r for r in models.roc_auc(spark, small).collect()}
    raw = pd.read_parquet(f"{small}/card_txns.parquet")
    for col in models.RISK_COLUMNS:
        d = raw[raw["is_fraud"].isin([0, 1]) & raw[col].notna()]
        d = d[~np.isnan(d[col].astype(float))]
        exp = _brute_auc(d[col].astype(float).tolist(), d["is_fraud"].tolist())
        assert got[col]["roc_auc"] == pytest.approx(exp, abs=1e-12)
        assert got[col]["n_pos"] == (d["is_fraud"] == 1).sum()
    approx = {r["score_column"]: r for r in models.approx_roc_auc(spark, small).collect()}
    for col, r in got.items():
        assert abs(approx[col]["roc_auc"] - r["roc_auc"]) <= 0.005


def test_auc_is_null_with_one_class(spark):
    rows = spark.createDataFrame([("m", 0.1, 0), ("m", 0.4, 0)], "score_column string, score double, label int")
    assert ev.roc_auc(rows).first()["roc_auc"] is None


def test_metrics_with_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (2, 0)], "y int, f int")
    r = ev.classification_metrics(df, "y", "f").first()
    assert (r["precision"], r["recall"], r["f1"]) == (0.0, 0.0, 0.0)
    assert r["accuracy"] == pytest.approx(2 / 3)


def test_stratified_split_is_exact_and_stable(spark):
    rows = [(f"t{i}", 1 if i % 23 == 0 else 0) for i in range(700)] + [("dup", 0)] * 30
    df = spark.createDataFrame(rows, "transaction_id string, is_fraud int")
    a = ev.stratified_split(df, "is_fraud", 0.2, 42).toPandas()
    b = ev.stratified_split(df.repartition(5), "is_fraud", 0.2, 42).toPandas()
    for y, n in a.groupby("is_fraud").size().items():
        assert (a[(a.is_fraud == y)].split == "validation").sum() == round(0.2 * n)
    key = lambda d: sorted(map(tuple, d[["transaction_id", "split"]].values.tolist()))
    assert key(a) == key(b)
    assert len(a) == len(rows)


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, 5.0)], "a double, b double")
    stats = ev.fit_scaler(df, ["a", "b"])
    assert stats["a"] == (2.0, 1.0) and stats["b"] == (5.0, 1.0)
    out = ev.apply_scaler(df, stats).collect()
    assert [r["a"] for r in out] == [-1.0, 1.0, None]


def test_split_on_card_txns_is_exact_and_independent_of_partitioning(spark, medium):
    from scorewatch.plans import models

    first = models.stratified_split(spark, medium).toPandas()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = models.stratified_split(spark, medium).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for label, g in first.groupby("is_fraud"):
        assert (g.split == "validation").sum() == round(0.2 * len(g))
    key = lambda d: sorted(map(tuple, d[["transaction_id", "is_fraud", "split"]].values.tolist()))
    assert key(first) == key(second)


def test_area_of_very_many_rows_and_of_a_column_without_scores(spark):
    # Made-up counts whose product doesn't fit a long.
    counts = spark.createDataFrame([("s", 20_000_000_000, 1_000_000_000_000, 1_000_000_000_000)], "score_column string, _p long, _q long, _c long")
    assert ev._auc_from_counts(counts, "score_column").first()["roc_auc"] == pytest.approx(0.5)
    rows = spark.createDataFrame([(1, 0.9, None), (0, 0.1, None)], "label int, a double, b double")
    for area in (ev.approx_roc_auc(rows, ["a", "b"], "label"), ev.every_column(ev.roc_auc(ev.score_rows(rows, ["a", "b"], "label")), ["a", "b"])):
        assert {r["score_column"]: (r["n_pos"], r["roc_auc"]) for r in area.collect()} == {"a": (1, 1.0), "b": (0, None)}
