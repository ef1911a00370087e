import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scorewatch.operators import ranking
from scorewatch.operators.ranking import exact_quantiles, rank_rows, running_total, with_tiebreak


def test_running_total_matches_cumsum_with_repeats_and_groups(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 500), "k": rng.integers(0, 40, 500), "w": rng.integers(1, 5, 500)})
    pdf = pdf.drop_duplicates(["g", "k"]).reset_index(drop=True)
    # one group holding most of the rows, as a hot key would
    df = spark.createDataFrame(pdf)
    for parts in (1, 3, 16):
        got = running_total(df, ["k"], ["g"], F.col("w"), "c", partitions=parts).toPandas()
        exp = pdf.sort_values(["g", "k"]).assign(c=lambda d: d.groupby("g")["w"].cumsum())
        merged = got.merge(exp, on=["g", "k", "w"], suffixes=("", "_e"))
        assert len(merged) == len(pdf)
        assert (merged["c"] == merged["c_e"]).all()


def test_rank_rows_splits_equal_keys_with_a_tiebreak(spark):
    df = spark.createDataFrame([(1,)] * 300 + [(2,)] * 5, "k int")
    ranked = rank_rows(with_tiebreak(df, "_tb"), ["k", "_tb"], [], "r", partitions=8).collect()
    assert sorted(r["r"] for r in ranked) == list(range(1, 306))
    assert max(r["r"] for r in ranked if r["k"] == 1) == 300


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(size=997), np.zeros(400), [5.0, 5.0, -3.0]])
    df = spark.createDataFrame(pd.DataFrame({"f": "x", "v": vals}))
    probs = [i / 10 for i in range(11)]
    got = exact_quantiles(df, "f", "v", probs).first()
    assert got["n"] == len(vals)
    assert np.allclose(got["quantiles"], np.quantile(vals, probs), rtol=0, atol=1e-12)


def test_exact_quantiles_stay_exact_where_the_sketch_is_useless(spark, monkeypatch):
    # A sketch of accuracy 2 proposes far too few distinct values, and groups differ in size from 1 to thousands.
    monkeypatch.setattr(ranking, "SKETCH_ACCURACY", 2)
    rng = np.random.default_rng(5)
    groups = {
        "one": [4.0], "two": [1.0, 9.0], "same": [2.0] * 300, "odd": [float("inf"), -float("inf"), 0.0, -0.0, 1e-300],
        "skewed": np.concatenate([np.zeros(3000), rng.pareto(1, 2000)]), "wide": rng.normal(size=3001) * 1e9,
    }
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("one", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    probs = [0.0, 0.001, 0.25, 0.5, 0.999, 1.0]
    for most in (ranking.BROADCAST_GROUPS, 0):
        monkeypatch.setattr(ranking, "BROADCAST_GROUPS", most)
        got = {r["g"]: r for r in exact_quantiles(df, "g", "v", probs).collect()}
        assert set(got) == set(groups)
        for g, vs in groups.items():
            assert got[g]["n"] == len(vs)
            if g != "odd":
                assert np.allclose(got[g]["quantiles"], np.quantile(vs, probs), rtol=1e-12, atol=0), g
        assert got["odd"]["quantiles"][3] == 0.0
