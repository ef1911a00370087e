import math

import pandas as pd
import pytest

from scorewatch.plans import registry


def _as_dict(v):
    if v is None:
        return None
    return dict(v)


def _runs(root):
    runs = pd.read_parquet(f"{root}/training_runs.parquet")
    runs["params"] = runs["params"].apply(_as_dict)
    runs["metrics"] = runs["metrics"].apply(_as_dict)
    return runs


def _candidates(runs):
    out = {}
    for exp, g in runs.groupby("experiment"):
        top = g.sort_values(["start_time", "run_id"], ascending=False).head(20)
        for r in top.itertuples():
            mt = (r.params or {}).get("model_type")
            if not mt or (exp, mt) in out:
                continue
            out[(exp, mt)] = r
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_candidates_and_winner_match_pandas(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    cands = _candidates(_runs(root))
    got = {(r["experiment"], r["model_type"]): r["run_id"] for r in registry.latest_run_per_type(spark, root).collect()}
    assert got == {k: v.run_id for k, v in cands.items()}
    best = {}
    for (exp, mt), r in cands.items():
        auc = (r.metrics or {}).get("roc_auc")
        score = 0.0 if auc is None else auc
        key = (score, r.start_time, r.run_id)
        if exp not in best or key > best[exp][0]:
            best[exp] = (key, r.run_id)
    won = {r["experiment"]: r["run_id"] for r in registry.select_best(spark, root).collect()}
    assert won == {e: v[1] for e, v in best.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_champion_matches_pandas(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    reg = pd.read_parquet(f"{root}/model_registry.parquet").drop_duplicates(["model_group", "status_at", "version"])
    expected = {}
    for group, g in reg.groupby("model_group"):
        current = g.sort_values("status_at").groupby("version").tail(1)
        approved = current[current["approval_status"] == "Approved"]
        if approved.empty:
            expected[group] = (None, 0.0)
        else:
            top = approved.sort_values(["created_at", "version"]).iloc[-1]
            auc = top["roc_auc"]
            expected[group] = (int(top["version"]), 0.0 if auc is None or (isinstance(auc, float) and math.isnan(auc)) else auc)
    got = {r["model_group"]: (r["champion_version"], r["champion_roc_auc"]) for r in registry.current_champion(spark, root).collect()}
    assert got == expected


def test_evaluation_job_registers_only_winners_that_clear_the_margin(spark, medium, tmp_out):
    from scorewatch.plans import registry as jobs

    plain = {r["experiment"]: r for r in jobs.evaluation_job(spark, medium, tmp_out + "/plain").collect()}
    leads = sorted(r["best_score"] - r["champion_roc_auc"] for r in plain.values() if r["improved"])
    assert leads and leads[0] > 0
    margin = (leads[0] + leads[-1]) / 2
    strict = {r["experiment"]: r for r in jobs.evaluation_job(spark, medium, tmp_out + "/strict", min_improvement=margin).collect()}
    assert set(strict) == set(plain)
    for name, row in strict.items():
        assert row["improved"] == (row["best_score"] > row["champion_roc_auc"] + margin)
    for out, rows in (("plain", plain), ("strict", strict)):
        registered = {r["model_group"] for r in spark.read.parquet(f"{tmp_out}/{out}/registry").collect()}
        assert registered == {name for name, r in rows.items() if r["improved"]}
    assert sum(r["improved"] for r in strict.values()) < len(leads) or len(leads) == 1
