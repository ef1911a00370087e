import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from scorewatch.operators import features as feat
from scorewatch.plans import features as jobs
from scorewatch.schemas import CARD_TXNS


def _txns(spark, rows):
    return spark.createDataFrame(rows, CARD_TXNS)


def test_flags_at_their_boundaries(spark):
    rows = [
        ("t1", 10.0, 5, "grocery", 2, 100.0, 29, 0),
        ("t2", -1.0, 6, "Grocery ", 3, 100.1, 30, 1),
        ("t3", None, 21, None, None, float("nan"), None, None),
        ("t4", 0.0, 22, "gas", 0, None, 1, 0),
        ("t5", -2.5, None, "", None, 5.0, 3649, 1),
    ]
    out = {r["transaction_id"]: r for r in feat.engineer_features(_txns(spark, rows)).collect()}
    assert [out[t]["is_night"] for t in ["t1", "t2", "t3", "t4", "t5"]] == [1, 0, 0, 1, 0]
    assert [out[t]["high_velocity"] for t in ["t1", "t2", "t3"]] == [0, 1, 0]
    assert [out[t]["far_from_home"] for t in ["t1", "t2", "t3"]] == [0, 1, 0]
    assert out["t3"]["distance_from_home_km"] is None
    assert [out[t]["new_card"] for t in ["t1", "t2", "t3"]] == [1, 0, 0]
    assert out["t1"]["merchant_grocery"] == 1
    assert all(out["t2"][f"merchant_{m}"] == 0 for m in ["grocery", "gas", "online", "travel", "restaurant", "electronics"])
    assert out["t2"]["amount_log"] is None and out["t5"]["amount_log"] is None and out["t3"]["amount_log"] is None
    assert out["t1"]["amount_log"] == pytest.approx(math.log1p(10.0))
    assert out["t4"]["hour_sin"] == pytest.approx(math.sin(2 * math.pi * 22 / 24))
    assert out["t5"]["hour_sin"] is None and out["t5"]["is_night"] == 0


def test_decode_unknown_category(spark):
    rows = [("a", 1.0, 1, None, 0, 1.0, 100, 0), ("b", 1.0, 1, "crypto", 0, 1.0, 100, 1), ("c", 1.0, 1, "travel", 0, 1.0, 100, 1)]
    out = feat.decode_merchant(feat.engineer_features(_txns(spark, rows)))
    got = {r["transaction_id"]: r["merchant_category"] for r in out.collect()}
    assert got == {"a": "unknown", "b": "unknown", "c": "travel"}


def test_fraud_rate_matches_pandas(spark, small):
    got = jobs.fraud_rate_by_merchant(spark, small).toPandas()
    raw = pd.read_parquet(f"{small}/card_txns.parquet")
    known = ["grocery", "electronics", "travel", "gas", "restaurant", "online"]
    raw["merchant_category"] = raw["merchant_category"].astype(object)
    raw["cat"] = raw["merchant_category"].where(raw["merchant_category"].isin(known), "unknown")
    exp = raw.groupby("cat").agg(total=("transaction_id", "size"), fraud=("is_fraud", lambda s: s.sum(min_count=1)))
    for _, r in got.iterrows():
        e = exp.loc[r["merchant_category"]]
        assert r["total_transactions"] == e["total"]
        assert r["fraud_count"] == e["fraud"]
        assert r["fraud_rate_pct"] == pytest.approx(round(100 * e["fraud"] / e["total"], 2), abs=0.0051)
    rates = list(got["fraud_rate_pct"])
    assert rates == sorted(rates, reverse=True)


def test_label_summary_matches_pandas(spark, small):
    got = jobs.label_summary(spark, small).first()
    raw = pd.read_parquet(f"{small}/card_txns.parquet")
    assert got["row_count"] == len(raw)
    assert got["labelled_rows"] == raw["is_fraud"].notna().sum()
    assert got["fraud_count"] == (raw["is_fraud"] == 1).sum()


def test_merchant_vocabulary_is_exact_and_ordered(spark, small):
    got = jobs.merchant_vocabulary(spark, small).collect()
    raw = pd.read_parquet(f"{small}/card_txns.parquet")["merchant_category"].dropna()
    assert [r["category"] for r in got] == sorted(raw.unique(), key=lambda s: [ord(ch) for ch in s])
    assert sum(r["n_rows"] for r in got) == len(raw)
    assert all(r["column_name"] == "merchant_" + r["category"] for r in got)


def test_csv_roundtrip_keeps_odd_values(spark, tmp_out):
    # Made-up rows with the awkward values a CSV round trip must keep.
    rows = [
        ("txn_00000001", float("nan"), 1, "", 0, 0.1 + 0.2, 1, None),
        ("txn_00000002", None, None, None, None, None, None, 1),
        ("txn_00000003", -0.0, 23, ' "quoted", with comma ', 5, 1e-300, 3649, 0),
        ("txn_00000004", 123.45, 0, "tab\there\nnewline", 1, 12345.6, 7, 0),
        ("txn_00000005", 1.7976931348623157e308, 12, "Épicerie  ", 2, 5e-324, 9, 1),
    ]
    df = _txns(spark, rows)
    from scorewatch.sources import tables

    tables.write_csv_table(df, tmp_out + "/csv")
    back = tables.read_csv_table(spark, tmp_out + "/csv", CARD_TXNS)
    assert back.count() == df.count()
    keyed = {r["transaction_id"]: r for r in back.collect()}
    for r in rows:
        b = keyed[r[0]]
        for name, v in zip(CARD_TXNS.names, r):
            if isinstance(v, float) and math.isnan(v):
                assert math.isnan(b[name])
            else:
                assert b[name] == v, (name, v, b[name])
    assert keyed["txn_00000001"]["merchant_category"] == ""
    assert keyed["txn_00000002"]["merchant_category"] is None


def test_latest_features_picks_newest_parsed_record(spark):
    from scorewatch.operators import feature_store
    from scorewatch.schemas import FEATURE_RECORDS

    rows = [
        ("a", "2026-11-01T00:00:00Z", 1.0, None, None, 1, None, 1),
        ("a", "2026-11-01T01:00:00.5+01:00", 2.0, None, None, 2, None, 2),
        ("a", "2026-11-01T00:30:00.000001+00:00", None, None, None, None, None, None),
        ("a", "not a time", 9.0, None, None, 9, None, 9),
        ("a", None, 9.0, None, None, 9, None, 9),
        ("b", "2026-11-02 00:00:00", 1.0, None, None, 1, None, 1),
    ]
    out = feature_store.latest_per_id(spark.createDataFrame(rows, FEATURE_RECORDS)).collect()
    assert len(out) == 1
    r = out[0]
    assert r["transaction_id"] == "a" and r["n_versions"] == 3
    assert r["amount_log"] is None and str(r["event_time"]).startswith("2026-11-01 00:30:00.000001")


def test_csv_roundtrip_of_dirty_table_is_exact(spark, data_root, tmp_out):
    import os

    from scorewatch.plans import features as jobs
    from scorewatch.sources import tables

    odd = os.path.join(data_root, "odd")
    back = jobs.transactions_csv_roundtrip(spark, odd, tmp_out + "/rt")
    original = tables.read_table(spark, odd, "card_txns")
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


def test_latest_features_match_python_on_the_history(spark, medium, tmp_out):
    import datetime as dt
    import re

    import pandas as pd

    from scorewatch.plans import features as jobs

    raw = pd.read_parquet(f"{medium}/feature_records.parquet")
    iso = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$")
    best, counts = {}, {}
    for tid, text in zip(raw["transaction_id"], raw["event_time"]):
        if text is None or not iso.match(text):
            continue
        try:
            t = dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
        except ValueError:
            continue
        counts[tid] = counts.get(tid, 0) + 1
        best[tid] = max(best.get(tid, t), t)
    got = {r["transaction_id"]: (r["event_time"], r["n_versions"]) for r in jobs.latest_features(spark, medium, tmp_out + "/store").collect()}
    assert got == {k: (best[k], counts[k]) for k in best}
