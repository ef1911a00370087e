import json

import pytest
from pyspark.sql import functions as F

from scorewatch.operators import scoring as sc
from scorewatch.operators.scoring import REQUIRED_INTEGERS, REQUIRED_NUMBERS
from scorewatch.schemas import SCORE_REQUESTS

# Made up for the tests: the smallest body that every rule accepts.
GOOD = dict.fromkeys(REQUIRED_NUMBERS + REQUIRED_INTEGERS, 0)


def _req(spark, bodies, endpoint="/predict"):
    rows = [(f"r{i}", None, endpoint, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCORE_REQUESTS)


def _with(**kw):
    body = dict(GOOD)
    for k, v in kw.items():
        if v is _DROP:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


_DROP = object()


def test_request_validation_reasons(spark):
    # Made-up request bodies covering each way a field can fail.
    bodies = [
        json.dumps(GOOD),
        _with(txn_count_last_hour=5.0, hour_sin="-0.9"),
        _with(txn_count_last_hour=3.5),
        _with(amount_log=None),
        _with(hour_cos=_DROP, is_night=True),
        _with(is_night="1"),
        _with(merchant_gas="x"),
        '{"amount_log": 1',
        "[1, 2]",
        "",
        _with(card_age_days="abc", amount_log="abc"),
    ]
    got = [r["reason"] for r in sc.validate_requests(_req(spark, bodies)).orderBy("request_id").collect()]
    order = sorted(range(len(bodies)), key=lambda i: f"r{i}")
    by_index = dict(zip(order, got))
    assert by_index[0] is None and by_index[1] is None
    assert by_index[2] == "invalid:txn_count_last_hour"
    assert by_index[3] == "invalid:amount_log"
    assert by_index[4] == "missing:hour_cos"
    assert by_index[5] is None
    assert by_index[6] == "invalid:merchant_gas"
    assert by_index[7] == by_index[8] == by_index[9] == "malformed_json"
    assert by_index[10] == "invalid:amount_log"


def test_lenient_endpoint_defaults_absent_fields(spark):
    out = sc.validate_requests(_req(spark, [_with(hour_cos=_DROP, card_age_days=_DROP)], "/invocations")).first()
    assert out["valid"] and out["hour_cos"] == 0.0 and out["card_age_days"] == 0 and out["merchant_gas"] == 0


def test_align_features_types(spark):
    out = sc.align_features(_req(spark, [_with(amount_log=1.5, hour_sin="0.5", extra="x" * 20000, merchant_gas=1)])).first()
    assert out["hour_sin"] is None and out["merchant_gas"] == 1.0 and out["merchant_travel"] == 0.0
    assert out["amount_log"] == 1.5


def test_variant_split_and_zero_weight(spark):
    ids = spark.range(20000).select(F.md5(F.col("id").cast("string")).alias("request_id"))
    share = ids.select(F.avg((sc.variant_of(F.col("request_id")) == "canary").cast("double"))).first()[0]
    assert abs(share - 0.2) <= 4 * (0.16 / 20000) ** 0.5
    none = ids.where(sc.variant_of(F.col("request_id"), {"stable": 100, "canary": 0}) == "canary").count()
    assert none == 0


def test_fixed_model_flags_at_one_half(spark):
    row = spark.createDataFrame([(10.0, 0, 0.0, 0, 0, 0, 0)], "amount_log double, txn_count_last_hour int, distance_from_home_km double, is_night int, new_card int, merchant_online int, merchant_electronics int")
    p = row.select(sc.fixed_model_probability().alias("p")).first()["p"]
    assert p == pytest.approx(0.5)


def test_variant_share_on_the_request_table(spark, medium):
    from scorewatch.plans import scoring

    rows = scoring.assign_variant(spark, medium).collect()
    n = len(rows)
    assert n == len({r["request_id"] for r in rows})
    share = sum(r["variant"] == "canary" for r in rows) / n
    assert abs(share - 0.2) <= 4 * (0.16 / n) ** 0.5
    assert {r["variant"] for r in rows} <= {"stable", "canary"}


@pytest.mark.parametrize("body", ["{good} trailing", "{good}{good}", "{good},{good}", "{good}]", "{good}}", "{good}]}", "{'amount_log': 1}", "null", None])
def test_only_one_whole_json_object_is_accepted(spark, body):
    # Deliberately malformed bodies, made up for the test.
    text = body and body.replace("{good}", json.dumps(GOOD))
    assert sc.validate_requests(_req(spark, [text])).first()["reason"] == "malformed_json"
