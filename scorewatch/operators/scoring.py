"""Scoring requests: validation against the request model, alignment, routing and prediction rows.

The same column expressions serve batch tables and streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewatch.functions import requests as rq
from scorewatch.schemas import MERCHANTS, MODEL_INPUTS

# Required fields of a scoring request, in the order they are checked.
REQUIRED_NUMBERS = ["amount_log", "hour_sin", "hour_cos", "distance_from_home_km"]
REQUIRED_INTEGERS = ["is_night", "txn_count_last_hour", "high_velocity", "far_from_home", "card_age_days", "new_card"]
OPTIONAL_INTEGERS = [f"merchant_{m}" for m in MERCHANTS]
LENIENT_ENDPOINT = "/invocations"

DEFAULT_WEIGHTS = {"stable": 80, "canary": 20}

# The fixed linear fraud model: intercept and weights of its inputs.
FIXED_MODEL_INTERCEPT = -8.0
FIXED_MODEL_WEIGHTS = {
    "amount_log": 0.8,
    "txn_count_last_hour": 0.7,
    "distance_from_home_km": 0.003,
    "is_night": 0.9,
    "new_card": 1.2,
    "merchant_online": 0.5,
    "merchant_electronics": 0.4,
}

RETENTION_SECONDS = 30 * 24 * 3600


def _numeric_text(text: Column) -> Column:
    """The double value of JSON text that is a plain decimal number, else null."""
    t = F.trim(text)
    return F.when(t.rlike(rq.NUMERIC_TEXT), t.try_cast("double"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add `valid`, `reason` and the 16 typed inputs (null on refused rows).

    The body must be a JSON object ('malformed_json').  Numbers accept a JSON
    number or numeric text; integers also need an integral value.  Null,
    booleans, other text, arrays and objects are refused.  The first failing
    field, in check order, gives 'missing:FIELD' or 'invalid:FIELD'; on the
    lenient endpoint an absent field is 0, and optional merchant flags are 0
    when absent everywhere.

    The body is parsed once into a struct of the fields as JSON text (numbers
    and strings both become their text, which is all the lenient rules need)
    and once for its key list, which tells an absent key from a JSON null.
    Every check is a plain column expression.
    """
    names = REQUIRED_NUMBERS + REQUIRED_INTEGERS + OPTIONAL_INTEGERS
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    parsed = requests.select(
        "*",
        F.when(rq.is_strict_object(F.col("body")), F.json_object_keys(F.col("body"))).alias("_keys"),
        F.from_json(F.col("body"), text_schema).alias("_f"),
    )
    numbers = parsed.select(
        "*",
        *[F.array_contains(F.col("_keys"), F.lit(n)).alias(f"_p_{n}") for n in names],
        *[_numeric_text(F.col("_f").getField(n)).alias(f"_n_{n}") for n in names],
    )
    lenient = F.col("endpoint") == LENIENT_ENDPOINT
    checks: list[tuple[Column, str]] = [(F.col("_keys").isNull(), "malformed_json")]
    values: dict[str, Column] = {}
    for name in names:
        present = F.col(f"_p_{name}")
        number = F.col(f"_n_{name}")
        if name in REQUIRED_NUMBERS:
            good = number.isNotNull()
        else:
            good = number.isNotNull() & (number == F.floor(number)) & (F.abs(number) < F.lit(2.0**31))
        if name not in OPTIONAL_INTEGERS:
            checks.append((~present & ~lenient, f"missing:{name}"))
        checks.append((present & ~F.coalesce(good, F.lit(False)), f"invalid:{name}"))
        values[name] = F.when(~present, F.lit(0.0)).otherwise(number)
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    out = numbers.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    cols = [
        F.when(F.col("valid"), values[c]).cast("double" if c in REQUIRED_NUMBERS else "int").alias(c) for c in MODEL_INPUTS
    ]
    return out.select(*requests.columns, "valid", "reason", *cols)


def align_features(requests: DataFrame, inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Rows whose body is a JSON object, with the model inputs in model order as doubles.

    A JSON number is taken as is, an absent key is 0.0, any other JSON type
    is null; keys outside the inputs are dropped.
    """
    parsed = requests.withColumn(
        "_fields", F.try_variant_get(rq.parse_object(F.col("body")), "$", "map<string,variant>")
    ).where(F.col("_fields").isNotNull())

    def take(n: Column) -> Column:
        v = F.try_element_at(F.col("_fields"), n)
        return F.when(v.isNull(), F.lit(0.0)).otherwise(rq.strict_number(v))

    values = F.transform(F.array(*[F.lit(n) for n in inputs]), take)
    with_values = parsed.withColumn("_vals", values)
    cols = [F.element_at("_vals", i + 1).alias(n) for i, n in enumerate(inputs)]
    return with_values.select(*[c for c in requests.columns if c != "body"], *cols)


def variant_of(key: Column, weights: dict[str, int] | None = None) -> Column:
    """Route a request by a hash of its id against cumulative integer weights.

    The variant depends on the id alone, so retries and reruns agree.
    """
    weights = weights or DEFAULT_WEIGHTS
    total = sum(weights.values())
    bucket = F.pmod(F.xxhash64(key), F.lit(total))
    expr = F.lit(None).cast("string")
    upper = total
    for name, w in reversed(list(weights.items())):
        lower = upper - w
        if w > 0:
            expr = F.when((bucket >= lower) & (bucket < upper), F.lit(name)).otherwise(expr)
        upper = lower
    return expr


def fixed_model_probability() -> Column:
    """Probability of the fixed linear fraud model over typed inputs."""
    z = F.lit(FIXED_MODEL_INTERCEPT)
    for name, w in FIXED_MODEL_WEIGHTS.items():
        z = z + F.lit(w) * F.col(name).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def prediction_id(*cols: Column) -> Column:
    """A UUID-shaped id derived from what tells a request from all others, so a replay gives the same id."""
    h = F.md5(F.concat_ws("\u0001", *[c.cast("string") for c in cols]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12))


def prediction_rows(scored: DataFrame, prob_col: str = "_p") -> DataFrame:
    """Prediction-log rows for scored valid requests (ts is the receive time; `request_place` is unique per request)."""
    ts = F.col("received_at")
    return scored.select(
        prediction_id(F.col("request_id"), F.col("request_place")).alias("prediction_id"),
        "request_id",
        ts.alias("ts"),
        (F.unix_seconds(ts) + F.lit(RETENTION_SECONDS)).alias("expires_at"),
        F.round(F.col(prob_col), 6).alias("fraud_probability"),
        (F.col(prob_col) >= 0.5).alias("is_fraud"),
        "variant",
        F.to_date(ts).alias("log_date"),
        *MODEL_INPUTS,
    )
