"""Declared schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw card transactions as the upstream export delivers them.
CARD_TXNS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("txn_count_last_hour", T.IntegerType()),
        T.StructField("distance_from_home_km", T.DoubleType()),
        T.StructField("card_age_days", T.IntegerType()),
        T.StructField("is_fraud", T.IntegerType()),
    ]
)

# The six merchant categories the model knows, in one-hot column order.
MERCHANTS = ["electronics", "gas", "grocery", "online", "restaurant", "travel"]

# Order in which the category report decodes the one-hot flags.
MERCHANT_DECODE_ORDER = ["grocery", "electronics", "travel", "gas", "restaurant", "online"]

# The 16 model inputs in model order.
MODEL_INPUTS = [
    "amount_log",
    "hour_sin",
    "hour_cos",
    "is_night",
    "txn_count_last_hour",
    "high_velocity",
    "distance_from_home_km",
    "far_from_home",
    "card_age_days",
    "new_card",
] + [f"merchant_{m}" for m in MERCHANTS]

# Inputs that are 0/1 flags or counts (integers); the rest are doubles.
INTEGER_INPUTS = {
    "is_night",
    "txn_count_last_hour",
    "high_velocity",
    "far_from_home",
    "card_age_days",
    "new_card",
} | {f"merchant_{m}" for m in MERCHANTS}

FEATURES = T.StructType(
    [T.StructField("transaction_id", T.StringType())]
    + [
        T.StructField(c, T.IntegerType() if c in INTEGER_INPUTS else T.DoubleType())
        for c in MODEL_INPUTS
    ]
    + [T.StructField("is_fraud", T.IntegerType())]
)

# Features whose distribution the drift check watches, in report order.
DRIFT_FEATURES = [
    "amount_log",
    "hour_sin",
    "hour_cos",
    "txn_count_last_hour",
    "distance_from_home_km",
    "card_age_days",
]

FEATURE_RECORDS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("amount_log", T.DoubleType()),
        T.StructField("hour_sin", T.DoubleType()),
        T.StructField("hour_cos", T.DoubleType()),
        T.StructField("txn_count_last_hour", T.LongType()),
        T.StructField("distance_from_home_km", T.DoubleType()),
        T.StructField("card_age_days", T.LongType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

PREDICTION_LOG = T.StructType(
    [
        T.StructField("prediction_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("expires_at", T.LongType()),
        T.StructField("fraud_probability", T.DoubleType()),
    ]
    + [
        T.StructField(c, T.IntegerType() if c in INTEGER_INPUTS else T.DoubleType())
        for c in MODEL_INPUTS
    ]
    + [
        T.StructField("variant", T.StringType()),
        T.StructField("log_date", T.DateType()),
    ]
)

CHARGEBACKS = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("prediction_id", T.StringType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("amount_usd", T.DecimalType(18, 2)),
    ]
)

TRAINING_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    ]
)

MODEL_REGISTRY = T.StructType(
    [
        T.StructField("model_group", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("status_at", T.TimestampType()),
        T.StructField("approval_status", T.StringType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("artifact_path", T.StringType()),
    ]
)

HTTP_REQUESTS = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("job", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("handler", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("duration_s", T.DoubleType()),
    ]
)

SERIES_LABELS = ["job", "instance", "handler", "method", "status", "namespace", "pod"]

METRIC_SAMPLES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
    + [T.StructField(c, T.StringType()) for c in SERIES_LABELS]
    + [T.StructField("le", T.DoubleType())]
)

SHOP_USERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)

SHOP_PRODUCTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price_usd", T.DecimalType(18, 2)),
        T.StructField("in_stock", T.BooleanType()),
    ]
)

ORDER_REQUESTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

TASK_CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

CONTAINER_LOGS = T.StructType(
    [
        T.StructField("namespace", T.StringType()),
        T.StructField("pod", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLES = {
    "card_txns": CARD_TXNS,
    "feature_records": FEATURE_RECORDS,
    "score_requests": SCORE_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "chargebacks": CHARGEBACKS,
    "training_runs": TRAINING_RUNS,
    "model_registry": MODEL_REGISTRY,
    "http_requests": HTTP_REQUESTS,
    "metric_samples": METRIC_SAMPLES,
    "shop_users": SHOP_USERS,
    "shop_products": SHOP_PRODUCTS,
    "order_requests": ORDER_REQUESTS,
    "task_changes": TASK_CHANGES,
}
