"""Offline feature store: an append-only record history and its latest-per-id view.

Records carry their event time as ISO-8601 text; only text with a `Z` or
`+hh:mm` offset and up to six fraction digits counts as a time.  The latest
record per id is picked with a `max_by` aggregate, which combines partial
results before the shuffle, so an id with many versions never has to sit in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewatch.sources import tables

ISO_8601 = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"

RECORD_FEATURES = [
    "amount_log",
    "hour_sin",
    "hour_cos",
    "txn_count_last_hour",
    "distance_from_home_km",
    "card_age_days",
]


def parse_event_time(text: Column) -> Column:
    """The UTC timestamp of ISO-8601 text with an explicit offset, else null."""
    return F.when(text.rlike(ISO_8601), text.try_cast("timestamp"))


def latest_per_id(records: DataFrame, key: str = "transaction_id", time_col: str = "event_time") -> DataFrame:
    """Newest record per key (by parsed event time) and the number of parsed versions.

    Rows whose time is null or does not parse are left out.  A newer record
    wins even when its features are null.
    """
    feats = [c for c in RECORD_FEATURES if c in records.columns]
    parsed = records.select(key, parse_event_time(F.col(time_col)).alias("_t"), *feats).where(F.col("_t").isNotNull())
    agg = parsed.groupBy(key).agg(
        F.max("_t").alias("event_time"),
        F.max_by(F.struct(*feats), F.col("_t")).alias("_r"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return agg.select(key, "event_time", *[F.col(f"_r.{c}").alias(c) for c in feats], F.col("n_versions").cast("long"))


def serving_skew(requests: DataFrame, records: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Per feature, how often requests carried another value than the store held for their transaction at that moment.

    `requests` has transaction_id, received_at and the features.  The newest record at or before received_at counts,
    also where its value is missing; of records with one time, the greatest value.  Each transaction is split by hour:
    the record is looked for within the request's hour, and else the last one of an earlier hour is carried over, so a
    busy transaction never sits in one task.
    """
    hour = F.date_trunc("hour", "at").alias("hour")
    value = {c: F.col(c).cast("double") for c in RECORD_FEATURES}
    timed = records.withColumn("at", parse_event_time(F.col("event_time"))).where("at is not null and transaction_id is not null")
    stored = timed.groupBy("transaction_id", "at").agg(*[F.max(F.when(~F.isnan(v), v)).alias(c) for c, v in value.items()])
    stored = stored.select("transaction_id", "at", hour, F.struct(*RECORD_FEATURES).alias("stored"))
    served = requests.withColumn("at", F.col("received_at")).select(
        "transaction_id", "at", hour, F.struct(*[v.alias(c) for c, v in value.items()]).alias("served"))
    events = stored.unionByName(served, allowMissingColumns=True)
    so_far = Window.partitionBy("transaction_id", "hour").orderBy("at", F.col("served").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    in_hour = events.withColumn("found", F.last("stored", ignorenulls=True).over(so_far)).where("served is not null")
    newest = F.max_by("stored", F.when(F.col("stored").isNotNull(), F.col("at"))).alias("newest")
    earlier = Window.partitionBy("transaction_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("transaction_id", "hour").agg(newest)
    carried = hours.select("transaction_id", "hour", F.last("newest", ignorenulls=True).over(earlier).alias("carried"))
    pairs = in_hour.join(carried, ["transaction_id", "hour"]).select("served", F.coalesce("found", "carried").alias("held"))
    apart = {c: F.abs(F.col(f"served.{c}") - F.col(f"held.{c}")) for c in RECORD_FEATURES}
    totals = pairs.agg(F.count("*").alias("n_requests"), *[
        F.struct(F.lit(c).alias("feature"), F.count(d).alias("n_compared"), F.count_if(d > tolerance).alias("n_different"),
                 F.avg(d).alias("mean_abs_difference")).alias(c)
        for c, d in apart.items()
    ])
    rows = totals.select("n_requests", F.inline(F.array(*RECORD_FEATURES)))
    return rows.select("feature", "n_requests", "n_compared", "n_different", "mean_abs_difference")


def append_history(records: DataFrame, history_path: str) -> None:
    """Append incoming records to the offline history; earlier files are never rewritten."""
    records.write.mode("append").parquet(history_path)


def publish_latest(spark: SparkSession, history_path: str, latest_path: str) -> str:
    """Publish the latest-per-id table of the whole history as a new snapshot of `latest_path`.

    Readers take the newest snapshot; the history is only read, never rewritten.
    """
    snapshot = tables.new_snapshot(latest_path)
    latest_per_id(spark.read.parquet(history_path)).write.parquet(snapshot)
    return snapshot
