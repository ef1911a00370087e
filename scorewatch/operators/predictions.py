"""Operators over the prediction log: dedup, look-back, retention, score panels, canary comparison."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FLAG_THRESHOLD = 0.5
RETENTION_SECONDS = 30 * 24 * 3600

# Upper bounds of the model-score histogram buckets (the last is +Inf).
SCORE_BUCKETS = [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, float("inf")]


def unique_predictions(log: DataFrame, key: str = "prediction_id") -> DataFrame:
    """One row per prediction id; repeated ids are copies, so any one is kept.

    The dedup is a hash aggregate with a map-side combine, so heavy copies
    collapse before the shuffle.
    """
    return log.dropDuplicates([key])


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of `seconds` holding `ts`."""
    micros = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros)) * F.lit(micros))


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def to_micros(t: dt.datetime | int) -> int:
    """Epoch microseconds of `t`; a naive datetime is read as UTC."""
    if isinstance(t, int):
        return t
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_micros(us: int) -> dt.datetime:
    """Aware UTC datetime of epoch microseconds (exact)."""
    return EPOCH + dt.timedelta(microseconds=us)


def time_grid(spark: SparkSession, first: dt.datetime | int, last: dt.datetime | int, step_seconds: int, name: str) -> DataFrame:
    """Every step from `first` to `last` inclusive; its size depends on the time span, not the data."""
    a, b = to_micros(first), to_micros(last)
    step = step_seconds * 1_000_000
    return spark.range(0, (b - a) // step + 1).select(
        F.timestamp_micros(F.lit(a) + F.col("id") * F.lit(step)).alias(name)
    )


def recent(log: DataFrame, as_of: dt.datetime | int, lookback_hours: float, ts_col: str = "ts") -> DataFrame:
    """Rows with as_of - look-back <= ts <= as_of; both ends included.

    The bounds are literals, so the range reaches the Parquet scan as a pushed
    filter.  Rows count however late they were logged.
    """
    end = from_micros(to_micros(as_of))
    start = end - dt.timedelta(hours=lookback_hours)
    ts = F.col(ts_col)
    return log.where((ts >= F.lit(start)) & (ts <= F.lit(end)))


def retained(log: DataFrame, as_of: dt.datetime | int) -> DataFrame:
    """Rows whose expiry (epoch seconds) is at or after `as_of`."""
    cutoff = to_micros(as_of) // 1_000_000
    return log.where(F.col("expires_at") >= F.lit(cutoff))


def score_histogram(predictions: DataFrame, bounds: list[float] | None = None) -> DataFrame:
    """Cumulative counts of scores at or below each bound, with the score sum on every row."""
    bounds = bounds or SCORE_BUCKETS
    p = F.col("fraud_probability")
    agg = predictions.agg(
        *[F.count_if(p <= F.lit(b)).alias(f"_le{i}") for i, b in enumerate(bounds)],
        F.sum(p).alias("score_sum"),
    )
    pairs = F.array(*[F.struct(F.lit(b).alias("le"), F.col(f"_le{i}").alias("cumulative_count")) for i, b in enumerate(bounds)])
    return agg.select(F.inline(pairs), "score_sum").select(
        F.col("le").cast("double"), F.col("cumulative_count").cast("long"), "score_sum"
    )


def flagged_count(predictions: DataFrame, threshold: float = FLAG_THRESHOLD) -> DataFrame:
    """Predictions and flagged predictions (probability >= threshold) per UTC day."""
    return predictions.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_predictions"),
        F.count_if(F.col("fraud_probability") >= threshold).alias("n_flagged"),
    )


def canary_comparison(predictions: DataFrame, threshold: float = FLAG_THRESHOLD) -> DataFrame:
    """Traffic, flagged rate and mean score per UTC day and variant (null variant is 'unknown')."""
    agg = predictions.groupBy(
        F.to_date("ts").alias("day"), F.coalesce(F.col("variant"), F.lit("unknown")).alias("variant")
    ).agg(
        F.count(F.lit(1)).alias("n_predictions"),
        F.count_if(F.col("fraud_probability") >= threshold).alias("n_flagged"),
        F.avg("fraud_probability").alias("mean_probability"),
    )
    return agg.select(
        "day",
        "variant",
        "n_predictions",
        "n_flagged",
        (F.col("n_flagged") / F.col("n_predictions")).alias("flagged_rate"),
        "mean_probability",
    )
