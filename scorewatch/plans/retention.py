"""Expiry of stored logs: predictions, metric samples and container logs, each after its own time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.session import use_utc
from scorewatch.sources.daily import DailyDataset

METRIC_DAYS, LOG_DAYS = 15, 14
DEFAULT_AS_OF = dt.datetime(2026, 12, 8, 12, tzinfo=dt.timezone.utc)


def expire(dataset: DailyDataset, keep: Column, key: str | None = None) -> list[tuple[dt.date, int, int]]:
    """Removes the rows for which `keep` is false, and returns (day, rows before, rows kept) for each day that had rows.

    With `key`, rows that repeat it count as one.  The counts read only the columns that `keep` and `key` name.  Only days
    that lose some of their rows are written again.  The change takes effect at once, at the end.
    """
    kept = F.coalesce(keep, F.lit(True))
    rows = dataset.read()
    counted = rows.select("day", kept.alias("kept"), *([key] if key else []))
    counts = (counted.distinct() if key else counted).groupBy("day").agg(F.count("*"), F.count_if("kept"))
    found = sorted(tuple(r) for r in counts.collect())  # one row for each day
    losing = [day for day, before, left in found if left < before]
    partly = [day for day, before, left in found if 0 < left < before]
    if losing:
        dataset.replace(losing, dataset.read(partly).where(kept) if partly else None)
    return found


def retention_sweep(spark: SparkSession, predictions: DailyDataset, metrics: DailyDataset, logs: DailyDataset, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Expires all three logs as of `as_of`: predictions by expires_at, metrics after 15 days, container logs after 14.

    One row per dataset and day that held rows.  Each dataset changes on its own, so after a stop a new run finishes
    what is left.
    """
    use_utc(spark)

    def since(days: int) -> Column:
        return F.col("ts") >= F.lit(as_of - dt.timedelta(days=days))

    rules = {
        "predictions": (predictions, F.col("expires_at") >= int(as_of.timestamp()), "prediction_id"),
        "metrics": (metrics, since(METRIC_DAYS), None),
        "logs": (logs, since(LOG_DAYS), None),
    }
    rows = [(name, *day) for name, rule in rules.items() for day in expire(*rule)]
    return spark.createDataFrame(rows, "dataset string, day date, rows_before long, rows_kept long")
