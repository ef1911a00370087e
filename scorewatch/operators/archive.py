"""Long-term archive of metric samples: one row per series and hour, kept after the samples expire."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewatch.operators.predictions import window_start
from scorewatch.operators.timeseries import SERIES_KEYS
from scorewatch.sources import files

SERIES = ["name", *SERIES_KEYS]
KEY = [*SERIES, "hour_start"]
VALUES = ["n_samples", "min_value", "max_value", "mean_value", "last_value", "increase"]


def hourly(samples: DataFrame) -> DataFrame:
    """Count, range, mean and last value per series and UTC hour, and for counters the increase, corrected for restarts.

    Repeated samples count once with the larger value; NaN is left out.  The step from one hour to the next is added
    from the hourly rows, so samples are shuffled once and a series never has to fit into one task.
    """
    clean = samples.where(F.col("value").isNotNull() & ~F.isnan("value")).withColumn("hour_start", window_start(F.col("ts"), 3600))
    single = clean.repartition(*KEY).groupBy(*KEY, "ts").agg(F.max("value").alias("value"))

    def step(value: str, before: str) -> Column:
        rise = F.col(value) - F.col(before)
        return F.when(F.col(before).isNull(), 0.0).when(rise < 0, F.col(value)).otherwise(rise)

    steps = single.withColumn("before", F.lag("value").over(Window.partitionBy(*KEY).orderBy("ts")))
    hours = steps.groupBy(*KEY).agg(
        F.count("*").alias("n_samples"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.max_by("value", "ts").alias("last_value"),
        F.min_by("value", "ts").alias("first_value"),
        F.sum(step("value", "before")).alias("within"),
    )
    hours = hours.withColumn("before", F.lag("last_value").over(Window.partitionBy(*SERIES).orderBy("hour_start")))
    counter = F.col("name").endswith("_total") | F.col("name").endswith("_bucket")
    return hours.withColumn("increase", F.when(counter, F.col("within") + step("first_value", "before"))).select(*KEY, *VALUES)


def append_hours(hours: DataFrame, path: str) -> None:
    """Append the hours that the archive at `path` lacks, or holds with fewer samples.

    So late samples correct their hour, while an hour whose samples have partly expired keeps its fuller row.
    """
    if files.has_data(path):
        known = read_hours(hours.sparkSession, path).select(*[F.col(c).alias(f"known_{c}") for c in [*KEY, "n_samples"]])
        same = F.col("known_n_samples") >= F.col("n_samples")
        for c in KEY:
            same = same & F.col(c).eqNullSafe(F.col(f"known_{c}"))
        hours = hours.join(known, same, "left_anti")
    hours.write.mode("append").parquet(path)


def read_hours(spark: SparkSession, path: str) -> DataFrame:
    """The archive at `path`: of each series and hour, the row with most samples."""
    newest = F.max_by(F.struct(*VALUES), "n_samples").alias("row")
    return spark.read.parquet(path).groupBy(*KEY).agg(newest).select(*KEY, "row.*")
