"""Tables that jobs read, and tables that they write to cut long plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.session import scratch_dir

#: Small tables are broadcast up to this many rows; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a new folder under the shared folder, and read back.

    Later steps start from the files, so a lost executor costs no step before them.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def narrow_side(df: DataFrame) -> DataFrame:
    """A stored table of a few numbers per row, marked for broadcast when it is counted to be small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
