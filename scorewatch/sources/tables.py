"""Reading and writing the library's tables.

Tables are Parquet, one folder or file per table, read with their declared
schema so that a drifting upstream file cannot change column types.  Raw
transactions can also travel as headed CSV; the CSV options here are chosen
so that a write followed by a read gives back every value exactly (nulls,
empty strings, NaN, quotes, tabs, newlines and surrounding spaces).
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewatch.schemas import FEATURES, TABLES
from scorewatch.sources import files


def table_path(root: str, name: str) -> str:
    """Location of table `name` under `root`: `<name>.parquet` if present, else `<name>`."""
    candidate = os.path.join(root, f"{name}.parquet")
    if files.exists(candidate):
        return candidate
    return os.path.join(root, name)


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns with the declared types (timestamp zones kept)."""
    cols = []
    present = set(df.columns)
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the library's tables from folder `root` with its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    schema = TABLES.get(name)
    return _conform(df, schema) if schema is not None else df


# CSV options that make a write/read pair lossless: quoted empty strings stay
# empty strings, unquoted empty fields are nulls, white space is kept, and
# embedded quotes and newlines are escaped RFC-4180 style.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "multiLine": "true",
    "quoteAll": "false",
    "mode": "FAILFAST",
}


def write_csv_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write `df` as headed CSV (no index column) into folder `path`."""
    (
        df.write.mode(mode)
        .options(**{k: v for k, v in _CSV_OPTIONS.items() if k not in ("multiLine", "mode")})
        .option("emptyValue", '""')
        .csv(path)
    )


# Read-side token for a quoted empty field; it cannot occur in text, and is
# turned back into the empty string after parsing.
_EMPTY_TOKEN = "\u0000"


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, infer: bool = False) -> DataFrame:
    """Read every CSV file of folder `path` with the declared `schema`.

    An unquoted empty field is null and a quoted one (``""``) the empty
    string.  `infer=True` switches to header-driven type inference, for
    ad-hoc files whose layout is not declared.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option("emptyValue", _EMPTY_TOKEN)
    df = reader.option("inferSchema", "true").csv(path) if infer else reader.schema(schema).csv(path)
    fixes = {
        f.name: F.when(F.col(f.name) == F.lit(_EMPTY_TOKEN), F.lit("")).otherwise(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return df.withColumns(fixes)


SNAPSHOT_PREFIX = "snapshot="


def new_snapshot(path: str) -> str:
    """A new snapshot folder under table folder `path`; names sort by creation time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return os.path.join(path, f"{SNAPSHOT_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}")


def latest_snapshot(path: str) -> str:
    """The newest finished snapshot folder of table folder `path`, or `path` itself when it has none."""
    for name in sorted(files.list_names(path), reverse=True):
        if name.startswith(SNAPSHOT_PREFIX) and files.exists(os.path.join(path, name, "_SUCCESS")):
            return os.path.join(path, name)
    return path


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a features table: Parquet when the path ends in .parquet or holds Parquet parts, else CSV.

    A table folder written by `write_features` is read at its newest
    snapshot.  Every file of the folder is read, not only the first.
    """
    path = latest_snapshot(path)
    if path.endswith(".csv"):
        return read_csv_table(spark, path, FEATURES)
    if path.endswith(".parquet") or not files.is_dir(path) or any(f.endswith(".parquet") for f in files.list_names(path)):
        return spark.read.parquet(path)
    return read_csv_table(spark, path, FEATURES)


def write_features(df: DataFrame, path: str) -> str:
    """Write a features table as Parquet; the new snapshot replaces the previous output for readers.

    Earlier snapshots are left in place (nothing is deleted); returns the new
    snapshot folder.
    """
    snapshot = new_snapshot(path)
    df.write.parquet(snapshot)
    return snapshot


def register_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Expose `df` to ad-hoc SQL as view `name` (schema taken from the data)."""
    df.createOrReplaceTempView(name)
    return spark.table(name)
