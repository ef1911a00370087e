"""Datasets stored by UTC day, whose days can be replaced while jobs read them.

Rows lie in `rows/batch=<id>/day=<day>/`.  A journal of numbered snapshots names the folders that make up the dataset.
A change first writes new folders and then one snapshot, so a job that stops in between leaves the dataset as it was.
Folders that no snapshot names any longer are listed by `unused` for the storage's own clean-up; nothing is deleted here.
One job at a time may change a dataset.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewatch.sources import files

_SNAPSHOT = "schema string, folders array<struct<day: date, folder: string>>"


class DailyDataset:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _newest(self) -> int:
        """Number of the newest finished snapshot, 0 when there is none."""
        found = sorted((int(n) for n in files.list_names(f"{self.path}/journal") if n.isdigit()), reverse=True)
        return next((n for n in found if files.exists(f"{self.path}/journal/{n:010d}/_SUCCESS")), 0)

    def _state(self) -> tuple[T.StructType | None, list[tuple[dt.date, str]]]:
        newest = self._newest()
        if not newest:
            return None, []
        row = self.spark.read.schema(_SNAPSHOT).parquet(f"{self.path}/journal/{newest:010d}").first()
        return T.StructType.fromJson(json.loads(row["schema"])), [tuple(f) for f in row["folders"]]

    def _commit(self, schema: T.StructType, folders: list[tuple[dt.date, str]]) -> None:
        # An unfinished snapshot keeps its number, so the next one is above all of them.
        numbers = [int(n) for n in files.list_names(f"{self.path}/journal") if n.isdigit()]
        snapshot = self.spark.createDataFrame([(schema.json(), sorted(folders))], _SNAPSHOT)
        snapshot.coalesce(1).write.parquet(f"{self.path}/journal/{max(numbers, default=0) + 1:010d}")

    def _write(self, rows: DataFrame) -> list[tuple[dt.date, str]]:
        batch = f"batch={uuid.uuid4().hex}"
        rows.hint("rebalance", "day").write.partitionBy("day").parquet(f"{self.path}/rows/{batch}")
        days = [n for n in files.list_names(f"{self.path}/rows/{batch}") if n.startswith("day=")]
        return [(dt.date.fromisoformat(n[4:]), f"{batch}/{n}") for n in days]

    def append(self, rows: DataFrame, day: Column) -> None:
        """Adds `rows` under their `day`, a date without nulls."""
        schema, folders = self._state()
        self._commit(schema or rows.schema, folders + self._write(rows.withColumn("day", day)))

    def read(self, days: list[dt.date] | None = None) -> DataFrame:
        """The rows of `days`, or all, with their `day`."""
        schema, folders = self._state()
        if schema is None:
            raise FileNotFoundError(f"no dataset in {self.path}")
        schema = T.StructType([*schema.fields, T.StructField("day", T.DateType())])
        paths = [f"{self.path}/rows/{folder}" for day, folder in folders if days is None or day in days]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/rows").parquet(*paths).select(*schema.names)

    def replace(self, days: list[dt.date], rows: DataFrame | None) -> None:
        """Puts `rows`, which have a `day`, in the place of all rows of `days`; None empties these days."""
        schema, folders = self._state()
        written = self._write(rows) if rows is not None else []
        self._commit(schema, [f for f in folders if f[0] not in days] + written)

    def unused(self) -> list[str]:
        """Folders with rows that are no longer part of the dataset.  Jobs that began before the last change may still read them."""
        used = {folder for _, folder in self._state()[1]}
        batches = [b for b in files.list_names(f"{self.path}/rows") if b.startswith("batch=")]
        found = [f"{b}/{d}" for b in batches for d in files.list_names(f"{self.path}/rows/{b}") if d.startswith("day=")]
        return [f"{self.path}/rows/{folder}" for folder in found if folder not in used]
