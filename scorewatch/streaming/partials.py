"""Counts that grow batch by batch, kept as finished partial results and merged so that few of them are read.

Every micro-batch adds one part.  Each `MERGED` parts in a row are also summed into one part of the next level, and so
on: after n batches a reader opens at most `MERGED` parts on each of about log n levels.  Nothing is rewritten or removed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.sources import files

#: Parts that are summed into one of the next level.
MERGED = 16


def sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per combination of `keys`, with the sums of all other columns."""
    return counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts.columns if c not in keys])


def _finished(folder: str, level: int, part: int) -> str | None:
    """The part's first attempt that was written to its end; one that was interrupted has no marker."""
    path = os.path.join(folder, f"level={level}", f"part={part}")
    attempts = (os.path.join(path, name) for name in sorted(files.list_names(path)))
    return next((a for a in attempts if files.exists(os.path.join(a, "_SUCCESS"))), None)


def _numbers(folder: str) -> list[int]:
    return sorted(int(name.partition("=")[2]) for name in files.list_names(folder) if "=" in name)


def _write(counts: DataFrame, folder: str, level: int, part: int) -> None:
    counts.write.parquet(os.path.join(folder, f"level={level}", f"part={part}", f"attempt={uuid.uuid4().hex}"))


def add_counts(counts: DataFrame, folder: str, keys: Sequence[str], batch_id: int) -> None:
    """Adds a micro-batch's counts.  A batch that is replayed adds nothing twice, and goes on where it was stopped."""
    if not _finished(folder, 0, batch_id):
        _write(counts, folder, 0, batch_id)
    level, part = 0, batch_id
    while (part + 1) % MERGED == 0:
        below = [_finished(folder, level, p) for p in range(part + 1 - MERGED, part + 1)]
        level, part = level + 1, part // MERGED
        if not _finished(folder, level, part):
            merged = counts.sparkSession.read.parquet(*[path for path in below if path])
            _write(sum_counts(merged, keys), folder, level, part)


def finished_parts(folder: str) -> list[str]:
    """The fewest finished parts that together hold every batch once."""
    paths, first = [], 0
    for level in reversed(_numbers(folder)):
        size = MERGED**level
        for part in _numbers(os.path.join(folder, f"level={level}")):
            if part * size < first:
                continue
            path = _finished(folder, level, part)
            if not path:
                break
            paths.append(path)
            first = (part + 1) * size
    return paths


def read_counts(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame | None:
    """The sums over all batches, or None before the first one."""
    paths = finished_parts(folder)
    return sum_counts(spark.read.parquet(*paths), keys) if paths else None
