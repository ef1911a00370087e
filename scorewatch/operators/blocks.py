"""Training rows as blocks: NumPy arrays of many rows, spread evenly over the cores.

A fit that passes over its rows hundreds of times reads them much faster from blocks than row by row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a full block, and the rows from which a core gets a further partition.
BLOCK_ROWS, PARTITION_ROWS = 32_768, 4_000_000


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One binary value per block: the columns one after the other, as 32-bit floats."""
    parts: list[np.ndarray] = []

    def taken() -> pa.RecordBatch:
        block = np.concatenate(parts, axis=1).tobytes()
        parts.clear()
        return pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            columns = batch.slice(at, BLOCK_ROWS).columns
            parts.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.float32) for c in columns]))
            if sum(p.shape[1] for p in parts) >= BLOCK_ROWS:
                yield taken()
    if parts:
        yield taken()


def row_blocks(rows: DataFrame, inputs: Sequence[str], label_col: str) -> tuple[RDD, int]:
    """Blocks of `rows`, each an array with a line per input and last the label (1 or 0), and the number of rows."""
    n = rows.count()
    if not n:
        raise ValueError("no training rows")
    cores = rows.sparkSession.sparkContext.defaultParallelism
    partitions = min(cores * (n // (cores * PARTITION_ROWS) + 1), n // BLOCK_ROWS + 1)
    label = (F.col(label_col) == 1).cast("double")
    packed = rows.select(*[F.col(c).cast("double") for c in inputs], label.alias("_label")).mapInArrow(_joined, "block binary")
    lines = len(inputs) + 1
    keyed = packed.rdd.mapPartitionsWithIndex(lambda i, found: ((i + k, bytes(r[0])) for k, r in enumerate(found)))
    return keyed.partitionBy(partitions, int).values().map(lambda b: np.frombuffer(b, np.float32).reshape(lines, -1)), n
