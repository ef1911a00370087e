"""Token-id files: canonical Huffman codes of limited length, in blocks that decode on their own.

A folder `codes` holds the code length of each id, and `blocks` the coded documents in ascending order of their ids.
Both are Parquet, so any store that Spark writes to will do.  Each block holds whole documents and, every `STRIDE` ids,
the bit where the next one starts.  The decoder follows all these strides at once, by one table lookup per id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewatch.llm.tokens import encoder_for, shared_tokenizer
from scorewatch.session import scratch_dir

#: Bits of the longest code; 2^LONGEST must be at least the number of ids in use.
LONGEST = 18
BLOCK, STRIDE = 1 << 19, 512

_BLOCKS = pa.schema([
    ("shard", pa.int32()), ("before", pa.int64()), ("total", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())), ("strides", pa.list_(pa.int64())), ("payload", pa.binary()),
])


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """The length of each id's code in the shortest prefix code without codes over `longest` bits; 0 for unused ids.

    Package-merge: each round pairs the cheapest items of the last one and merges them with the ids.
    """
    used = np.flatnonzero(counts)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids don't fit codes of {longest} bits")
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    by_count = used[np.argsort(counts[used], kind="stable")]
    weights = counts[by_count].astype(np.float64)
    items, is_pair, paired = weights, np.zeros(len(weights), bool), []
    for _ in range(longest):
        paired.append(is_pair)
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([weights, pairs])
        order = np.argsort(merged, kind="stable")
        items, is_pair = merged[order], order >= len(weights)
    taken = 2 * len(used) - 2
    for pairs in reversed(paired):
        packages = int(pairs[:taken].sum())
        lengths[by_count[: taken - packages]] += 1
        taken = 2 * packages
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids in code order, and the code of each id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    longest = int(lengths.max(initial=1))
    spans = 1 << (longest - lengths[order])
    codes = np.zeros(len(lengths), np.int64)
    codes[order] = (np.cumsum(spans) - spans) >> (longest - lengths[order])
    return order, codes


class Coder:
    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        order, codes = canonical_codes(self.lengths)
        self.codes, self.width = codes.astype(np.uint64), int(self.lengths.max(initial=1))
        spans = 1 << (self.width - self.lengths[order])
        self.ids = np.zeros(1 << self.width, np.uint32)
        self.steps = np.zeros(1 << self.width, np.int64)
        self.ids[: spans.sum()] = np.repeat(order, spans)
        self.steps[: spans.sum()] = np.repeat(self.lengths[order], spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The packed bits, and the first bit of every stride."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        words = np.zeros(int(ends[-1] if len(ends) else 0) // 64 + 2, np.uint64)
        left, word = 64 - (starts & 63) - sizes, starts >> 6
        codes = self.codes[ids]
        over = np.flatnonzero(left < 0)
        high = codes << np.maximum(left, 0).astype(np.uint64)
        high[over] = codes[over] >> (-left[over]).astype(np.uint64)
        if len(ids):
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[firsts]] = np.bitwise_or.reduceat(high, firsts)
            words[word[over] + 1] |= codes[over] << (64 + left[over]).astype(np.uint64)
        return words.astype(">u8").tobytes(), starts[::STRIDE]

    def decode(self, payload: bytes, strides: np.ndarray, n: int) -> np.ndarray:
        data = np.frombuffer(payload + bytes(4), np.uint8).astype(np.uint32)
        # The 32 bits from each byte on.
        windows = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        out, at = np.zeros((STRIDE, len(strides)), "<u4"), strides.copy()
        last = n - STRIDE * (len(strides) - 1)
        for i in range(min(STRIDE, n)):
            if i == last:
                at = at[:-1]
            code = (windows[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.width)
            out[i, : len(at)] = self.ids[code]
            at = at + self.steps[code]
        return out.T.reshape(-1)[:n]


def _counts(blocks: DataFrame) -> np.ndarray:
    """How often each id occurs in the uncoded blocks, up to the largest one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for payload in batch.column(0):
                seen = np.bincount(np.frombuffer(payload.as_buffer(), "<u4"), minlength=len(total))
                seen[: len(total)] += total
                total = seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = blocks.select("payload").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"]
    return counts


def write_ids(docs: DataFrame, path: str, end_id: int = 0, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes the token ids of all documents, each followed by `end_id`, to the new folder `path`.

    Documents stand in ascending order of their ids, nulls first and equal ids by text.  Null texts count as empty.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    content = shared_tokenizer(spark, tokenizer)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = encoder_for(content.value), TaskContext.get().partitionId()
        end, before, held, size = np.array([end_id], "<u4").tobytes(), 0, [], 0

        def block() -> pa.RecordBatch:
            row = {"shard": shard, "before": before, "total": size, "doc_ids": [i for i, _ in held],
                   "doc_tokens": [len(x) // 4 for _, x in held], "strides": [], "payload": b"".join(x for _, x in held)}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCKS)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(text.as_py() for text in batch.column(1))):
                held.append((doc_id, ids + end))
                size += len(ids) // 4 + 1
                if size >= BLOCK:
                    yield block()
                    before, held, size = before + size, [], 0
        if held:
            yield block()

    # Texts are encoded once; the codes depend on the counts of all ids, so the blocks wait uncoded for them.
    schema = "shard int, before long, total long, doc_ids array<long>, doc_tokens array<long>, strides array<long>, payload binary"
    uncoded = scratch_dir(spark, "uncoded-ids")
    blocks = docs.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(gather, schema)
    blocks.write.option("compression", "zstd").parquet(uncoded)
    blocks = spark.read.schema(schema).parquet(uncoded)
    lengths = code_lengths(_counts(blocks))
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "id int, bits int").coalesce(1).write.parquet(f"{path}/codes")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(lengths)
        for batch in batches:
            for i in range(len(batch)):
                payload, strides = coder.encode(np.frombuffer(batch["payload"][i].as_buffer(), "<u4"))
                columns = [c.slice(i, 1) for c in batch.columns[:5]]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([strides], pa.list_(pa.int64())), pa.array([payload], pa.binary())], batch.schema.names)

    blocks.mapInArrow(code, schema).write.parquet(f"{path}/blocks")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens) from the files; start counts the ids of all documents before.

    `tokens` has little-endian 32-bit ids, with the end id.
    """
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(len(codes), np.int64)
    lengths[codes["id"]] = codes["bits"]
    blocks = spark.read.parquet(f"{path}/blocks")
    shards = blocks.groupBy("shard").agg(F.sum("total").alias("n"))
    first = F.sum("n").over(Window.partitionBy(F.lit(0)).orderBy("shard")) - F.col("n")
    blocks = blocks.join(F.broadcast(shards.select("shard", first.alias("first"))), "shard")  # one row per writing task

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(lengths)
        for batch in batches:
            for i in range(len(batch)):
                start, total, ids, sizes, strides, payload = (c[i].as_py() for c in batch.columns)
                tokens = coder.decode(payload, np.array(strides, np.int64), total)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()), pa.array(start + ends - sizes), pa.array(sizes, pa.int64()),
                    pa.array([tokens[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "tokens"])

    start = F.col("first") + F.col("before")
    return blocks.select(start, "total", "doc_ids", "doc_tokens", "strides", "payload").mapInArrow(
        run, "doc_id long, start long, n_tokens long, tokens binary")
