"""Near copies by the Jaccard similarity of word shingles, without comparing all pairs.

Each document is the set of its distinct shingles (runs of `width` words), ordered by a hash.  An index lists, for each
shingle, the sets that have it among their first positions; all later positions are skipped.  Linked sets share most of
these shingles.  A first index of FIRST positions therefore finds the few sets that have enough company at all, and a
second one, of these sets alone and with SECOND positions, finds who goes with whom.  There each set leaves out its most
common shingles, as many as it is sure to share besides one more, which skips the long lists of a family of variants.
For sets that the positions cover no linked pair is missed; for larger ones the chance is below 1e-9 for a pair at the
threshold (`spare`), and less above it.  Candidates are then checked on the whole sets, so no link is wrong.

Answers are shared between similar sets.  First each set is compared only with the most typical set of each of its lists,
the one that shares the largest part of its shingles with others: among variants of one text, the text itself.
Sets that this links have one answer, their component; only pairs from different components are compared afterwards.
A large group of near copies therefore costs about one comparison per copy, not one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewatch.llm.components import components
from scorewatch.llm.tables import narrow_side, stored
from scorewatch.llm.workers import release

FIRST, SECOND = 64, 1024
#: Bytes of text that a task hashes at once.
PIECE = 1 << 20

_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_BYTES[_WHITE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads each value over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _STEP)]), dtype=np.uint64)


def _word_hashes(data: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in `data`, A-Z lower-cased, and where they start; `firsts` are positions that begin a text."""
    inside = ~_WHITE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = _BYTES[data[starts[0] :]] * _powers(int(lengths.max()))[place]
    return _mix(np.add.reduceat(values, starts - starts[0])), starts


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles; one of all its words when there are fewer than `width`."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + PIECE, "right")) - 1)
        ends = offsets[i : j + 1] - offsets[i]
        part = data[offsets[i] : offsets[j]]
        words, starts = _word_hashes(part, ends[:-1][ends[:-1] < len(part)])
        bounds = np.searchsorted(starts, ends)
        runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for k in range(width):
            runs = runs * _STEP + words[k : k + len(runs)]
        runs = _mix(runs)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            else:
                few = np.uint64(b - a)
                for w in words[a:b]:
                    few = _mix(np.array([few]) + w)[0]
                yield np.array([few] if b > a else [], np.uint64)
        i = j


def spare(percent: int, positions: int, risk: float = 1e-9) -> int:
    """How many of the first `positions` shingles two large linked sets share, less one, but for a chance of `risk`.

    Of the first shingles of both sets together, each is shared with a chance of `percent`.
    """
    share, chance = percent / 100, 0.0
    for shared in range(positions + 1):
        chance += math.comb(positions, shared) * share**shared * (1 - share) ** (positions - shared)
        if chance > risk:
            return max(shared - 1, 0)
    return 0


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            sizes, marks, keys = [], [], []
            for s in shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                marks.append(int(_mix(s + _STEP).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
                keys.append(s[:FIRST].view(np.int64))
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)], dtype=np.int32), np.concatenate([*keys, np.zeros(0, np.int64)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.int64()), lists], ["id", "n", "mark", "keys"])

    return run


def _whole_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                sets = [s.view(np.int64) for s in shingle_sets(part.column(1), width)]
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)], dtype=np.int32), np.concatenate(sets))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["id", "shingles"])

    return run


def _sure(percent: int, positions: int) -> Column:
    """How many of its first shingles a set shares with any linked one, less one."""
    covered = F.ceil(F.col("n") * percent / 100) - 1
    return F.when(100 * F.col("n") <= percent * positions, covered).otherwise(spare(percent, positions))


def _lists(sets: DataFrame) -> DataFrame:
    """(id, n, key, members) for the keys that several sets have."""
    entries = sets.select("id", "n", F.explode("keys").alias("key"))
    return entries.join(entries.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "key")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the threshold."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
    both = both.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b").distinct()


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, percent: int = 85) -> DataFrame:
    """(id_col, n_shingles, component_id) for each row of `docs`.

    Words are runs of anything but the six ASCII white-space characters, with A-Z in lower case.  Documents link when
    100 * shared shingles >= percent * all shingles of both; component_id is the smallest id reachable by links.
    Null and empty texts, and texts of white space, have no shingles and link with nothing.  Rows that repeat an id each
    get a row; if their texts differ, the id is linked by any of them.  Rows with a null id get a null component and
    link with nothing.  Other columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = stored(texts.mapInArrow(_sketches(width), "id long, n long, mark long, keys array<long>"), "sketches")
    full = rows.where("n > 0 and id is not null")
    first = stored(full.groupBy("mark", "n", "keys").agg(F.min("id").alias("first")), "distinct-sets")

    # Equal sets meet in their smallest id, and only that one is compared with others.
    company = _lists(first.withColumnRenamed("first", "id")).groupBy("id", "n").count().where(F.col("count") > _sure(percent, FIRST))
    company = narrow_side(stored(company.select("id").distinct(), "company"))
    sets = texts.join(company, "id", "left_semi").mapInArrow(_whole_sets(width), "id long, shingles array<long>")
    sets = stored(sets.distinct(), "sets")

    common = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("members"), "key"))
    typical = F.count("*").over(Window.partitionBy("id")) / F.least("n", F.lit(SECOND))
    lists = _lists(sets.select("id", F.size("shingles").alias("n"), F.slice("shingles", 1, SECOND).alias("keys")))
    lists = lists.withColumns({"common": common, "typical": typical}).where(F.col("common") > _sure(percent, SECOND))
    head = F.max(F.struct("typical", (-F.col("id")).alias("id")))
    heads = lists.groupBy("key").agg((-head["id"]).alias("head"), F.count("*").alias("members")).where("members > 1").drop("members")
    entries = stored(lists.select("id", "n", "key", "common").join(heads, "key"), "lists")
    by_head = entries.where("id != head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    by_head = stored(_linked(by_head, sets, percent), "head-links")

    known = components(by_head)
    named = entries.drop("head").join(known, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    a, b = (named.select("key", *[F.col(c).alias(f"{c}_{s}") for c in ("id", "n", "common", "component_id")]) for s in "ab")
    near_in_size = (100 * F.col("n_a") >= percent * F.col("n_b")) & (100 * F.col("n_b") >= percent * F.col("n_a"))
    # Of the shingles that a pair shares, the rarest has all others among those more common in either set.
    whole = 100 * F.greatest("n_a", "n_b") <= percent * SECOND
    enough = F.when(whole, F.least("common_a", "common_b") * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))).otherwise(True)
    rest = a.join(b, "key").where(enough & (F.col("id_a") < F.col("id_b")) & (F.col("component_id_a") != F.col("component_id_b")) & near_in_size)
    rest = stored(rest.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct(), "pairs")
    copies = full.join(first, ["mark", "n", "keys"]).where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    found = components(known.select("id", "component_id").union(_linked(rest, sets, percent)).union(copies))
    return rows.join(found, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
