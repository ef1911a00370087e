"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Both tokenizers spell the same bytes, so their tokens end at many common places.  Between two of these lies a group, most
often of one token each.  Such stretches are skipped: the ends are compared at the current shift between the two lists,
over lengths that double until something differs.  Only the group found there is walked token by token, and it sets the
new shift.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewatch.llm.tables import stored
from scorewatch.llm.tokens import WRITTEN, Encoder, shared_tokenizer
from scorewatch.llm.workers import held

#: Texts tokenized at once, links that a task counts at once, and pairs whose counts every worker holds.
TEXTS, COUNTED, COMMON = 128, 1 << 21, 1_000_000


def groups(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int, int, bool]]:
    """(first, end, first, end, single) of the groups between common ends, as places in the rising lists `a` and `b`.

    `single` marks a stretch of groups of one token each.  Both lists have the same last end.
    """
    i = j = 0
    while i < len(a):
        at, shift, step = i, j - i, 1
        while at < len(a) and a[at : at + step] == b[at + shift : at + shift + step]:
            at, step = at + step, 2 * step
        while step > 1:
            step //= 2
            if a[at : at + step] == b[at + shift : at + shift + step]:
                at += step
        at = min(at, len(a))
        if at > i:
            yield i, at, j, at + shift, True
        i, j = at, at + shift
        if i == len(a):
            return
        first_i, first_j = i, j
        while a[i] != b[j]:
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        i, j = i + 1, j + 1
        yield first_i, i, first_j, j, False


class _Vocabulary:
    def __init__(self, spelled: list[bytes]):
        self.spelled, self.sizes = spelled, np.array([len(s) for s in spelled])
        self.numbers = list(map(str, range(len(spelled))))

    def ends(self, ids: np.ndarray) -> list[int]:
        return self.sizes[ids].cumsum().tolist()

    def text(self, ids: list[int]) -> bytes:
        return b"".join(map(self.spelled.__getitem__, ids))


class Aligner:
    """Aligns texts, each with a space before it, by a byte-level tokenizer and a sentencepiece model that adds the space."""

    def __init__(self, encoder: Encoder, model: bytes):
        self.encoder, self.pieces = encoder, sentencepiece.SentencePieceProcessor(model_proto=model)
        written = {chr(c): byte for byte, c in WRITTEN.items()}
        names = map(encoder.tokenizer.id_to_token, range(len(encoder.tokens)))
        self.a = _Vocabulary([bytes(written[c] for c in name) if set(name or "") <= written.keys() else b"" for name in ((n or "") for n in names)])
        ids = range(self.pieces.get_piece_size())
        self.b = _Vocabulary([bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, map(self.pieces.id_to_piece, ids))])

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """Tokens of both, groups, the groups as text, and the links as 32 bits of the one id and 32 of the other."""
        none = (0, 0, 0, "", np.zeros(0, np.int64))
        ids_b = self.pieces.encode(texts, num_threads=1)
        for text, data, b in zip(texts, self.encoder.encode([" " + text for text in texts]), ids_b):
            own_a, own_b = np.frombuffer(data, "<u4").astype(np.int64), np.array(b, np.int64)
            a, spelled = own_a.tolist(), f" {text}".encode()
            ends_a, ends_b = self.a.ends(own_a), self.b.ends(own_b)
            # A byte-level tokenizer can leave out bytes, but it changes none.
            if not text or ends_a[-1:] != [len(spelled)] or self.b.text(b) != spelled:
                yield none
                continue
            text_a, text_b = list(map(self.a.numbers.__getitem__, a)), list(map(self.b.numbers.__getitem__, b))
            found, starts, linked = [], [], []
            for i, i_end, j, j_end, single in groups(ends_a, ends_b):
                if single:
                    found += map("|".join, zip(text_a[i:i_end], text_b[j:j_end]))
                    starts.append((i, j, i_end - i))
                    continue
                found.append(f"{','.join(text_a[i:i_end])}|{','.join(text_b[j:j_end])}")
                while i < i_end:
                    linked.append(a[i] << 32 | b[j])
                    i, j = i + (ends_a[i] <= ends_b[j]), j + (ends_b[j] <= ends_a[i])
            first_a, first_b, sizes = np.array(starts, np.int64).reshape(-1, 3).T
            place = np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)
            single = own_a[np.repeat(first_a, sizes) + place] << 32 | own_b[np.repeat(first_b, sizes) + place]
            yield len(a), len(b), len(found), ";".join(found), np.concatenate([single, np.array(linked, np.int64)])


def _packed(numbers: np.ndarray) -> bytes:
    """Rising numbers as differences, their first bytes together, then their second ones: files compress these well."""
    return np.diff(numbers, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, len(data) // 8).T.copy().view("<i8").ravel().cumsum()


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of ids is linked in a task's documents."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        pairs, place = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
        return pairs, np.bincount(place, np.concatenate([n for _, n in held]), len(pairs)).astype(np.int64)

    for batch in batches:
        for pairs, numbers in zip(*batch.columns):
            held.append((_unpacked(pairs.as_buffer()), np.frombuffer(numbers.as_buffer(), "<u4")))
            waiting += len(held[-1][0])
            if waiting > COUNTED:
                held, waiting = [merged()], 0
    if held:
        pairs, numbers = merged()
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(numbers)], ["pair", "n"])


def align(docs: DataFrame, tokenizer: str | None = None, model: str | None = None, id_col: str = "doc_id", text_col: str = "text", common: int = COMMON) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and a sentencepiece model (B) match in each text.

    Columns: id_col, n_a and n_b (tokens), n_groups, n_links (pairs of tokens that share bytes), n_best (links whose pair
    is the most frequent of its B id in all texts, or as frequent as that), count_sum (the links' frequencies in all
    texts, summed), groups_sha256 (of `a1,a2|b1;a3|b2`).  Strings of special tokens are ordinary text.

    Null and empty texts, and those that one tokenizer doesn't spell back, have zeros and an empty digest.  Null and
    repeated ids keep their rows; other columns are ignored.  Workers hold the frequencies of at most `common` pairs, the
    most frequent ones; the links of rarer pairs are joined with theirs.
    """
    spark = docs.sparkSession
    content = shared_tokenizer(spark, tokenizer)
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        proto = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = held((content.value, proto.value), lambda: Aligner(Encoder(content.value), proto.value))
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for i in range(0, len(batch), TEXTS):
                part, rows = batch.slice(i, TEXTS), []
                for n_a, n_b, n_groups, text, links in aligner.align([t or "" for t in part.column(1).to_pylist()]):
                    pairs, numbers = np.unique(links, return_counts=True)
                    digest = hashlib.sha256(text.encode()).hexdigest() if n_a else ""
                    rows.append((row, n_a, n_b, n_groups, len(links), digest, _packed(pairs), numbers.astype("<u4").tobytes()))
                    row += 1
                yield pa.RecordBatch.from_arrays([part.column(0), *[pa.array(c, t) for c, t in zip(zip(*rows), types)]], names)

    types = [pa.int64()] * 5 + [pa.string(), pa.binary(), pa.binary()]
    names = ["id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "numbers"]
    schema = "id long, row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, numbers binary"
    aligned = stored(docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, schema), "aligned")

    counts = aligned.select("pairs", "numbers").mapInArrow(_count_links, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(counts, "link-counts")
    highest = counts.groupBy(F.expr("pair & 4294967295").alias("b")).agg(F.max("n").alias("highest"))
    counts = stored(counts.join(highest, F.expr("pair & 4294967295") == F.col("b")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "link-counts")
    n_pairs, total = counts.agg(F.count("*"), F.sum("n")).first()
    # At most `common` pairs can have more than total / common links.
    least = 0 if n_pairs <= common else total // common
    top = counts.where(F.col("n") > least).orderBy("pair").toPandas()
    # The last entry stands for no pair, so that every search ends on an entry.
    top = spark.sparkContext.broadcast([np.append(top[c].to_numpy(t), last).astype(t) for c, t, last in (("pair", np.int64, -1), ("n", np.int64, 0), ("best", bool, False))])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, frequency, best = top.value
        for batch in batches:
            rows, sums, bests, rest = batch.column(0), [], [], []
            for pairs, numbers in zip(batch.column(1), batch.column(2)):
                pairs, numbers = _unpacked(pairs.as_buffer()), np.frombuffer(numbers.as_buffer(), "<u4").astype(np.int64)
                at = np.searchsorted(known[:-1], pairs)
                found = known[at] == pairs
                at, n = at[found], numbers[found]
                sums.append(int((frequency[at] * n).sum()))
                bests.append(int(n[best[at]].sum()))
                rest.append([{"pair": int(p), "times": int(t)} for p, t in zip(pairs[~found], numbers[~found])])
            yield pa.RecordBatch.from_arrays([rows, pa.array(sums, pa.int64()), pa.array(bests, pa.int64()), pa.array(rest, rare)], ["row", "count_sum", "n_best", "rare"])

    rare = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))
    sums = aligned.select("row", "pairs", "numbers").mapInArrow(look_up, "row long, count_sum long, n_best long, rare array<struct<pair: long, times: long>>")
    if least:
        sums = stored(sums, "link-sums")
        others = sums.select("row", F.inline("rare")).join(counts.where(F.col("n") <= least), "pair")
        others = others.select("row", (F.col("n") * F.col("times")).alias("count_sum"), F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"))
        sums = sums.select("row", "count_sum", "n_best").union(others).groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return aligned.join(sums, "row").select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
