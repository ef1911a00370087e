"""SimHash fingerprints of texts, and all pairs of fingerprints within a Hamming radius."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
#: Two votes are counted in one number: bit i in its lower half, bit i + 32 in its upper half.
_PAIR = (1 << 32) + 1


def votes(texts: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """(keys, fingerprint) for each row of `texts`; `keys` must tell the rows apart.

    Terms are pairs of neighbouring words, split at spaces and in lower case.  Each term's hash votes for or against each
    bit, with the term's length as its weight.  Empty texts have fingerprint 0.
    """
    words = F.split(F.lower(text_col), " ")
    rows = texts.select(*keys, words.alias("words"))
    following = F.concat(F.slice("words", 2, F.size("words")), F.array(F.lit("")))
    terms = rows.select(*keys, F.explode(F.arrays_zip(F.col("words").alias("a"), following.alias("b"))).alias("term"))
    weight = (F.length("term.a") + F.length("term.b")).cast("long")
    terms = terms.select(*keys, F.xxhash64("term.a", "term.b").alias("hash"), weight.alias("weight"))
    sums = [F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(F.lit(_PAIR)) * F.col("weight")).alias(f"v{i}") for i in range(32)]
    counted = terms.groupBy(*keys).agg(F.sum("weight").alias("all"), *sums)
    lower = [2 * F.col(f"v{i}").bitwiseAND(F.lit((1 << 32) - 1)) > F.col("all") for i in range(32)]
    upper = [2 * F.shiftrightunsigned(f"v{i}", 32) > F.col("all") for i in range(32)]
    bits = [F.shiftleft(bit.cast("long"), i) for i, bit in enumerate(lower + upper)]
    return counted.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def as_text(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


def near_fingerprints(fingerprints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs (a, b), a < b, of distinct values in column `fingerprint` that differ in at most `radius` bits.

    The bits are cut into `blocks`; two such fingerprints agree in all but `radius` of them.  For each choice of the
    others one table is joined on those blocks, so no pair is missed.  Nulls are ignored, and equal fingerprints count
    once.  There must be more blocks than `radius`, as no block needs to agree otherwise.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(f"{blocks} blocks can't find fingerprints of {BITS} bits within {radius} bits")
    distinct = fingerprints.select("fingerprint").where("fingerprint is not null").distinct()
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks)]
    chosen = [sum(masks[i] for i in some) for some in combinations(range(blocks), blocks - radius)]
    chosen = [m - (1 << BITS) if m >> (BITS - 1) else m for m in chosen]
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(chosen)])
    entries = distinct.select("fingerprint", F.inline(tables))
    a, b = entries.withColumnRenamed("fingerprint", "a"), entries.withColumnRenamed("fingerprint", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    return a.join(b, ["table", "part"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_counts(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """(fingerprint, n_near): how many other distinct fingerprints are within the radius, for those that have any."""
    pairs = near_fingerprints(fingerprints, radius)
    return pairs.select(F.explode(F.array("a", "b")).alias("fingerprint")).groupBy("fingerprint").agg(F.count("*").alias("n_near"))
