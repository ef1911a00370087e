"""Mixing of sources to target weights along a tree such as domain, language, source.

Each node shares its token budget among its children by weight.  A child that has too little gives the rest back to its
siblings; only when all of them are used up does the node itself take less, and its own siblings get the rest.  Each
leaf then meets its share in seeded epochs: whole passes over its documents, and the first ones of another pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewatch.llm.tables import narrow_side, stored

#: A pass over a leaf is cut in two steps: first between 2^BITS ranges of its order, then between documents of one range.
BITS = 12


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


def _order(docs: DataFrame, seed: int, id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.lit(seed), docs[id_col], docs[text_col])


def _keys(levels: dict[str, Column]) -> list[Column]:
    return [F.coalesce(c.cast("string"), F.lit("(none)")).alias(f"level_{i}") for i, c in enumerate(levels.values())]


def _shares(leaves: DataFrame, names: list[str], weights: dict[tuple, float], budget: float | None, evenness: float, epochs: int) -> DataFrame:
    """`leaves` with the tokens each should give, shared out from the root down."""
    total = F.lit(float(budget)) if budget is not None else F.sum("tokens").over(Window.partitionBy(F.lit(0))).cast("double")
    shares = leaves.withColumn("share", total)
    for depth in range(1, len(names) + 1):
        path, parent = names[:depth], names[: depth - 1]
        nodes = shares.groupBy(*path).agg(F.sum("tokens").alias("node_tokens"), F.first("share").alias("parent_share"))
        given = [
            (reduce(lambda a, b: a & b, [F.col(n) == F.lit(v) for n, v in zip(path, key)]), w)
            for key, w in weights.items() if len(key) == depth
        ]
        weight = F.pow("node_tokens", F.lit(evenness))
        for fits, w in given:
            weight = F.when(fits, F.lit(float(w))).otherwise(weight)
        nodes = nodes.withColumn("weight", weight).withColumn("most", F.col("node_tokens") * F.lit(float(epochs)))
        siblings = Window.partitionBy(*(parent or [F.lit(0)])).orderBy(
            F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).otherwise(F.lit(float("inf"))), *path)
        before = F.coalesce(F.sum("most").over(siblings.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        others = F.sum("weight").over(siblings.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("rate", F.when(others > 0, (F.col("parent_share") - before) / others).otherwise(F.lit(0.0)))
        short = F.when(F.col("most") > F.col("weight") * F.col("rate"), F.col("rate"))
        rate = F.first(short, ignorenulls=True).over(siblings.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        nodes = nodes.withColumn("next_share", F.least("most", F.coalesce(F.col("weight") * rate, F.col("most"))))
        shares = shares.drop("share").join(nodes.select(*path, F.col("next_share").alias("share")), path)
    return shares


def plan_mixture(docs: DataFrame, levels: dict[str, Column], weights: dict[tuple, float] | None = None, budget: float | None = None,
                 evenness: float = 0.7, epochs: int = 4, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per leaf: its tokens, the share it should give, whole passes, and where the last pass ends.

    `levels` names the tree's levels from the root.  `weights` gives weights by path, such as ("web", "en"); a node
    without one weighs its tokens to the power of `evenness`.  `budget` defaults to the tokens there are.  No document
    is repeated more than `epochs` times, so a budget beyond that isn't met.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    slim = docs.select(*_keys(levels), word_count(docs[text_col]).alias("tokens"), _order(docs, seed, id_col, text_col).alias("order"))
    slim = stored(slim, "mixture")
    ranges = stored(slim.groupBy(*names, F.shiftright("order", 64 - BITS).alias("range")).agg(F.sum("tokens").alias("tokens")), "ranges")
    leaves = ranges.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    shares = _shares(leaves, names, weights or {}, budget, evenness, epochs).withColumns({
        "passes": F.when(F.col("tokens") > 0, F.floor(F.col("share") / F.col("tokens") + 1e-9)).otherwise(F.lit(1)).cast("int"),
    })
    shares = shares.withColumn("rest", F.col("share") - F.col("passes") * F.col("tokens")).withColumn("turn", F.xxhash64(F.lit(seed), "passes"))
    shares = narrow_side(stored(shares, "shares"))

    # Each pass has its own order, the common one with some bits turned; ranges stay ranges in it.
    turned = F.col("range").bitwiseXOR(F.shiftright("turn", 64 - BITS))
    upto = F.sum("tokens").over(Window.partitionBy(*names).orderBy("turned_range"))
    ends = ranges.join(shares.drop("tokens"), names).where("rest > 0").withColumn("turned_range", turned).withColumn("upto", upto)
    ends = ends.where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("tokens") < F.col("rest")))
    ends = ends.select(*names, "range", "turn", "rest", (F.col("upto") - F.col("tokens")).alias("before"))
    last = slim.withColumn("range", F.shiftright("order", 64 - BITS)).join(ends, [*names, "range"])
    last = last.withColumn("turned", F.col("order").bitwiseXOR(F.col("turn")))
    upto = F.col("before") + F.sum("tokens").over(Window.partitionBy(*names).orderBy("turned"))
    # The document on the border comes in if that brings the leaf nearer to its share.
    last = last.withColumn("in", upto - F.col("tokens") / 2 <= F.col("rest"))
    last = last.groupBy(*names).agg(F.max(F.when(F.col("in"), F.col("turned"))).alias("some"), (F.min("turned") - 1).alias("none"))
    cuts = last.select(*names, F.coalesce("some", "none").alias("last"))
    return stored(shares.join(cuts, names, "left"), "mixture-plan")


def mix(docs: DataFrame, plan: DataFrame, levels: dict[str, Column], seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
        copies: str = "copies") -> DataFrame:
    """`docs` with a column, `copies`: how often the plan takes each row, 0 included.

    Null levels are a child of their own.  Equal rows are taken alike.  Texts without words cost nothing and are taken
    once.  A column of `docs` with the name in `copies` is replaced; `levels` and `seed` must be those of the plan.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    row, order = F.struct(*[docs[c] for c in docs.columns if c != copies]).alias("row"), _order(docs, seed, id_col, text_col)
    found = docs.select(row, *_keys(levels), order.alias("order")).join(narrow_side(plan), names)
    more = F.coalesce(F.col("order").bitwiseXOR(F.col("turn")) <= F.col("last"), F.lit(False)).cast("int")
    return found.select("row.*", (F.col("passes") + more).alias(copies))
