"""Exact global order without a single-task window.

A window with no partition key (or one partitioned by a two-valued label)
runs in one task, which does not scale.  `running_total` instead:

1. range-partitions the rows on (group, order) into ordered buckets,
2. writes that bucketed frame to the shared checkpoint folder, so the bucket
   numbers stay fixed if an executor is lost and stages are recomputed,
3. runs the running-sum window inside each bucket,
4. totals each (bucket, group), turns those few rows into per-bucket offsets
   and adds them back.

Ranks, exact quantiles, ROC areas and gapless ids are all built on it.  Pass
unique order keys (or add `with_tiebreak`) so that equal keys cannot pile up
in one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewatch.session import shared_root


def with_tiebreak(df: DataFrame, name: str = "_tiebreak") -> DataFrame:
    """Add a per-row id taken at the scan, to split runs of equal sort keys across buckets."""
    return df.withColumn(name, F.monotonically_increasing_id())


def running_total(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    weight: Column | None = None,
    out: str = "running_total",
    partitions: int | None = None,
) -> DataFrame:
    """Inclusive running sum of `weight` (1 per row by default) within each group, in `order_cols` order.

    Order columns sort ascending with nulls first.  The result has every
    input column plus `out` (a long for integral weights).
    """
    spark = df.sparkSession
    shared_root(spark)
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    keys = group_cols + order_cols
    w = (weight if weight is not None else F.lit(1)).alias("_w")
    sort_keys = [F.col(k).asc_nulls_first() for k in keys]
    # Without an explicit count, adaptive execution sizes the range buckets by
    # data volume; it only merges neighbouring ranges, so bucket order holds.
    ranged = df.select("*", w)
    ranged = ranged.repartitionByRange(partitions, *sort_keys) if partitions else ranged.repartitionByRange(*sort_keys)
    staged = ranged.withColumn("_bucket", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)
    # Persisted first so that writing the checkpoint does not recompute the input.
    bucketed = staged.checkpoint(eager=True)
    staged.unpersist()
    local = Window.partitionBy("_bucket", *group_cols).orderBy(*[F.col(k).asc_nulls_first() for k in order_cols])
    local = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = bucketed.withColumn("_local", F.sum("_w").over(local))
    totals = bucketed.groupBy("_bucket", *group_cols).agg(F.sum("_w").alias("_bucket_total"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_bucket").alias("_ob"),
        *[F.col(g).alias(f"_og_{g}") for g in group_cols],
        F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"),
    )
    cond = F.col("_bucket") == F.col("_ob")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_og_{g}"))
    joined = summed.join(offsets, cond, "inner")
    result = joined.withColumn(out, F.col("_local") + F.col("_offset"))
    return result.drop("_w", "_bucket", "_local", "_ob", "_offset", *[f"_og_{g}" for g in group_cols])


def rank_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    out: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """1-based position of each row within its group in `order_cols` order (keys should be unique)."""
    return running_total(df, order_cols, group_cols, F.lit(1).cast("long"), out, partitions)


#: How far from a quantile's rank, as a share of all rows, the values that enclose it are taken, and the accuracy of the
#: sketch that proposes them.  Both only decide how many values are left to sort.
SKETCH_MARGIN, SKETCH_ACCURACY = 0.0005, 4000

#: Groups up to which their cuts (some hundred bytes each) are broadcast; beyond that, rows are shuffled to them.
BROADCAST_GROUPS = 20_000


def exact_quantiles(
    values: DataFrame,
    group_col: str,
    value_col: str,
    probs: Sequence[float],
    out: str = "quantiles",
) -> DataFrame:
    """Exact quantiles per group, interpolated linearly at 0-based position p * (n - 1).

    A sketch proposes values just below and just above each quantile.  They cut the group's values into intervals, and
    exact counts of these tell which ones hold the wanted positions.  Only values in such intervals are sorted, so a poor
    sketch costs time and not exactness.  Nulls don't count.  Returns (group, n, quantiles array in `probs` order).
    """
    shared_root(values.sparkSession)
    values = values.select(group_col, value_col).where(F.col(value_col).isNotNull())
    near = sorted({min(max(p + d, 0.0), 1.0) for p in probs for d in (-SKETCH_MARGIN, SKETCH_MARGIN)})
    proposed = F.percentile_approx(value_col, F.array(*map(F.lit, near)), SKETCH_ACCURACY)
    # Written once, as both passes below must cut alike and a sketch can differ when it is made again.
    cuts = values.groupBy(group_col).agg(proposed.alias("_cuts")).checkpoint()
    sent = F.broadcast if cuts.count() <= BROADCAST_GROUPS else (lambda groups: groups)
    part = sum((F.when(F.col(value_col) > F.col("_cuts")[i], 1).otherwise(0) for i in range(len(near))), F.lit(0))

    sizes = values.join(sent(cuts), group_col).groupBy(group_col, part.alias("_part")).agg(F.count(F.lit(1)).alias("_c")).checkpoint()
    parts = F.array_sort(F.collect_list(F.struct("_part", "_c")))  # at most one more than there are cuts
    groups = sizes.groupBy(group_col).agg(F.sum("_c").alias("_n"), parts.alias("_parts"))
    positions = F.array(*[F.lit(float(p)) * (F.col("_n") - 1) for p in probs])
    wanted = F.array_distinct(F.flatten(F.transform(positions, lambda x: F.array(F.floor(x), F.ceil(x)))))
    before = F.aggregate(F.slice("_parts", 1, F.col("_i")), F.lit(0).cast("long"), lambda n, x: n + x["_c"])
    held = groups.select(group_col, "_n", wanted.alias("_wanted"), "_parts", F.posexplode("_parts").alias("_i", "_p"))
    held = held.select(group_col, "_n", "_p.*", "_wanted", before.alias("_before"))
    inside = F.filter("_wanted", lambda i: (i >= F.col("_before")) & (i < F.col("_before") + F.col("_c")))
    held = held.withColumn("_wanted", inside).where(F.size("_wanted") > 0).drop("_c")

    # Counted per distinct value first, so that heavy repeats cost one row.
    cut_open = held.groupBy(group_col).agg(F.collect_list("_part").alias("_open")).join(sent(cuts), group_col)
    left = values.join(sent(cut_open), group_col).withColumn("_part", part).where(F.array_contains("_open", F.col("_part")))
    counts = left.groupBy(group_col, "_part", value_col).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_total(counts, [value_col], [group_col, "_part"], F.col("_c"), "_cum").join(sent(held), [group_col, "_part"])
    end = F.col("_before") + F.col("_cum")
    here = F.filter("_wanted", lambda i: (i >= end - F.col("_c")) & (i < end))
    located = cum.select(group_col, "_n", value_col, F.explode(here).alias("_idx"))
    picked = located.groupBy(group_col, "_n").agg(F.map_from_entries(F.collect_list(F.struct("_idx", value_col))).alias("_at"))

    def interp(p: float) -> Column:
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo = F.element_at(F.col("_at"), F.floor(pos))
        hi = F.element_at(F.col("_at"), F.ceil(pos))
        t = pos - F.floor(pos)
        return F.when(t >= 0.5, hi - (hi - lo) * (F.lit(1.0) - t)).otherwise(lo + (hi - lo) * t)

    return picked.select(group_col, F.col("_n").alias("n"), F.array(*[interp(p) for p in probs]).alias(out))
