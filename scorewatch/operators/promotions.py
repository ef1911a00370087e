"""The registry as it was at earlier times: which version was champion when another one was created."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewatch.operators.registry import APPROVED

#: Times are counted in microseconds since 1970, below 2^LEVELS until the year 2041.
LEVELS = 51


def _shifted(time: Column, level: Column) -> Column:
    """`time` in units of 2^level microseconds, rounded down."""
    return F.call_function("shiftright", time, level)


def _blocks(start: Column, end: Column) -> Column:
    """The fewest aligned blocks (level, block) of 2^level microseconds that cover start <= time < end."""

    def at(level: Column) -> Column:
        first, last = -_shifted(-start, level), _shifted(end, level)  # the first one is rounded up
        left = F.when((first < last) & (first % 2 == 1), first)
        right = F.when((first < last) & (last % 2 == 1), last - 1)
        return F.array(F.struct(level.alias("level"), left.alias("block")), F.struct(level.alias("level"), right.alias("block")))

    return F.filter(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), at)), lambda b: b["block"].isNotNull())


def promotion_audit(registry: DataFrame, min_improvement: float = 0.0) -> DataFrame:
    """For each version of each group, the champion when it was created and whether it cleared that bar.

    The champion is the newest of the versions created earlier that stood approved at that moment; what was decided later
    never counts.  Each time a version stood approved is cut into a few aligned blocks of time, and only the newest version
    of each block is kept.  A version then looks up the blocks that hold its creation: an ordinary equi-join, in which a
    busy group is spread over its blocks.
    """
    rows = registry.select("model_group", "version", "created_at", "status_at", "approval_status", "roc_auc").distinct()
    score = F.coalesce(F.nanvl("roc_auc", F.lit(0.0)), F.lit(0.0))
    versions = rows.groupBy("model_group", "version").agg(
        F.min_by(F.struct("created_at", score.alias("roc_auc")), "status_at").alias("first"),
        F.max_by("approval_status", "status_at").alias("final_status"),
    ).select("model_group", "version", "first.*", "final_status")

    until = F.lead(F.unix_micros("status_at"), 1, 1 << LEVELS).over(Window.partitionBy("model_group", "version").orderBy("status_at"))
    decisions = rows.select("model_group", "version", "status_at", "approval_status", until.alias("until")).where(F.col("approval_status") == APPROVED)
    approved = decisions.join(versions.select("model_group", "version", "created_at", "roc_auc"), ["model_group", "version"])
    since = F.greatest(F.unix_micros("status_at"), F.unix_micros("created_at") + 1)
    newest = F.max(F.struct("created_at", "version", "roc_auc"))
    champions = approved.select("*", F.inline(_blocks(since, F.col("until")))).groupBy("model_group", "level", "block").agg(newest.alias("champion"))

    holding = F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), lambda i: F.struct(i.alias("level"), _shifted(F.unix_micros("created_at"), i).alias("block")))
    asked = versions.select("model_group", "version", F.inline(holding))
    found = asked.join(champions, ["model_group", "level", "block"]).groupBy("model_group", "version").agg(F.max("champion").alias("champion"))
    bar = F.coalesce("champion.roc_auc", F.lit(0.0))
    return versions.join(found, ["model_group", "version"], "left").select(
        "model_group", "version", "created_at", "roc_auc", "final_status",
        F.col("champion.version").alias("champion_version"), bar.alias("champion_roc_auc"), (F.col("roc_auc") > bar + min_improvement).alias("improved"),
    )
