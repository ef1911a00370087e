"""Connected components of links, as rounds of joins over a stored table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for each id in `links`, two columns of ids; the component is named by its smallest id.

    Alternating stars: each id links its larger neighbours to the smallest one, then its smaller ones too, until
    every component is a star around its smallest id.  The number of rounds grows with the logarithm of the longest
    chain.  Minima are taken before the shuffle, so an id with very many links isn't gathered in one task.
    Links from an id to itself and links with a null are ignored; repeated links count once.
    """
    star = stored(
        links.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    before = None
    while True:
        now = star.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return star.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(star.select("v", "v").distinct())
        before = now
        star = stored(_small_star(_large_star(star)), "links")


def _large_star(star: DataFrame) -> DataFrame:
    both = star.union(star.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(star: DataFrame) -> DataFrame:
    least = star.groupBy("u").agg(F.min("v").alias("m"))
    moved = star.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()
