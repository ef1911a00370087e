"""Exact copies, found through an index of text digests that lives on between runs.

The index is a folder of Parquet files, bucketed and sorted by digest.  A delivery of texts is reduced to its distinct
digests, joined with the index by a sort-merge anti-join that doesn't shuffle the index, and what is new is appended.
Adding a delivery again adds nothing, so a job that was stopped can simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.llm.tables import stored
from scorewatch.sources import files

#: A text with more than one in this many of all rows is looked up by broadcast, so no task gets all of its copies;
#: there can't be more such texts than this.
LARGE_GROUPS = 10_000


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest) for each row; the SHA-256 of the text in UTF-8.  Null texts count as empty."""
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256))
    return stored(docs.select(F.col(id_col).cast("long").alias("id"), digest.alias("digest")), "text-digests")


class DigestIndex:
    """The known texts, each with the id of the row that stays, in the folder `path`."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        """Opens the index in `path`, or begins one with as many `buckets` as shuffles have partitions."""
        known = [name.split("-")[1] for name in files.list_names(path) if name.startswith("buckets-")]
        self.buckets = int(known[0]) if known else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.spark, self.table = spark, f"digests_{uuid.uuid4().hex}"
        spark.sql(f"""create table {self.table} (digest binary, keep_id bigint) using parquet
            clustered by (digest) sorted by (digest) into {self.buckets} buckets location '{path}/buckets-{self.buckets}'""")

    def entries(self) -> DataFrame:
        """(digest, keep_id) for each known text."""
        return self.spark.table(self.table)

    def add(self, rows: DataFrame) -> None:
        """Appends the texts of `rows` (id, digest) that the index lacks.  Of equal ones the largest id stays."""
        texts = rows.groupBy("digest").agg(F.max("id").alias("keep_id"))
        new = texts.join(self.entries().select("digest").hint("merge"), "digest", "left_anti")
        new.repartition(self.buckets, "digest").write.insertInto(self.table)

    def groups(self, rows: DataFrame) -> DataFrame:
        """(id, digest, keep_id, group_size, kept) for each of `rows`, whose texts the index must know.

        group_size counts the rows with that text.  Rows that repeat the id that stays are all marked as kept.  keep_id
        is null when no row of the delivery that brought the text had an id; then its rows without an id are kept.
        """
        sizes = rows.groupBy("digest").agg(F.count("*").alias("group_size"))
        known = stored(sizes.join(self.entries().hint("merge"), "digest"), "text-groups")
        total = known.agg(F.sum("group_size")).first()[0] or 0
        is_large = F.col("group_size") > total // LARGE_GROUPS
        large, rest = F.broadcast(known.where(is_large)), known.where(~is_large)
        found = rows.join(large, "digest").unionByName(rows.join(large, "digest", "left_anti").join(rest, "digest"))
        return found.select("id", "digest", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))


def newest_first(rows: DataFrame) -> list[DataFrame]:
    """`rows` in two deliveries, the larger ids first, so that of equal texts the largest id is indexed."""
    middle = rows.agg(F.avg("id")).first()[0] or 0
    newer = F.coalesce(F.col("id") >= middle, F.lit(False))
    return [rows.where(newer), rows.where(~newer)]
