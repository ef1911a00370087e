"""From raw documents to packed training sequences.

STAGES lists the steps.  Each takes (spark, docs, root) and returns a DataFrame, which is written as Parquet and read
again as the next step's docs.  All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.llm import jaccard, jobs, languages, mixing, packing
from scorewatch.llm.tables import narrow_side, read, stored


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the documents that one of the labelled languages explains better than plain bytes would (8 bits each).

    Null texts, texts without letters and noise go.
    """
    found = languages.identify(languages.train(docs), docs["text"])
    return docs.where((found["lang_pred"] != languages.UNKNOWN) & (found["bits_per_byte"] < 8))


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near copies: five-word shingles, a similarity of 0.8 or more.

    The smallest doc_id stays.  Rows without an id are named by their text; of repeated rows one stays.
    """
    key = F.coalesce(F.col("doc_id"), F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62))
    groups = jaccard.near_copies(docs.select(key.alias("doc_id"), "text"), width=5, percent=80)
    groups = stored(groups.groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("n")), "groups")
    kept = groups.where("doc_id = first")
    once = docs.join(narrow_side(kept.where("n = 1").select(F.col("doc_id").alias("kept_id"))), key == F.col("kept_id"), "left_semi")
    repeated = docs.join(narrow_side(kept.where("n > 1").select(F.col("doc_id").alias("kept_id"))), key == F.col("kept_id"), "left_semi")
    return once.union(repeated.dropDuplicates(["doc_id", "text"]))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes each document as often as the mixture of long and short texts, languages and sources asks for."""
    levels, copies = jobs.mixture_levels(docs), "_".join(["copies", *docs.columns])
    mixed = mixing.mix(docs, mixing.plan_mixture(docs, levels, jobs.MIXTURE_WEIGHTS), levels, copies=copies)
    return mixed.withColumn(copies, F.explode(F.array_repeat(F.lit(1), F.col(copies)))).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2048."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("near copies", distinct_documents),
    ("mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
