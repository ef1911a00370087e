"""The jobs over whole tables; each takes (spark, root), where root holds <table>.parquet."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.llm import alignment, counts, exact, idfiles, jaccard, languages, mixing, packing, urls, vectors, whitening
from scorewatch.llm.tables import read
from scorewatch.session import scratch_dir


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard.near_copies(read(spark, root, "documents"))


def mixture_levels(docs: DataFrame) -> dict[str, Column]:
    """The tree of a corpus: long or short texts, then language, then source."""
    form = F.when(F.length(docs["text"]) >= 1000, "long").otherwise("short")
    return {"domain": form, "language": docs["lang"], "source": docs["source"]}


#: Long texts get most of the budget; below, larger languages and sources weigh less than their size.
MIXTURE_WEIGHTS = {("long",): 0.9, ("short",): 0.1}


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How often each document enters the training mixture: doc_id, domain, lang, source, copies."""
    docs = read(spark, root, "documents")
    levels = mixture_levels(docs)
    mixed = mixing.mix(docs, mixing.plan_mixture(docs, levels, MIXTURE_WEIGHTS), levels)
    return mixed.select("doc_id", mixture_levels(mixed)["domain"].alias("domain"), "lang", "source", "copies")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(read(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of each document; a quarter of the ids is held out from training."""
    docs = read(spark, root, "documents")
    held_out = F.coalesce(F.crc32(docs["doc_id"].cast("string")) % 4 == 2, F.lit(False))
    model = languages.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), languages.identify(model, docs["text"]).alias("found")).select("doc_id", "held_out", "found.*")


#: (host, path, verdict); the longest that fits a URL decides.
URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Which pages may be kept by their URL."""
    pages = read(spark, root, "pages")
    return pages.select("page_id", urls.judge(pages["url"], URL_RULES).alias("found")).select("page_id", "found.*")


def coded_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token-id files and reads them back: place, number and checksum of each one's ids."""
    path = scratch_dir(spark, "token-ids")
    idfiles.write_ids(read(spark, root, "documents"), path)
    return idfiles.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


#: Mail addresses, and numbers of seven digits or more with the usual separators.
_PERSONAL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+|\+?\d(?:[ ().-]{0,2}\d){6,}")


def _without_personal_data(text: str) -> counts.Edits:
    return [(m.start(), m.end(), "<mail>" if "@" in m[0] else "<number>") for m in _PERSONAL.finditer(text)]


def redacted_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document before and after mail addresses and phone or card numbers are replaced."""
    return counts.count_edited(read(spark, root, "documents"), _without_personal_data)


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vectors.near_vectors(read(spark, root, "embeddings"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The four leading whitened components of each embedding."""
    return whitening.whitened(read(spark, root, "embeddings"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of each document, and the one that stays: the newest, with the largest doc_id."""
    rows = exact.digests(read(spark, root, "documents"))
    index = exact.DigestIndex(spark, scratch_dir(spark, "digest-index"))
    for delivery in exact.newest_first(rows):
        index.add(delivery)
    return index.groups(rows).select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how usual its links are in the whole corpus."""
    return alignment.align(read(spark, root, "documents"))
