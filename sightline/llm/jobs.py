"""Corpus jobs over a folder of tables: each reads whole tables and returns one row per unit of work."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import bpe, exact_dedup, hyperminhash, jaccard, language, line_dedup, mixing, phrases, quality, suffixes, vectors
from sightline.llm.tables import documents
from sightline.sources.tables import read_table

FOLDS = 5


def _fold() -> Column:
    """The document's fold, 0 to 4, from its id; fold 0 is held out from all training."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a training mix takes, with sources at their target weights."""
    return mixing.plan_mix(documents(spark, root))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without bytes in 400-byte strings that occur elsewhere too."""
    left = suffixes.remove_repeats(documents(spark, root))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, from models fitted outside the held-out fold."""
    docs = documents(spark, root)
    model = language.fit(docs.filter(_fold() != 0), _tokenizer("byte_bpe_multi_50k.tiktoken"))
    return language.identify(docs, model).select("doc_id", (_fold() == 0).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates each document belongs to."""
    return jaccard.near_duplicates(documents(spark, root))


def repeated_line_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text without line runs that an earlier document or place already holds."""
    docs = documents(spark, root)
    cleaned = line_dedup.drop_repeated_lines(docs.select("doc_id", "text"))
    return cleaned.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes_kept"), F.sha2("text", 256).alias("text_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth vector."""
    vectors_ = read_table(spark, root, "embeddings")
    return vectors.top_k(vectors_, vectors_.filter(F.col("vec_id") % 100 == 0))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is good, from a model fitted on labels outside the held-out fold."""
    docs = documents(spark, root)
    model = quality.fit(docs, read_table(spark, root, "labels").filter(_fold() != 0))
    scored = quality.score(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    )


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    return bpe.encoding_digests(documents(spark, root), _tokenizer("word_bpe_49k.json"))


def sketched_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of close copies each document belongs to, and whether it is the one to keep."""
    found = hyperminhash.near_duplicates(documents(spark, root))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(documents(spark, root))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold the same text up to white space, and which one of them stays."""
    return exact_dedup.find_copies(documents(spark, root))
