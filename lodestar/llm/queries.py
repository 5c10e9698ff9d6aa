"""The corpus operators applied to the corpus tables, one function each.

Every function takes the session and the folder that holds the tables as Parquet
(``documents``, ``embeddings``, ``benchmark``, ``labels``, ``conversations``) and returns one
row for each thing found or judged. Where a model is learned, documents whose id has
remainder 2 (CRC-32 of its text, modulo 4) are held out from learning.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import (conversations, decontamination, embedding_dedup, jaccard_join, language_id, licenses, mixing,
                          quality, secret_scan, source_divergence, token_shards)
from lodestar.session import new_work_dir

KEEP_SCORE = 0.7


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is held out from learning; NULL ids are."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(True))


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], token_shards.VOCABULARY)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, with a digest of the patterns' matches."""
    found = secret_scan.find_secrets(read(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda name: F.array_join(F.transform(name, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Logged conversations that no longer one continues, each as one text."""
    return conversations.render(conversations.maximal_conversations(read(spark, folder, "conversations")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items contained in documents."""
    return decontamination.contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in documents, with their place and coverage."""
    return licenses.find_notices(read(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    docs = read(spark, folder, "documents")
    known = language_id.learn(docs.where(~held_out()))
    return language_id.identify(docs, *known).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be labelled as good."""
    docs = read(spark, folder, "documents")
    model = quality.train(docs, read(spark, folder, "labels").where(~held_out()))
    return quality.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return jaccard_join.near_duplicates(read(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors that are close by cosine."""
    return embedding_dedup.near_duplicates(read(spark, folder, "embeddings"))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document the training mix takes, and at which moments of the run (0 to 1),
    in the order in which the documents are first due; those left out come last."""
    rows = mixing.plan(read(spark, folder, "documents"))
    return rows.orderBy(F.get("moments", F.lit(0)).asc_nulls_last(), "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", F.col("moments").alias("positions"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus as token files, and what these hold of each document."""
    path = new_work_dir(spark, "tokens")
    token_shards.encode_shards(read(spark, folder, "documents"), path, vocabulary_path())
    return token_shards.read_documents(spark, path)


def source_divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ from each other and from the language."""
    return source_divergence.divergence(read(spark, folder, "documents"))
