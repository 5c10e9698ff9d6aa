"""From raw documents to token files: the corpus operators in one pipeline.

Each stage takes the documents that the stage before it kept and returns a table that is
written to the shared work folder and read again, so a lost executor costs one stage at most:

1. documents that the quality model rejects go;
2. one document of each group of near duplicates stays;
3. documents that contain a benchmark item go;
4. sources are mixed to their target weights and put in training order, repeats included;
5. the documents are encoded, in that order, into token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.llm import decontamination, jaccard_join, mixing, quality, token_shards
from lodestar.llm.queries import KEEP_SCORE, held_out, read, vocabulary_path
from lodestar.session import new_work_dir
from lodestar.sources.raw import row_position


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    model = quality.train(docs, read(spark, folder, "labels").where(~held_out()))
    return quality.keep_good(docs, model, KEEP_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return jaccard_join.without_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.without_items(docs, read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.training_order(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` must come from stored files, whose row order is the training order."""
    path = new_work_dir(spark, "tokens")
    token_shards.encode_shards(docs, path, vocabulary_path(), order=[row_position()])
    return token_shards.read_documents(spark, path)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("token-ID output", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; returns what the token files hold."""
    docs, root = read(spark, folder, "documents"), new_work_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{root}/{i}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
