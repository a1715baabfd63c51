"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that the one before it kept. ``run`` writes every
stage's result as Parquet and reads it again, so that a lost executor costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermig.llm import decontaminate, exact_dedup, language_id, pieces, simhash
from ledgermig.session import new_run_dir


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in no language."""
    return language_id.keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all documents with equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of near copies: three-word shingles, three bits at most."""
    return simhash.drop_near_copies(docs, words=3, distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the text by SentencePiece ids."""
    return pieces.encode_documents(docs, pieces.piece_model())


STAGES = [
    ("language", keep_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
