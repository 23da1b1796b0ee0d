"""The operators applied to whole tables: each function takes the session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxverify.llm import contamination, language, line_dedup, near_duplicates, neighbours, personal_data, pieces, quality, toxicity


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents in the 32k piece vocabulary."""
    return pieces.token_digests(_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in all documents."""
    return personal_data.personal_data_digests(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents, with one fold held out of training."""
    return language.held_out_languages(_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicates by shingles of two words."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), width=2)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is text of the benchmark."""
    return contamination.contamination_digests(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, with one fold held out of training."""
    return quality.held_out_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without lines that many documents repeat."""
    return line_dedup.line_digests(_table(spark, root, "documents"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents, with one fold held out of training."""
    return toxicity.held_out_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))
