"""From raw documents to training tokens, one table after another.

Each stage takes the session, the documents its predecessor kept and the folder of the other tables.  Its result is
written as Parquet and read again as the next stage's documents, so a lost executor never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxverify.llm.contamination import contamination
from wxverify.llm.language import fit_languages, identified
from wxverify.llm.line_dedup import without_repeated_lines
from wxverify.llm.near_duplicates import without_near_duplicates
from wxverify.llm.pieces import encode_documents
from wxverify.llm.tables import free_name, written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that are far from every language of the corpus.

    If no document has a language label, only those that are null or have no letter are dropped.
    """
    model = fit_languages(docs)
    name = free_name(docs, "found")
    return docs.withColumn(name, identified(F.col("text"), model)).where(~F.col(name)["rejected"]).drop(name)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out long lines that at least five documents hold, except in one of them."""
    return without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return without_near_duplicates(docs)


def benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth is text of the benchmark."""
    hit = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("contaminated")
    return docs.join(hit.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids with their source spans, and whether they decode to the text again."""
    return encode_documents(docs, round_trip=True)


STAGES = [
    ("language", known_language),
    ("repeated lines", repeated_lines),
    ("near duplicates", near_duplicates),
    ("benchmark text", benchmark_text),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
