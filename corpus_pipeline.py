"""Prepare a document corpus for language-model training.

Five stages, each working on all that the one before it kept: toxic documents
go, one document of each near-duplicate group stays, documents that contain a
benchmark item go, personal data is masked, and what remains is encoded. Every
stage's result is written as Parquet and read back, so a lost executor costs no
more than the stage at hand.

    from corpus_pipeline import run
    run(spark, "/path/to/tables").write.parquet("/path/to/tokens")
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm import bpe, contamination, private_data, queries, simhash, toxicity
from seastate.sources.tables import read_table
from seastate.storage import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(docs["text"]) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows that repeat a document's id are that document and stay together, and so
    do rows without an id.
    """
    groups = simhash.near_duplicates(docs, queries.SIMHASH_WORDS, queries.SIMHASH_BITS)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return contamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and words that reveal it masked."""
    masked = docs.withColumn("text", private_data.masked(F.col("text"), private_data.revealing_words(docs)))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    encoded = bpe.encode(docs, queries.vocabulary_path())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark items", drop_benchmark_items),
    ("personal data", mask_private_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the last one's result."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for place, (name, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{place}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
