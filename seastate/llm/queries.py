"""Corpus queries by name: each takes a session and a folder of tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm import (
    bpe, contamination, context_trees, html_text, private_data, quality, simhash, token_counts, top_vectors, toxicity,
    vector_clusters, vector_codes,
)
from seastate.sources.tables import read_table
from seastate.storage import cut_lineage

VOCABULARY = "byte_bpe_50k.json"
MODEL_TOKENS = 512
SIMHASH_WORDS, SIMHASH_BITS = 3, 3
CLUSTER_COMPONENTS, CLUSTER_SCALE = 64, 64
CODE_SCALE = 4096
#: Labels whose sums are sent to all tasks; more of them are joined by a shuffle.
FEW_LABELS = 10_000


def vocabulary_path() -> str:
    """The vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary_path())
    return bpe.decode(encoded, vocabulary_path()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the model's context."""
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary_path())
    return counted.withColumn("over_limit", F.col("n_tokens") > MODEL_TOKENS)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contamination.find_contamination(read_table(spark, data_dir, "documents"),
                                            read_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), SIMHASH_WORDS, SIMHASH_BITS)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _held_out(part: int = 0, key: str = "doc_id"):
    """One fifth of the documents, which a model does not learn from."""
    return F.crc32(F.col(key).cast("string")) % 5 == part


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model:
    """The toxicity model of the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~_held_out())
    return toxicity.fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic."""
    score = toxicity_model(spark, data_dir).score(F.col("text"))
    scored = read_table(spark, data_dir, "documents").select("doc_id", _held_out().alias("held_out"),
                                                             score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page."""
    return html_text.extract_pages(read_table(spark, data_dir, "pages"))


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document, and the words that reveal it, as counts and digests."""
    docs = read_table(spark, data_dir, "documents")
    spans = private_data.private_spans(F.col("text"), private_data.revealing_words(docs))
    listed = lambda found: F.concat_ws(",", F.transform(
        found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in private_data.KINDS]
    return docs.select("doc_id", spans.alias("found")).select(
        "doc_id", *counts, F.sha2(listed(of(*private_data.KINDS)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, and whether to keep it."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", quality.fit(docs).score(F.col("text")).alias("score"))
    return scored.withColumn("keep", F.col("score") >= 0.5)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best other vectors, by inner product, for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", top_vectors.whole_numbers(F.col("embedding")).alias("vector"))
    return top_vectors.top_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every vector with 64 components, and how tight the clusters are."""
    vectors = read_table(spark, data_dir, "embeddings").where(F.size("embedding") == CLUSTER_COMPONENTS).select(
        "vec_id", top_vectors.whole_numbers(F.col("embedding"), CLUSTER_SCALE).alias("vector"))
    return vector_clusters.cluster(vectors).withColumn(
        "centroid_sha256", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)).drop("centroid")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of every vector, what it loses, and the loss summed over vectors of the same label."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "label", top_vectors.whole_numbers(F.col("embedding"), CODE_SCALE).alias("vector"))
    coded, books = vector_codes.encode(vectors, keep=["label"])
    coded = cut_lineage(coded)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    sums = cut_lineage(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    sums = F.broadcast(sums) if sums.count() <= FEW_LABELS else sums
    code = F.concat_ws("", F.transform("codes", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a byte model and under plain word counts."""
    scored = context_trees.score_texts(read_table(spark, data_dir, "documents"), ~_held_out(1))
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")
