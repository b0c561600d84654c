"""Runnable jobs over a data folder: each reads its whole table and returns one row per input row.

Every function takes (spark, data_dir), where the folder holds `<name>.parquet` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedback_analytics.llm import decontamination, html_content, mixing, near_duplicates, personal_data, quality, repeated_passages, repeated_windows, text_search, token_files, vector_clusters


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to source weights: the words the mix takes of each."""
    return mixing.mixed_sizes(_read(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the 13-word windows it shares with the benchmark items."""
    judged = decontamination.contamination(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ","), 256)
    return judged.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated"
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents: 3-word shingles, at least 85 per cent in common; the smallest id is kept."""
    found = near_duplicates.near_duplicates(_read(spark, data_dir, "documents"), words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document."""
    return personal_data.personal_data(_read(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as entropy-coded token files and list what the files hold."""
    return token_files.token_index(_read(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article of every web page."""
    return html_content.page_texts(_read(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a network learnt from four fifths of the labels."""
    docs = _read(spark, data_dir, "documents")
    net = quality.learn_quality(docs, _read(spark, data_dir, "labels"))
    scored = quality.quality_scores(docs, net)
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from every document what repeats 50 bytes or more of an earlier one."""
    return repeated_passages.removal_report(_read(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten documents most like each twentieth document, among all."""
    return text_search.similar_documents(_read(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all vectors of 64 components around 16 centroids."""
    return vector_clusters.cluster_report(_read(spark, data_dir, "embeddings"))


def document_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from every document the passages of 50 words or more that an earlier one has."""
    return repeated_windows.removal_report(_read(spark, data_dir, "documents"))
