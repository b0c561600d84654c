"""The feedback tagging and word-cloud rules applied to any free-text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedback_analytics.functions.text import emotion_of, signal_tokens, themes_of
from feedback_analytics.operators.signals import top_k_words, word_occurrences


def document_signal_tags(docs: DataFrame, text_col: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document: token count, dominant emotion and themes (null text counts as '')."""
    tokens = docs.select(key, signal_tokens(text_col).alias("_tokens"))
    return tokens.select(
        key,
        F.size("_tokens").cast("int").alias("token_count"),
        emotion_of("_tokens").alias("emotion"),
        themes_of("_tokens").alias("themes"),
    )


def document_top_terms(docs: DataFrame, stop_words: DataFrame, k: int = 60, group_col: str = "lang",
                       text_col: str = "text") -> DataFrame:
    """Top k content words per group (null group is its own group), with rank and weight."""
    counts = word_occurrences(docs, group_col, text_col, stop_words)
    return top_k_words(counts, k).select(
        F.col("_group").alias(group_col), "word", "occurrences", "rank", "weight"
    )
