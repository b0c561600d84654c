"""Approximate variants of the headline views for very large slices.

Distinct counts use mergeable HyperLogLog sketches (`hll_sketch_agg`): each
task builds a small sketch, and sketches, not values, cross the shuffle.
Below a few hundred distinct values the sketch is still in its exact list
mode, so small counts come out exact. Quantiles use `percentile_approx`,
whose per-group summary has a fixed size whatever the group's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedback_analytics.functions.numeric import exact_avg, sum_or_zero
from feedback_analytics.operators.signals import top_k_words, word_occurrences

# log2 of the sketch's register count: 2^12 registers, about 1.6% relative error.
HLL_LG_K = 12
# percentile_approx accuracy: the rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))


def approx_headline_kpis(df: DataFrame) -> DataFrame:
    """Headline figures with sketched distinct colleges and states; the rest exact."""
    return df.agg(
        F.count("*").alias("registrations"),
        F.coalesce(approx_distinct("college"), F.lit(0)).cast("bigint").alias("colleges"),
        F.coalesce(approx_distinct("state"), F.lit(0)).cast("bigint").alias("states"),
        exact_avg("rating").alias("avg_rating"),
        sum_or_zero("amount_paid").alias("revenue"),
        F.mode("event_name", deterministic=True).alias("top_event"),
    )


def approx_state_summary(df: DataFrame) -> DataFrame:
    """Per state: exact participants and revenue, sketched distinct colleges."""
    return (
        df.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.count("student_name").alias("participants"),
            F.coalesce(approx_distinct("college"), F.lit(0)).cast("bigint").alias("colleges"),
            sum_or_zero("amount_paid").alias("revenue"),
        )
    )


def approx_rating_quantiles(df: DataFrame) -> DataFrame:
    """Per event: responses and approximate quartiles that are actual rating values."""
    q = F.percentile_approx(
        F.col("rating"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), QUANTILE_ACCURACY
    )
    return (
        df.where(F.col("event_name").isNotNull())
        .groupBy("event_name")
        .agg(F.count("*").alias("responses"), q.alias("_q"))
        .select(
            "event_name",
            "responses",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
        )
    )


def approx_top_terms(df: DataFrame, stop_words: DataFrame, k: int = 60) -> DataFrame:
    """Most frequent content words per sentiment.

    Counting is exact and combined map-side, and the per-sentiment cut to k
    happens before the final shuffle, which already bounds the work by
    (distinct words per task); exact counts are within any error bound.
    """
    counts = word_occurrences(df, "sentiment", "feedback", stop_words)
    return top_k_words(counts, k).select(
        F.col("_group").alias("sentiment"), "word", "occurrences", "rank"
    )
