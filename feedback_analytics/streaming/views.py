"""Views computed from a current-version registration table (streamed or batch).

The streaming jobs keep per-key views incrementally (see `incremental`);
these functions state the same views over a whole current table, for
checking the incremental results.

All of them read the default slice (rated rows) of the current table, so a
correction that changes a row's event, hour, rating or sentiment moves its
contribution, and a correction that drops its rating removes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedback_analytics.functions.numeric import count_where, exact_avg, pct, sum_or_zero
from feedback_analytics.functions.times import utc_date
from feedback_analytics.operators.filters import default_slice

NEGATIVE_THRESHOLD = 15.0
MIN_WINDOW_ROWS = 10


def event_kpis(current: DataFrame) -> DataFrame:
    """Per event: registrations, mean rating, revenue, negative responses."""
    return (
        default_slice(current)
        .where(F.col("event_name").isNotNull())
        .groupBy("event_name")
        .agg(
            F.count("*").alias("registrations"),
            exact_avg("rating").alias("avg_rating"),
            sum_or_zero("amount_paid").alias("revenue"),
            count_where(F.col("sentiment") == "Negative").alias("negative"),
        )
    )


def hourly_sentiment(current: DataFrame) -> DataFrame:
    """Sentiment counts per event and UTC hour of registration time."""
    hourly = (
        default_slice(current)
        .where(F.col("event_name").isNotNull())
        .groupBy(F.window("registered_at", "1 hour").alias("w"), "event_name")
        .agg(
            count_where(F.col("sentiment") == "Positive").alias("positive"),
            count_where(F.col("sentiment") == "Neutral").alias("neutral"),
            count_where(F.col("sentiment") == "Negative").alias("negative"),
            F.count("*").alias("total"),
        )
    )
    return hourly.select(F.col("w.start").alias("window_start"), "event_name", "positive", "neutral", "negative", "total")


def negative_spikes(
    current: DataFrame, threshold: float = NEGATIVE_THRESHOLD, min_rows: int = MIN_WINDOW_ROWS
) -> DataFrame:
    """Event-hours with at least min_rows responses and a negative share above threshold."""
    hourly = hourly_sentiment(current).withColumn("negative_pct", pct(F.col("negative"), F.col("total")))
    return hourly.where(
        (F.col("total") >= min_rows) & (F.col("negative_pct") > F.lit(float(threshold)))
    ).select("window_start", "event_name", "total", "negative", "negative_pct")


def daily_revenue(current: DataFrame, goal: float = 150000.0) -> DataFrame:
    """Per UTC registration day: rows, revenue, running revenue and goal progress.

    The running total is a window over the per-day rows (a few hundred per
    year), not over registrations.
    """
    per_day = (
        default_slice(current)
        .groupBy(utc_date("registered_at").alias("day"))
        .agg(F.count("*").alias("registrations"), sum_or_zero("amount_paid").alias("revenue"))
    )
    running = F.sum("revenue").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    out = per_day.withColumn("cumulative_revenue", running)
    progress = (
        F.least(F.col("cumulative_revenue") / F.lit(float(goal)) * F.lit(100.0), F.lit(100.0))
        if goal > 0
        else F.lit(0.0)
    )
    return out.withColumn("goal_pct", progress)

