"""Weighted benchmark of colleges, states or events.

Per entity: participation, mean rating, positive rate and revenue, each
min-max scaled to 0..100 over all entities of the slice and combined with
weights into a score. Scaling happens before any top-N cut, so scores are
relative to the slice and cannot be compared across slices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedback_analytics.functions.numeric import count_where, exact_avg, exact_sum, pct, round_half_even, sum_or_zero
from feedback_analytics.functions.ranking import first_ranked, rank_by_score
from feedback_analytics.functions.scaling import join_group_values, minmax_columns
from feedback_analytics.schema import DIMENSIONS


@dataclass(frozen=True)
class Weights:
    participation: float = 35.0
    rating: float = 25.0
    sentiment: float = 20.0
    revenue: float = 20.0

    def as_tuple(self) -> tuple[float, float, float, float]:
        return (self.participation, self.rating, self.sentiment, self.revenue)


DEFAULT_WEIGHTS = Weights()
SWEEP_WEIGHTS = [
    Weights(35, 25, 20, 20),
    Weights(100, 0, 0, 0),
    Weights(0, 100, 0, 0),
    Weights(0, 0, 100, 0),
    Weights(0, 0, 0, 100),
    Weights(25, 25, 25, 25),
    Weights(0, 0, 0, 0),
]

RANKING_COLUMNS = [
    "rank",
    "entity",
    "participants",
    "avg_rating",
    "positive_rate",
    "revenue",
    "n_participants",
    "n_rating",
    "n_positive",
    "n_revenue",
    "score",
    "revenue_share",
]


def benchmark_metrics(df: DataFrame, dim: str = "college") -> DataFrame:
    """Per non-null entity: participants, mean rating, positive rate, revenue.

    An unknown dimension gives an empty, correctly typed frame.
    """
    if dim not in df.columns:
        return df.sparkSession.createDataFrame(
            [], "entity string, participants bigint, avg_rating double, positive_rate double, revenue double"
        )
    return (
        df.where(F.col(dim).isNotNull())
        .groupBy(F.col(dim).alias("entity"))
        .agg(
            F.count("student_name").alias("participants"),
            exact_avg("rating").alias("avg_rating"),
            pct(count_where(F.col("sentiment") == "Positive"), F.count("*")).alias("positive_rate"),
            sum_or_zero("amount_paid").alias("revenue"),
        )
    )


def _scaled_metrics(metrics: DataFrame, partition_cols: list[str] | tuple[str, ...] = ()) -> DataFrame:
    return minmax_columns(
        metrics,
        {
            "n_participants": F.col("participants"),
            "n_rating": F.col("avg_rating"),
            "n_positive": F.col("positive_rate"),
            "n_revenue": F.col("revenue"),
        },
        partition_cols,
    )


def score_entities(
    metrics: DataFrame, weights: Weights = DEFAULT_WEIGHTS, partition_cols: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """Scaled metrics, weighted score (2 dp) and revenue share (2 dp) for every entity.

    Scaling bounds and the revenue total are taken within each
    `partition_cols` group (over all entities when none).
    """
    scaled = _scaled_metrics(metrics, partition_cols)
    wp, wr, ws, wv = (float(w) for w in weights.as_tuple())
    total_w = wp + wr + ws + wv
    if total_w == 0:
        total_w = 1.0
    raw = (
        F.col("n_participants") * F.lit(wp)
        + F.col("n_rating") * F.lit(wr)
        + F.col("n_positive") * F.lit(ws)
        + F.col("n_revenue") * F.lit(wv)
    ) / F.lit(total_w)
    totals = scaled.groupBy(*partition_cols).agg(exact_sum("revenue").alias("_total_revenue")) if partition_cols \
        else scaled.agg(exact_sum("revenue").alias("_total_revenue"))
    scaled = join_group_values(scaled, totals, partition_cols)
    total_rev = F.col("_total_revenue")
    return scaled.withColumn("score", round_half_even(raw, 2)).withColumn(
        "revenue_share",
        F.when(total_rev > 0, round_half_even(F.col("revenue") / total_rev * F.lit(100.0), 2)).otherwise(
            F.lit(0.0)
        ),
    ).drop("_total_revenue")


def rank_entities(scored: DataFrame, *partition_cols: str) -> DataFrame:
    """Rank by rounded score, then participants (both descending), then entity: 1..n, no ties."""
    return rank_by_score(scored, "score", [F.desc("participants"), F.col("entity")], "rank", partition_cols)


def benchmark_ranking(
    df: DataFrame, dim: str = "college", weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """The full benchmark table: every entity, scaled, scored, shared and ranked."""
    ranked = rank_entities(score_entities(benchmark_metrics(df, dim), weights))
    return ranked.select(*RANKING_COLUMNS)


def leading_entities(df: DataFrame, dim: str, weights: Weights, k: int) -> DataFrame:
    """The first k rows of the benchmark table, without ranking the others."""
    scored = score_entities(benchmark_metrics(df, dim), weights)
    order = [F.desc("score"), F.desc("participants"), F.col("entity")]
    return first_ranked(scored, order, k).select(*RANKING_COLUMNS)


def benchmark_scorecard(
    df: DataFrame, dim: str = "college", weights: Weights = DEFAULT_WEIGHTS, top_n: int = 10
) -> DataFrame:
    """The first top_n ranked entities with display rounding of rating and positive rate."""
    ranked = leading_entities(df, dim, weights, top_n)
    return ranked.select(
        "rank",
        "entity",
        "score",
        "participants",
        round_half_even("avg_rating", 2).alias("avg_rating"),
        round_half_even("positive_rate", 2).alias("positive_rate"),
        "revenue",
        "revenue_share",
    )


def benchmark_headline(
    df: DataFrame, dim: str = "college", weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Entities compared, the leader and its score; no row when nothing is ranked."""
    best = F.struct(-F.col("score"), -F.col("participants"), "entity")
    return score_entities(benchmark_metrics(df, dim), weights).agg(
        F.count("*").alias("entities"),
        F.min_by("entity", best).alias("leader"),
        F.min_by("score", best).alias("best_score"),
    ).where(F.col("entities") > 0)


def benchmark_quality_map(
    df: DataFrame, dim: str = "college", weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Scatter data: every ranked entity with unrounded rating and positive rate, score, revenue, share."""
    return benchmark_ranking(df, dim, weights).select(
        "rank", "entity", "avg_rating", "positive_rate", "participants", "score", "revenue", "revenue_share"
    )


PROFILE_METRICS = [
    ("participation", "n_participants"),
    ("rating", "n_rating"),
    ("sentiment", "n_positive"),
    ("revenue", "n_revenue"),
]


def benchmark_profiles(
    df: DataFrame, dim: str = "college", weights: Weights = DEFAULT_WEIGHTS, top_n: int = 10
) -> DataFrame:
    """Radar data: the four scaled metrics of the first min(4, top_n) entities."""
    lead = leading_entities(df, dim, weights, min(4, top_n))
    return lead.select(
        "rank",
        "entity",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(c).alias("value"))
                    for m, c in PROFILE_METRICS
                ]
            )
        ),
    )


def benchmark_all_dimensions(df: DataFrame, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Benchmark tables for college, state and event in one job, each scaled and ranked on its own.

    The slice is unpivoted to (dimension, entity) once, so all three entity
    aggregates come from one shuffle; scaling bounds, revenue totals and
    ranks are window aggregates per dimension over the entity rows.
    """
    keyed = df.select(
        "student_name",
        "rating",
        "sentiment",
        "amount_paid",
        F.inline(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("entity")) for d in DIMENSIONS])
        ),
    ).where(F.col("entity").isNotNull())
    metrics = keyed.groupBy("dimension", "entity").agg(
        F.count("student_name").alias("participants"),
        exact_avg("rating").alias("avg_rating"),
        pct(count_where(F.col("sentiment") == "Positive"), F.count("*")).alias("positive_rate"),
        sum_or_zero("amount_paid").alias("revenue"),
    )
    scored = score_entities(metrics, weights, ["dimension"])
    return rank_entities(scored, "dimension").select(
        "dimension",
        "rank",
        "entity",
        "participants",
        "avg_rating",
        "positive_rate",
        "revenue",
        "score",
        "revenue_share",
    )


def benchmark_weight_sweep(
    df: DataFrame, dim: str = "college", sweep: list[Weights] | None = None
) -> DataFrame:
    """Leader, best score and entity count under each weight vector.

    Entity metrics and their scaling are computed once; each weight vector
    is one row of a small broadcast table crossed with the scaled entities,
    and each vector's leader is picked with `min_by` over a rank key.
    """
    vectors = sweep or SWEEP_WEIGHTS
    spark = df.sparkSession
    weights_df = spark.createDataFrame(
        [tuple(float(x) for x in w.as_tuple()) for w in vectors], "wp double, wr double, ws double, wv double"
    )
    scaled = _scaled_metrics(benchmark_metrics(df, dim))
    crossed = scaled.crossJoin(F.broadcast(weights_df))
    wsum = F.col("wp") + F.col("wr") + F.col("ws") + F.col("wv")
    denom = F.when(wsum == 0, F.lit(1.0)).otherwise(wsum)
    raw = (
        F.col("n_participants") * F.col("wp")
        + F.col("n_rating") * F.col("wr")
        + F.col("n_positive") * F.col("ws")
        + F.col("n_revenue") * F.col("wv")
    ) / denom
    scored = crossed.withColumn("score", round_half_even(raw, 2))
    # Best first: highest score, then most participants, then smallest name.
    order_key = F.struct(
        (-F.col("score")).alias("s"), (-F.col("participants")).alias("p"), F.col("entity").alias("e")
    )
    return scored.groupBy("wp", "wr", "ws", "wv").agg(
        F.min_by("entity", order_key).alias("leader"),
        F.min_by("score", order_key).alias("best_score"),
        F.count("*").alias("entities"),
    )
