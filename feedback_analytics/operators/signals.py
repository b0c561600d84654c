"""Feedback signal views: emotion, themes, confidence, tone, terms and risk.

The signal table adds, to each row of a slice, its tokens, dominant
emotion, signal confidence and band, and root-cause themes. All of it is
built from one tokenisation per row, with Spark array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedback_analytics.functions.lexicons import CONFIDENCE_BANDS, NO_THEME, THEME_WORDS
from feedback_analytics.functions.numeric import count_where, exact_avg, exact_sum, pct, round_half_even
from feedback_analytics.functions.ranking import first_ranked, rank_by_score
from feedback_analytics.functions.scaling import minmax_columns
from feedback_analytics.functions.sentiment import NEGATIVE_BELOW, POSITIVE_ABOVE
from feedback_analytics.functions.text import (
    CONTENT_WORD_PATTERN,
    confidence_band,
    content_words_as_written,
    signal_confidence,
    signal_tokens,
    with_signal_columns,
)

SIGNAL_COLUMNS = [
    "reg_id",
    "event_name",
    "state",
    "college",
    "rating",
    "polarity",
    "subjectivity",
    "sentiment",
    "tokens",
    "emotion",
    "confidence",
    "band",
    "themes",
]


def with_confidence(df: DataFrame) -> DataFrame:
    """Add token_count, confidence and band (needs polarity and sentiment). A signal table has its confidence already."""
    if {"confidence", "band"} <= set(df.columns):
        return df
    with_tokens = df.withColumn("token_count", F.size(signal_tokens("feedback")))
    return with_tokens.withColumn(
        "confidence",
        signal_confidence(F.col("token_count"), F.col("polarity"), F.col("sentiment")),
    ).withColumn("band", confidence_band(F.col("confidence")))


def with_signals(df: DataFrame) -> DataFrame:
    """Add tokens, emotion, confidence, band and themes. A signal table has them already and stays as it is."""
    if {"emotion", "confidence", "band"} <= set(df.columns):
        return df
    sig = with_signal_columns(df)
    return sig.withColumn(
        "confidence", signal_confidence(F.col("token_count"), F.col("polarity"), F.col("sentiment"))
    ).withColumn("band", confidence_band(F.col("confidence")))


def build_signal_table(df: DataFrame, *more: str | Column) -> DataFrame:
    """The slice with tokens, emotion, confidence, band and themes per response, and with `more` of its columns."""
    return with_signals(df).select(*SIGNAL_COLUMNS, *more)


def tag_feedback_emotion(df: DataFrame) -> DataFrame:
    return with_signal_columns(df).select("reg_id", "emotion")


def tag_feedback_themes(df: DataFrame) -> DataFrame:
    return with_signal_columns(df).select("reg_id", "themes")


def score_signal_confidence(df: DataFrame) -> DataFrame:
    return with_confidence(df).select(
        "reg_id", F.col("token_count").cast("int").alias("token_count"), "confidence", "band"
    )


def emotion_counts(signal: DataFrame) -> DataFrame:
    """Rows per occurring emotion, numbered largest first (ties by label)."""
    counts = signal.groupBy("emotion").agg(F.count("*").alias("responses"))
    w = Window.orderBy(F.col("responses").desc(), F.col("emotion"))
    return counts.withColumn("pos", F.row_number().over(w))


ALL_THEMES = [*THEME_WORDS, NO_THEME]


def _theme_counts(signal: DataFrame, by: list[str]) -> DataFrame:
    """Per `by` group and theme: mentions by sentiment, for themes with at least one mention.

    A response mentions each theme in its `themes` list once. The theme list
    is fixed, so every (theme, sentiment) count is a conditional count in one
    aggregate; the small result is unpivoted to one row per theme. No
    response row is multiplied.
    """
    aggs = []
    for i, theme in enumerate(ALL_THEMES):
        hit = F.array_contains(F.col("themes"), F.lit(theme))
        for label in ("Positive", "Neutral", "Negative"):
            aggs.append(count_where(hit & (F.col("sentiment") == label)).alias(f"_t{i}_{label}"))
        aggs.append(count_where(hit).alias(f"_t{i}_total"))
    grouped = signal.groupBy(*by).agg(*aggs) if by else signal.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(theme).alias("theme"),
                F.col(f"_t{i}_Positive").alias("positive"),
                F.col(f"_t{i}_Neutral").alias("neutral"),
                F.col(f"_t{i}_Negative").alias("negative"),
                F.col(f"_t{i}_total").alias("total"),
            )
            for i, theme in enumerate(ALL_THEMES)
        ]
    )
    return grouped.select(*by, F.inline(rows)).where(F.col("total") > 0)


def theme_sentiment_matrix(signal: DataFrame) -> DataFrame:
    """Theme mentions by sentiment; a response counts once for each theme it hits."""
    return _theme_counts(signal, [])


def confidence_distribution(df: DataFrame) -> DataFrame:
    """Rows per confidence band, all three bands present, in band order."""
    scored = with_confidence(df)
    counts = scored.agg(
        *[count_where(F.col("band") == b).alias(b) for b in CONFIDENCE_BANDS]
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(b).alias("band"),
                        F.lit(i + 1).alias("band_order"),
                        F.col(b).alias("responses"),
                    )
                    for i, b in enumerate(CONFIDENCE_BANDS)
                ]
            )
        )
    )


def average_confidence(df: DataFrame) -> DataFrame:
    """Mean signal confidence over the slice (0 when empty) and the row count."""
    return with_confidence(df).agg(
        F.count("*").alias("responses"),
        F.coalesce(exact_avg("confidence"), F.lit(0.0)).alias("avg_confidence"),
    )


def sentiment_signal(df: DataFrame) -> DataFrame:
    """Overall tone: mean polarity and subjectivity, direction label, 0..100 strength."""
    means = df.agg(
        F.coalesce(exact_avg("polarity"), F.lit(0.0)).alias("avg_polarity"),
        F.coalesce(exact_avg("subjectivity"), F.lit(0.0)).alias("avg_subjectivity"),
    )
    p = F.col("avg_polarity")
    return means.select(
        "avg_polarity",
        "avg_subjectivity",
        F.when(p > POSITIVE_ABOVE, F.lit("POSITIVE SIGNAL"))
        .when(p < NEGATIVE_BELOW, F.lit("NEGATIVE SIGNAL"))
        .otherwise(F.lit("NEUTRAL SIGNAL"))
        .alias("direction"),
        F.least(F.abs(p) * F.lit(400.0), F.lit(100.0)).alias("strength"),
    )


def event_sentiment_matrix(df: DataFrame) -> DataFrame:
    """Per non-null event: rows per sentiment, always all three columns."""
    return (
        df.where(F.col("event_name").isNotNull())
        .groupBy("event_name")
        .agg(
            count_where(F.col("sentiment") == "Positive").alias("positive"),
            count_where(F.col("sentiment") == "Neutral").alias("neutral"),
            count_where(F.col("sentiment") == "Negative").alias("negative"),
        )
    )


def word_occurrences(
    df: DataFrame, group_col: str, text_col: str, stop_words: DataFrame
) -> DataFrame:
    """(group, word) -> occurrences of content words, stop words removed.

    Words are exploded per row and counted with a partial aggregate before
    the shuffle. Stop words leave through a left anti join; the stop list is
    a small fixed table, which Spark broadcasts by its size estimate.
    """
    words = df.select(
        F.col(group_col).alias("_group"),
        F.explode(content_words_as_written(F.col(text_col))).alias("_w"),
    ).select("_group", F.lower("_w").alias("word"))
    stops = stop_words.select(F.lower(F.col("word")).alias("word")).distinct()
    kept = words.join(stops, "word", "left_anti")
    return kept.groupBy("_group", "word").agg(F.count("*").alias("occurrences"))


def top_k_words(counts: DataFrame, k: int) -> DataFrame:
    """Top k words per group by occurrences (ties by word), with rank and weight.

    The rank filter lets Spark cut each group to k rows on the map side
    before the shuffle, so a group's vocabulary never has to meet in one task.
    """
    w = Window.partitionBy("_group").orderBy(F.col("occurrences").desc(), F.col("word"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    best = F.max("occurrences").over(Window.partitionBy("_group"))
    return top.withColumn("weight", F.col("occurrences") / best)


def top_terms(df: DataFrame, stop_words: DataFrame, k: int = 60) -> DataFrame:
    """Word-cloud data: the k most frequent content words per sentiment."""
    counts = word_occurrences(df, "sentiment", "feedback", stop_words)
    return top_k_words(counts, k).select(
        F.col("_group").alias("sentiment"), "word", "occurrences", "rank", "weight"
    )


def rating_drivers(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Words and two-word phrases of the feedback, with the ratings of the responses that have them.

    `points` is what a term's responses add to the sum of ratings beyond the slice's mean:
    negative for what to fix, positive for what to keep. A term counts once per response.
    """
    following = rf"{CONTENT_WORD_PATTERN}(?=[ \t\r\n]+({CONTENT_WORD_PATTERN}))"
    found = lambda pattern, group: F.transform(F.regexp_extract_all("feedback", F.lit(pattern), F.lit(group)), F.lower)
    pair = lambda a, b: F.struct(a.alias("word"), b.alias("next"))
    single = F.transform(found(CONTENT_WORD_PATTERN, 0), lambda w: pair(w, F.lit(None).cast("string")))
    terms = F.array_distinct(F.concat(single, F.zip_with(found(following, 0), found(following, 1), pair)))
    stops = stop_words.select(F.lower("word").alias("word")).distinct()
    rows = df.select("rating", F.inline(terms)).join(stops, "word", "left_anti").join(stops.toDF("next"), "next", "left_anti")
    counted = rows.groupBy(F.concat_ws(" ", "word", "next").alias("term")).agg(
        F.count("*").alias("responses"), exact_avg("rating").alias("avg_rating"), exact_sum("rating").alias("total")
    )
    mean = F.broadcast(df.agg(exact_avg("rating").alias("mean")))  # one row
    return counted.join(mean).select("term", "responses", "avg_rating", (F.col("total") - F.col("responses") * F.col("mean")).alias("points"))


def risk_metrics(df: DataFrame, dim: str = "event_name") -> DataFrame:
    """Per non-null entity: participants, mean rating, negative rate, mean confidence."""
    scored = with_confidence(df)
    return (
        scored.where(F.col(dim).isNotNull())
        .groupBy(F.col(dim).alias("entity"))
        .agg(
            F.count("student_name").alias("participants"),
            exact_avg("rating").alias("avg_rating"),
            pct(count_where(F.col("sentiment") == "Negative"), F.count("*")).alias("negative_rate"),
            exact_avg("confidence").alias("avg_confidence"),
        )
    )


RISK_DRIVERS = {
    "_n_neg": lambda: F.col("negative_rate"),
    "_n_rating": lambda: F.lit(5.0) - F.col("avg_rating"),
    "_n_conf": lambda: F.lit(100.0) - F.col("avg_confidence"),
}


def with_risk_score(metrics: DataFrame, partition_cols: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Add risk_score = N(negative_rate)*0.5 + N(5 - avg_rating)*0.35 + N(100 - avg_confidence)*0.15.

    N scales over the rows of each `partition_cols` group.
    """
    scaled = minmax_columns(metrics, {k: f() for k, f in RISK_DRIVERS.items()}, partition_cols)
    return scaled.withColumn(
        "risk_score",
        F.col("_n_neg") * F.lit(0.5) + F.col("_n_rating") * F.lit(0.35) + F.col("_n_conf") * F.lit(0.15),
    ).drop(*RISK_DRIVERS)


def risk_ranking(df: DataFrame, dim: str = "event_name") -> DataFrame:
    """Every entity with its risk score (0..100), highest first, ranked 1..n."""
    scored = with_risk_score(risk_metrics(df, dim))
    ranked = rank_by_score(scored, "risk_score", [F.col("entity")])
    return ranked.select(
        "rank", "entity", "participants", "avg_rating", "negative_rate", "avg_confidence", "risk_score"
    )


def risk_alerts(df: DataFrame, dim: str = "event_name", k: int = 8) -> DataFrame:
    """The k highest-risk entities, drivers rounded to 2 dp after ranking."""
    ranked = first_ranked(with_risk_score(risk_metrics(df, dim)), [F.desc("risk_score"), F.col("entity")], k)
    return ranked.select(
        "rank",
        "entity",
        round_half_even("risk_score", 2).alias("risk_score"),
        round_half_even("negative_rate", 2).alias("negative_rate"),
        round_half_even("avg_rating", 2).alias("avg_rating"),
        round_half_even("avg_confidence", 2).alias("avg_confidence"),
        "participants",
    )


def signal_trend(df: DataFrame, dim: str = "event_name") -> DataFrame:
    """Per non-null entity: participants, mean polarity and subjectivity, positive rate."""
    return (
        df.where(F.col(dim).isNotNull())
        .groupBy(F.col(dim).alias("entity"))
        .agg(
            F.count("student_name").alias("participants"),
            exact_avg("polarity").alias("avg_polarity"),
            exact_avg("subjectivity").alias("avg_subjectivity"),
            pct(count_where(F.col("sentiment") == "Positive"), F.count("*")).alias("positive_rate"),
        )
    )


def college_theme_profile(signal: DataFrame) -> DataFrame:
    """Per (college, theme): mentions, negative mentions and their share."""
    counts = _theme_counts(signal.where(F.col("college").isNotNull()), ["college"])
    return counts.select(
        "college",
        "theme",
        F.col("total").alias("mentions"),
        "negative",
        pct(F.col("negative"), F.col("total")).alias("negative_pct"),
    )


def emotion_by_event(signal: DataFrame) -> DataFrame:
    """Per (event, emotion) that occurs: responses and share of the event's rows."""
    counts = (
        signal.where(F.col("event_name").isNotNull())
        .groupBy("event_name", "emotion")
        .agg(F.count("*").alias("responses"))
    )
    per_event = F.sum("responses").over(Window.partitionBy("event_name"))
    return counts.withColumn("share_pct", pct(F.col("responses"), per_event))


def risk_all_dimensions(df: DataFrame) -> DataFrame:
    """Risk tables for event, state and college in one job, each scaled and ranked on its own.

    The slice is unpivoted to (dimension, entity) once, so the three entity
    aggregates share one shuffle; bounds are per dimension.
    """
    scored = with_confidence(df)
    keyed = scored.select(
        "student_name",
        "rating",
        "sentiment",
        "confidence",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(d).alias("dimension"), F.col(d).alias("entity"))
                    for d in ("event_name", "state", "college")
                ]
            )
        ),
    ).where(F.col("entity").isNotNull())
    metrics = keyed.groupBy("dimension", "entity").agg(
        F.count("student_name").alias("participants"),
        exact_avg("rating").alias("avg_rating"),
        pct(count_where(F.col("sentiment") == "Negative"), F.count("*")).alias("negative_rate"),
        exact_avg("confidence").alias("avg_confidence"),
    )
    scored_rows = with_risk_score(metrics, ["dimension"])
    ranked = rank_by_score(scored_rows, "risk_score", [F.col("entity")], "rank", ["dimension"])
    return ranked.select(
        "dimension", "rank", "entity", "participants", "avg_rating", "negative_rate", "avg_confidence", "risk_score"
    )
