"""Loading raw registrations into the cleaned, scored registration table.

The raw export re-sends corrected rows with the same `reg_id` and a later
`received_at`, and repeats some rows exactly. The current table keeps the
latest version per `reg_id`, maps null tokens to null, parses the numeric
text and scores the feedback.

Deduplication is a `row_number` window partitioned by `reg_id` and filtered
to 1: Spark plans it as a partial group limit before the shuffle (so repeats
are dropped map-side) and, unlike a struct-valued aggregate, it lets column
pruning reach the Parquet scan when a query needs only a few columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedback_analytics.functions.cleaning import (
    is_bad_number,
    is_blank,
    is_null_token,
    null_tokens_to_null,
    parse_number,
)
from feedback_analytics.functions.sentiment import score_sentiment
from feedback_analytics.schema import NUMERIC_TEXT_COLUMNS, STRING_COLUMNS


def clean_registrations(raw: DataFrame) -> DataFrame:
    """Null tokens become null in every text column; rating and amount_paid become doubles.

    Null feedback becomes ''. Unreadable numbers become null; the row stays.
    """
    out = []
    for field in raw.schema.fields:
        name = field.name
        c = F.col(name)
        if name in NUMERIC_TEXT_COLUMNS:
            out.append(parse_number(c).alias(name))
        elif name == "feedback":
            out.append(F.coalesce(null_tokens_to_null(c), F.lit("")).alias(name))
        elif name in STRING_COLUMNS:
            out.append(null_tokens_to_null(c).alias(name))
        else:
            out.append(c)
    return raw.select(*out)


def latest_versions(raw: DataFrame, key: str = "reg_id", order: str = "received_at") -> DataFrame:
    """One row per key: the row with the greatest `order`; exact copies count once."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return raw.withColumn("_version_rank", F.row_number().over(w)).where(
        F.col("_version_rank") == 1
    ).drop("_version_rank")


def current_registrations(raw: DataFrame) -> DataFrame:
    """Cleaned latest version of every registration, not yet scored."""
    return clean_registrations(latest_versions(raw))


def ingest_registrations(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The scored registration table: current version per reg_id plus polarity, subjectivity, sentiment."""
    return score_sentiment(current_registrations(raw), lexicon, key_cols=["reg_id"])


def score_export(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every row of a registration desk's export, cleaned and scored. It has no ids, so equal rows all stay."""
    numbered = clean_registrations(raw).withColumn("_row", F.monotonically_increasing_id())
    return score_sentiment(numbered, lexicon, key_cols=["_row"]).select(*raw.columns, "polarity", "subjectivity", "sentiment")


def score_feedback_versions(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sentiment of every distinct (reg_id, received_at) version, before deduplication."""
    versions = raw.select("reg_id", "received_at", "feedback").dropDuplicates(
        ["reg_id", "received_at"]
    )
    cleaned = versions.select(
        "reg_id", "received_at", F.coalesce(null_tokens_to_null(F.col("feedback")), F.lit("")).alias("feedback")
    )
    scored = score_sentiment(cleaned, lexicon, key_cols=["reg_id", "received_at"])
    return scored.select("reg_id", "received_at", "polarity", "subjectivity", "sentiment")


def quarantine_bad_registrations(raw: DataFrame) -> DataFrame:
    """Rows whose rating or amount text is present but unreadable, with which field is bad.

    One row per distinct (reg_id, received_at); copies are identical, so any
    of them carries the original texts.
    """
    flagged = raw.select(
        "reg_id",
        "received_at",
        F.col("rating").alias("rating_raw"),
        F.col("amount_paid").alias("amount_raw"),
        is_bad_number(F.col("rating")).alias("bad_rating"),
        is_bad_number(F.col("amount_paid")).alias("bad_amount"),
    ).where(F.col("bad_rating") | F.col("bad_amount"))
    return flagged.dropDuplicates(["reg_id", "received_at"])


def registration_versions(raw: DataFrame) -> DataFrame:
    """Registrations that arrived more than once: rows, versions, first/last arrival, what changed.

    The earliest and latest versions' texts are picked with min_by/max_by on
    `received_at` inside one aggregation (copies are identical, so ties are
    harmless); the aggregation combines partially before the shuffle, so a
    hot id does not pile up in one task.
    """
    grouped = raw.groupBy("reg_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct("received_at").alias("versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min_by(F.struct("rating", "feedback"), "received_at").alias("_first"),
        F.max_by(F.struct("rating", "feedback"), "received_at").alias("_last"),
    )
    return grouped.where(F.col("rows") > 1).select(
        "reg_id",
        "rows",
        "versions",
        "first_received",
        "last_received",
        (~F.col("_first.rating").eqNullSafe(F.col("_last.rating"))).alias("rating_changed"),
        (~F.col("_first.feedback").eqNullSafe(F.col("_last.feedback"))).alias("feedback_changed"),
    )


def column_quality_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, nulls, null tokens, blanks, unreadable numbers and distinct values.

    Each row is unpivoted into narrow (column, value) pairs, counted per
    distinct value with a partial aggregate (repeated values collapse before
    the shuffle), and rolled up per column; every counter is a function of
    the value, so one pass gives them all. Values are compared as text, which
    keeps distinct timestamps and ids distinct.
    """
    pairs = raw.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col(f.name).cast("string").alias("value"),
                        F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"),
                    )
                    for f in raw.schema.fields
                ]
            )
        )
    )
    per_value = pairs.groupBy("column_name", "value", "is_text").agg(F.count("*").alias("n"))
    v, n = F.col("value"), F.col("n")
    token = F.col("is_text") & is_null_token(v)
    blank = F.col("is_text") & is_blank(v)
    bad = F.col("column_name").isin(*NUMERIC_TEXT_COLUMNS) & is_bad_number(v)

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    counted = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        total(v.isNull()).alias("nulls"),
        total(token).alias("null_tokens"),
        total(blank).alias("blank"),
        total(bad).alias("bad_numbers"),
        F.count(v).alias("distinct_values"),
    )
    # An empty table also has its columns.
    names = raw.sparkSession.createDataFrame([(f.name,) for f in raw.schema.fields], "column_name string")
    return names.join(counted, "column_name", "left").na.fill(0)
