"""Participation, rating and revenue summaries over a slice of scored registrations.

Grouped summaries drop null keys; whole-slice figures keep those rows.
"Participants" counts non-null names (never distinct); "registrations"
counts rows. Every aggregate combines partially before its shuffle, so a
college holding a large share of rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedback_analytics.functions.numeric import count_where, exact_avg, exact_sum, pct, round_half_even, sum_or_zero
from feedback_analytics.functions.times import utc_date


def _ordered_pos(df: DataFrame, *order, name: str = "pos") -> DataFrame:
    """Number the rows of a small per-entity table 1..n in the given order."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def headline_kpis(df: DataFrame) -> DataFrame:
    """One row: registrations, distinct colleges and states, mean rating, revenue, top event."""
    return df.agg(
        F.count("*").alias("registrations"),
        F.count_distinct("college").alias("colleges"),
        F.count_distinct("state").alias("states"),
        exact_avg("rating").alias("avg_rating"),
        sum_or_zero("amount_paid").alias("revenue"),
        F.mode("event_name", deterministic=True).alias("top_event"),
    )


def state_summary(df: DataFrame) -> DataFrame:
    """Per non-null state: participants, distinct colleges and revenue."""
    return (
        df.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.count("student_name").alias("participants"),
            F.count_distinct("college").alias("colleges"),
            sum_or_zero("amount_paid").alias("revenue"),
        )
    )


def event_counts(df: DataFrame) -> DataFrame:
    """Rows per non-null event, numbered largest first (ties by name)."""
    counts = (
        df.where(F.col("event_name").isNotNull())
        .groupBy("event_name")
        .agg(F.count("*").alias("registrations"))
    )
    return _ordered_pos(counts, F.col("registrations").desc(), F.col("event_name"))


def rating_counts(df: DataFrame) -> DataFrame:
    """(event, rating) -> responses: the compact input of the rating views."""
    return (
        df.where(F.col("event_name").isNotNull())
        .groupBy("event_name", "rating")
        .agg(F.count("*").alias("responses"))
    )


def rating_distribution(df: DataFrame) -> DataFrame:
    """Per event and rating value: responses and their share of the event's rows."""
    counts = rating_counts(df)
    per_event = F.sum("responses").over(Window.partitionBy("event_name"))
    return counts.withColumn("share_pct", pct(F.col("responses"), per_event))


def rating_box_stats(df: DataFrame) -> DataFrame:
    """Per event: linear-interpolation quartiles, 1.5 IQR whiskers and outlier count.

    Works on (event, rating, count) rows rather than base rows: quartiles
    are a `percentile` window aggregate with a frequency column over each
    event's few distinct ratings, and whiskers and outliers a grouped
    aggregate of the same rows. The base table is aggregated once.
    """
    w = Window.partitionBy("event_name")
    q = F.percentile(F.col("rating"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("responses"))
    counts = rating_counts(df).withColumn("_q", q.over(w)).withColumn("_n", F.sum("responses").over(w))
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    lo = q1 - F.lit(1.5) * (q3 - q1)
    hi = q3 + F.lit(1.5) * (q3 - q1)
    marked = counts.select(
        "event_name", "rating", "responses", "_n",
        q1.alias("q1"), med.alias("median"), q3.alias("q3"), lo.alias("_lo"), hi.alias("_hi"),
    )
    return marked.groupBy("event_name").agg(
        F.first("_n").alias("responses"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("rating") >= F.col("_lo"), F.col("rating"))).alias("lower_whisker"),
        F.max(F.when(F.col("rating") <= F.col("_hi"), F.col("rating"))).alias("upper_whisker"),
        F.coalesce(
            F.sum(F.when((F.col("rating") < F.col("_lo")) | (F.col("rating") > F.col("_hi")), F.col("responses"))),
            F.lit(0),
        ).cast("bigint").alias("outliers"),
    )


FUNNEL_STAGES = ["Registered", "Gave Meaningful Feedback", "Rated 5 Stars"]


def engagement_funnel(df: DataFrame) -> DataFrame:
    """Three independent stage counts: all rows, feedback over 10 characters, rating exactly 5."""
    counts = df.agg(
        F.count("*").alias("s1"),
        count_where(F.length("feedback") > 10).alias("s2"),
        count_where(F.col("rating") == 5.0).alias("s3"),
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("stage"),
                        F.lit(label).alias("label"),
                        F.col(f"s{i + 1}").alias("responses"),
                    )
                    for i, label in enumerate(FUNNEL_STAGES)
                ]
            )
        )
    )


def revenue_by_event(df: DataFrame) -> DataFrame:
    """Revenue per non-null event."""
    return (
        df.where(F.col("event_name").isNotNull())
        .groupBy("event_name")
        .agg(sum_or_zero("amount_paid").alias("revenue"))
    )


def revenue_by_event_type(df: DataFrame) -> DataFrame:
    """Revenue per exact event type with its share of all types, 2 dp; 0 when the total is not positive."""
    per_type = (
        df.where(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(sum_or_zero("amount_paid").alias("revenue"))
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return per_type.withColumn(
        "share_pct",
        F.when(total > 0, round_half_even(F.col("revenue") / total * F.lit(100.0), 2)).otherwise(
            F.lit(0.0)
        ),
    )


def revenue_goal(df: DataFrame, goal: float = 150000.0) -> DataFrame:
    """Revenue against a goal: capped progress percentage and a status label."""
    g = F.lit(float(goal))
    pct_col = (
        F.least(F.col("revenue") / g * F.lit(100.0), F.lit(100.0))
        if goal > 0
        else F.lit(0.0)
    )
    return (
        df.agg(sum_or_zero("amount_paid").alias("revenue"))
        .select(g.alias("goal"), "revenue", pct_col.alias("pct"))
        .withColumn(
            "status",
            F.when(F.col("pct") >= 80, F.lit("ON TARGET"))
            .when(F.col("pct") >= 50, F.lit("PROGRESSING"))
            .otherwise(F.lit("BELOW TARGET")),
        )
    )


def top_colleges(df: DataFrame, k: int = 10) -> DataFrame:
    """The k colleges with most rows, ties by name; a distributed top-k, then numbering of k rows."""
    counts = (
        df.where(F.col("college").isNotNull())
        .groupBy("college")
        .agg(F.count("*").alias("registrations"))
    )
    top = counts.orderBy(F.col("registrations").desc(), F.col("college")).limit(k)
    return _ordered_pos(top, F.col("registrations").desc(), F.col("college"), name="rank").select(
        "rank", "college", "registrations"
    )


def happiest_college(df: DataFrame) -> DataFrame:
    """The college with the highest positive share (ties by name), with that share and its rows."""
    per_college = (
        df.where(F.col("college").isNotNull())
        .groupBy("college")
        .agg(
            pct(count_where(F.col("sentiment") == "Positive"), F.count("*")).alias("positive_pct"),
            F.count("*").alias("registrations"),
        )
    )
    return per_college.orderBy(F.col("positive_pct").desc(), F.col("college")).limit(1)


def college_quality_trend(df: DataFrame) -> DataFrame:
    """Per college and month of registration (UTC): mean rating and negative share, beside those of its month before.

    The month before is the latest earlier one with registrations. Rows are added up per
    college and month first, so the comparison reads a row per month.
    """
    monthly = (
        df.where(F.col("college").isNotNull())
        .groupBy("college", F.trunc(utc_date("registered_at"), "month").alias("month"))
        .agg(
            F.count("*").alias("registrations"),
            exact_avg("rating").alias("avg_rating"),
            pct(count_where(F.col("sentiment") == "Negative"), F.count("*")).alias("negative_pct"),
        )
    )
    before = Window.partitionBy("college").orderBy("month")
    figures = ("avg_rating", "negative_pct")
    return monthly.select("*", *[F.lag(c).over(before).alias(f"previous_{c}") for c in figures])


KPI_LEVELS = ["state_event", "state", "event", "all"]


def kpi_cube(df: DataFrame) -> DataFrame:
    """Headline figures per (state, event), per state, per event and overall, from one pass.

    One grouping-sets aggregate computes all four levels. A null state or
    event leaves the row out of the levels grouped by that column only. The
    overall row exists even for an empty slice: a default row is unioned in
    and a small final aggregate keeps the real row when there is one, so the
    slice is still read once.
    """
    by_state, by_event = F.grouping("state") == 0, F.grouping("event_name") == 0
    cube = df.groupingSets(
        [["state", "event_name"], ["state"], ["event_name"], []], "state", "event_name"
    ).agg(
        F.when(by_state & by_event, F.lit("state_event"))
        .when(by_state, F.lit("state"))
        .when(by_event, F.lit("event"))
        .otherwise(F.lit("all"))
        .alias("level"),
        F.count("*").alias("registrations"),
        exact_avg("rating").alias("avg_rating"),
        exact_sum("amount_paid").alias("revenue"),
        pct(count_where(F.col("sentiment") == "Negative"), F.count("*")).alias("negative_pct"),
    )
    kept = cube.where(
        (F.col("level") == "all")
        | ((F.col("level") == "state") & F.col("state").isNotNull())
        | ((F.col("level") == "event") & F.col("event_name").isNotNull())
        | ((F.col("level") == "state_event") & F.col("state").isNotNull() & F.col("event_name").isNotNull())
    )
    default_all = df.sparkSession.createDataFrame(
        [("all", None, None, 0, None, None, None)],
        "level string, state string, event_name string, registrations bigint, avg_rating double, "
        "revenue double, negative_pct double",
    )
    both = kept.select(*default_all.columns).unionByName(default_all)
    best = F.max_by(F.struct("avg_rating", "revenue", "negative_pct"), "registrations")
    return both.groupBy("level", "state", "event_name").agg(
        F.max("registrations").alias("registrations"), best.alias("_v")
    ).select(
        "level",
        "state",
        "event_name",
        "registrations",
        F.col("_v.avg_rating").alias("avg_rating"),
        F.coalesce(F.col("_v.revenue"), F.lit(0.0)).alias("revenue"),
        F.col("_v.negative_pct").alias("negative_pct"),
    )


def state_event_matrix(df: DataFrame) -> DataFrame:
    """Registrations and revenue for every (state, event) pair that occurs, both non-null."""
    return (
        df.where(F.col("state").isNotNull() & F.col("event_name").isNotNull())
        .groupBy("state", "event_name")
        .agg(F.count("*").alias("registrations"), sum_or_zero("amount_paid").alias("revenue"))
    )


def event_scorecards(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per event: participation, sentiment mix, funnel stages, revenue and seat fill.

    The slice is aggregated to one row per event first; only that small
    result is joined to the catalogue (exact name match).
    """
    per_event = (
        df.where(F.col("event_name").isNotNull())
        .groupBy("event_name")
        .agg(
            F.count("*").alias("registrations"),
            exact_avg("rating").alias("avg_rating"),
            count_where(F.col("sentiment") == "Positive").alias("positive"),
            count_where(F.col("sentiment") == "Neutral").alias("neutral"),
            count_where(F.col("sentiment") == "Negative").alias("negative"),
            count_where(F.length("feedback") > 10).alias("meaningful_feedback"),
            count_where(F.col("rating") == 5.0).alias("rated_5"),
            sum_or_zero("amount_paid").alias("revenue"),
        )
    )
    seats = catalogue.select("event_name", "capacity")
    return per_event.join(seats, "event_name", "left").withColumn(
        "fill_pct", pct(F.col("registrations"), F.col("capacity"))
    )


def catalogue_mismatches(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(event_name, event_type) pairs that miss the catalogue or disagree with its type, with row counts.

    Rows are pre-aggregated to distinct pairs before the catalogue join, so
    the join sees one row per pair, not per registration.
    """
    pairs = df.groupBy("event_name", "event_type").agg(F.count("*").alias("registrations"))
    cat = catalogue.select(
        F.col("event_name").alias("_cat_name"), F.col("event_type").alias("_cat_type")
    )
    joined = pairs.join(cat, pairs["event_name"] == cat["_cat_name"], "left")
    reason = (
        F.when(F.col("event_name").isNull(), F.lit("missing_event"))
        .when(F.col("_cat_name").isNull(), F.lit("unknown_event"))
        .when(~F.col("event_type").eqNullSafe(F.col("_cat_type")), F.lit("type_mismatch"))
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("event_name", "event_type", "reason", "registrations")
    )
