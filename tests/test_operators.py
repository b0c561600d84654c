"""Unit cases for text rules, scaling, benchmark, risk and the rule-based reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedback_analytics.functions.ranking import rank_by_score
from feedback_analytics.functions.scaling import minmax_columns
from feedback_analytics.functions.text import (
    confidence_band,
    content_words,
    emotion_of,
    signal_confidence,
    signal_tokens,
    themes_of,
)
from feedback_analytics.operators import benchmark as bm
from feedback_analytics.operators import filters as fl
from feedback_analytics.operators import reports as rp
from feedback_analytics.operators import summaries as sm
from feedback_analytics.operators.signals import risk_ranking


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "t string").select(expr.alias("x")).first()["x"]


def test_signal_tokens(spark):
    assert _one(spark, signal_tokens("t"), "Long QUEUE, no tea... 20 of us LEFT") == ["long", "queue", "tea", "left"]
    assert _one(spark, signal_tokens("t"), None) == []
    assert _one(spark, signal_tokens("t"), "Señor x9quiz7") == ["quiz"]


@pytest.mark.parametrize(
    "text,label",
    [
        ("helpful staff managed every round", "Trust"),
        ("we played two rounds", "Neutral"),
        (None, "Neutral"),
        ("slow and unclear", "Fear"),
        ("late late late unfair waste", "Anger"),
    ],
)
def test_emotion(spark, text, label):
    assert _one(spark, emotion_of(signal_tokens("t")), text) == label


@pytest.mark.parametrize(
    "text,themes",
    [
        ("no seat in the room", ["Logistics"]),
        ("we played two rounds", ["General"]),
        ("judges gave no guidance", ["Mentorship", "Judging"]),
        ("seats, queues, judging", ["General"]),
    ],
)
def test_themes(spark, text, themes):
    assert _one(spark, themes_of(signal_tokens("t")), text) == themes


def test_content_words(spark):
    assert _one(spark, content_words("t"), "Tea ran out by 4, so we LEFT") == ["tea", "ran", "out", "left"]
    assert _one(spark, content_words("t"), "Señor x9quiz7") == []


def test_confidence_and_band(spark):
    df = spark.createDataFrame(
        [(5, 0.9, "Positive"), (0, 0.0, "Neutral"), (5, 0.3, "Positive"), (5, 0.3, "Neutral")],
        "n int, p double, s string",
    )
    got = [r[0] for r in df.select(signal_confidence(F.col("n"), F.col("p"), F.col("s"))).collect()]
    assert got == [66.25, 0.0, 48.25, 38.25]
    bands = spark.createDataFrame([(40.0,), (70.0,), (70.01,)], "c double").select(confidence_band(F.col("c")))
    assert [r[0] for r in bands.collect()] == ["Low", "Medium", "High"]


def test_minmax(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0)], "k int, x double")
    assert [r.n for r in minmax_columns(df, {"n": F.col("x")}).orderBy("k").collect()] == [0.0, 50.0, 100.0]
    flat = spark.createDataFrame([(1, 5.0), (2, 5.0)], "k int, x double")
    assert [r.n for r in minmax_columns(flat, {"n": F.col("x")}).collect()] == [50.0, 50.0]
    with_null = spark.createDataFrame([(1, None), (2, 10.0), (3, 20.0)], "k int, x double")
    assert [r.n for r in minmax_columns(with_null, {"n": F.col("x")}).orderBy("k").collect()] == [0.0, 50.0, 100.0]
    empty = spark.createDataFrame([], "k int, x double")
    assert minmax_columns(empty, {"n": F.col("x")}).count() == 0


BENCH_SCHEMA = "student_name string, college string, rating double, sentiment string, amount_paid double"


def test_benchmark_ranking(spark):
    rows = [("p", "North", 4.0, "Neutral", 300.0), ("q", "North", 4.0, "Positive", 300.0), ("r", "North", 4.0, "Negative", 0.0),
            ("s", "East", 4.5, "Positive", 200.0), ("t", "West", 3.5, "Negative", None)]
    df = spark.createDataFrame(rows, BENCH_SCHEMA)
    got = {r.entity: r for r in bm.benchmark_ranking(df, "college", bm.Weights(2, 1, 0, 1)).collect()}
    assert {e: (r.rank, r.score, r.revenue_share) for e, r in got.items()} == {
        "North": (1, 87.5, 75.0), "East": (2, 33.33, 25.0), "West": (3, 0.0, 0.0)}
    unweighted = bm.benchmark_ranking(df, "college", bm.Weights(0, 0, 0, 0)).orderBy("rank").collect()
    assert [(r.entity, r.score) for r in unweighted] == [("North", 0.0), ("East", 0.0), ("West", 0.0)]


def test_benchmark_without_revenue_or_entities(spark):
    free = spark.createDataFrame([("p", "North", 2.0, "Neutral", None), ("q", "East", 3.0, "Neutral", 0.0)], BENCH_SCHEMA)
    got = {r.entity: (r.score, r.revenue_share) for r in bm.benchmark_ranking(free, "college", bm.Weights(0, 3, 0, 1)).collect()}
    assert got == {"East": (87.5, 0.0), "North": (12.5, 0.0)}
    assert bm.benchmark_ranking(free.withColumn("college", F.lit(None).cast("string"))).count() == 0
    assert bm.benchmark_metrics(free.drop("college"), "college").count() == 0


def test_benchmark_findings(spark):
    rows = [("p", "North", 4.0, "Positive", 60.0), ("q", "North", 3.0, "Positive", 60.0), ("r", "East", 2.5, "Neutral", 40.0)]
    df = spark.createDataFrame(rows, BENCH_SCHEMA)
    got = {r.code: r for r in rp.benchmark_findings(df).collect()}
    assert (got["leader"].subject, got["leader"].value, got["laggard"].subject, got["laggard"].other_value) == ("North", 100.0, "East", 100.0)
    assert (got["largest_revenue"].value, got["largest_revenue"].other_value) == (75.0, 120.0)
    lone = rp.benchmark_findings(df.where("college = 'East'")).collect()
    assert [r.code for r in lone] == ["leader", "single_entity", "best_rating", "best_positive", "largest_revenue", "action"]


def test_risk_scores(spark):
    schema = "student_name string, event_name string, rating double, sentiment string, feedback string, polarity double"
    rows = [("p", "chess", 2.0, "Negative", "unfair score", -0.6), ("q", "robots", 4.0, "Positive", "stimulating tasks", 0.5),
            ("r", "robots", 3.5, "Neutral", None, 0.0)]
    ranked = risk_ranking(spark.createDataFrame(rows, schema)).orderBy("rank").collect()
    # The confidence of chess is the higher one, so that driver counts for robots only.
    assert [(r.entity, r.risk_score) for r in ranked] == [("chess", 85.0), ("robots", 15.0)]
    lone = risk_ranking(spark.createDataFrame(rows[:1], schema)).collect()
    assert lone[0].risk_score == 50.0


def test_equal_responses_get_equal_risk_in_any_order(spark):
    schema = "student_name string, event_name string, rating double, sentiment string, feedback string, polarity double"
    one = [(f"s{i}", "chess", float(i % 5 + 1), "Neutral", "word " * (i % 19), i * 0.0007) for i in range(60)]
    other = [(a, "robots", *rest) for a, _, *rest in reversed(one)]
    for parts in (1, 3):
        df = spark.createDataFrame(one + other, schema).repartition(parts)
        assert [r.risk_score for r in risk_ranking(df).collect()] == [50.0, 50.0]


INSIGHT_SCHEMA = "event_name string, state string, sentiment string, rating double, amount_paid double, event_type string, college string"


def _codes(df):
    return [r.code for r in df.orderBy("seq").collect()]


def test_insight_report_cases(spark):
    # Made-up slice: chess and robots both have one negative response in two.
    rows = [("robots", "Goa", "Negative", 3.0, 80.0, "Individual", "North"), ("robots", "Goa", "Neutral", 5.0, 20.0, "Individual", "East"),
            ("chess", "Assam", "Negative", 1.0, 300.0, "Individual", "North"), ("chess", "Goa", "Positive", 2.0, None, "Individual", "North")]
    slice_ = spark.createDataFrame(rows, INSIGHT_SCHEMA)
    report = rp.insight_report(slice_).orderBy("seq").collect()
    assert [r.code for r in report] == ["top_event", "state_reach", "negative_alert", "rating_gap",
                                        "revenue_concentration", "encourage_teams", "college_diversity"]
    assert report[0].subject == "chess"
    assert (report[1].subject, report[1].other) == ("Goa", "Assam")
    assert report[2].subject == "chess"
    assert (report[4].subject, report[4].value) == ("chess", 75.0)
    assert _codes(rp.insight_report(slice_.where("state = 'Goa'")))[1] == "single_state"
    calm = _codes(rp.insight_report(slice_.where("event_name = 'chess' and sentiment = 'Positive'")))
    assert calm[2:4] == ["healthy", "single_event"]
    nothing = slice_.where("false")
    assert _codes(rp.insight_report(nothing)) == ["no_data"]
    assert rp.single_insight(nothing, "top_event").count() == 0


def test_insight_thresholds_are_strict(spark):
    rows = [("A", "S", "Negative" if i < 3 else "Positive", 4.0, 1.0, "Group" if i < 10 else "Individual", "X")
            for i in range(20)]
    report = {r.code: r for r in rp.insight_report(spark.createDataFrame(rows, INSIGHT_SCHEMA)).collect()}
    assert "healthy" in report and report["healthy"].value == 15.0
    assert "encourage_teams" in report and report["encourage_teams"].value == 50.0


def test_filters(spark):
    df = spark.createDataFrame(
        [(1, "S1", "E1", "Group", 5.0, "Positive"), (2, "S2", "E2", "Individual", None, "Neutral"),
         (3, "S1", "E2", "group", 1.0, "Negative")],
        "reg_id int, state string, event_name string, event_type string, rating double, sentiment string",
    )
    assert fl.apply_filters(df).count() == 2
    assert fl.apply_filters(df, fl.FilterSpec(sentiments=())).count() == 0
    assert fl.apply_filters(df, fl.FilterSpec(event_type="Group")).count() == 1
    cov = fl.filter_coverage(df).first()
    assert (cov.kept, cov.total) == (2, 3)


def test_search_is_literal(spark):
    df = spark.createDataFrame(
        [(1, "Rated (10/10)!"), (2, "100% fun"), (3, "plain"), (4, "a.b")], "reg_id int, feedback string"
    ).select("reg_id", F.lit(None).cast("string").alias("student_name"), F.lit(None).cast("string").alias("college"),
             F.lit(None).cast("string").alias("state"), F.lit(None).cast("string").alias("event_name"),
             F.lit(5.0).alias("rating"), F.lit("Neutral").alias("sentiment"), "feedback")
    assert [r.reg_id for r in fl.search_feedback(df, "(10/10)").collect()] == [1]
    assert [r.reg_id for r in fl.search_feedback(df, "%").collect()] == [2]
    assert [r.reg_id for r in fl.search_feedback(df, ".").collect()] == [4]
    assert fl.search_feedback(df, "").count() == 4


def test_funnel_and_goal(spark):
    df = spark.createDataFrame([("0123456789", 5.0, 100.0), ("long enough text", 4.0, 20.0)],
                               "feedback string, rating double, amount_paid double")
    stages = [r.responses for r in sm.engagement_funnel(df).orderBy("stage").collect()]
    assert stages == [2, 1, 1]
    assert sm.revenue_goal(df, 240.0).first().status == "PROGRESSING"
    assert sm.revenue_goal(df, 150.0).first().status == "ON TARGET"
    capped = sm.revenue_goal(df, 100.0).first()
    assert capped.pct == 100.0
    assert sm.revenue_goal(df, 0.0).first().pct == 0.0


def test_ranks_by_score_match_one_window(spark):
    from pyspark.sql import Window

    # Made-up entity rows with many ties in the score and two groups.
    rows = [(g, f"e{i:03d}", float(i % 7) * 16.5) for g in ("a", "b") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, entity string, score double").repartition(5)
    order = [F.col("score").desc(), F.col("entity")]
    for groups in ([], ["g"]):
        key = [*order, F.col("g")]
        want = df.withColumn("want", F.row_number().over(Window.partitionBy(*groups).orderBy(*key)))
        got = rank_by_score(want, "score", key[1:], "got", groups)
        assert got.count() == 600
        assert got.where(F.col("got") != F.col("want")).count() == 0
