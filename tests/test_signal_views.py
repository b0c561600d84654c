"""Views over one small scored slice, with values worked out by hand."""

from __future__ import annotations

import pytest

from feedback_analytics.operators import benchmark as bm
from feedback_analytics.operators import filters as fl
from feedback_analytics.operators import reports as rp
from feedback_analytics.operators import signals as sg
from feedback_analytics.operators import summaries as sm
from feedback_analytics.operators.ingest import column_quality_profile

SCHEMA = (
    "reg_id long, student_name string, college string, state string, event_name string, event_type string, "
    "amount_paid double, rating double, feedback string, polarity double, subjectivity double, sentiment string"
)
#: Made up for these tests.
ROWS = [
    (1, "p", "North", "Goa", "chess", "Individual", 100.0, 5.0, "loved the mentor support", 0.8, 0.6, "Positive"),
    (2, "q", "North", "Assam", "chess", "Group", 50.0, 2.0, "late start and a long queue", -0.4, 0.5, "Negative"),
    (3, "r", "South", "Goa", "robots", "Group", 0.0, 4.0, "nothing special", 0.0, 0.25, "Neutral"),
    (4, "s", "South", "Assam", "robots", "Individual", 150.0, 5.0, "fantastic room", 0.4, 0.6, "Positive"),
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA).cache()


@pytest.fixture(scope="module")
def signal(rows):
    return sg.build_signal_table(rows).cache()


def found(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_signal_table(signal):
    assert found(signal, "reg_id", "emotion", "confidence", "band", "themes") == [
        (1, "Joy", 64.0, "Medium", ["Mentorship"]),
        (2, "Frustration", 57.25, "Medium", ["Scheduling", "Registration"]),
        (3, "Neutral", 4.5, "Low", ["General"]),
        (4, "Joy", 50.5, "Medium", ["Logistics"]),
    ]


def test_emotions_and_themes(signal):
    assert found(sg.emotion_counts(signal), "pos", "emotion", "responses") == [(1, "Joy", 2), (2, "Frustration", 1), (3, "Neutral", 1)]
    assert found(sg.theme_sentiment_matrix(signal), "theme", "positive", "neutral", "negative") == [
        ("General", 0, 1, 0), ("Logistics", 1, 0, 0), ("Mentorship", 1, 0, 0), ("Registration", 0, 0, 1), ("Scheduling", 0, 0, 1)]
    assert ("North", "Scheduling", 1, 1, 100.0) in found(
        sg.college_theme_profile(signal), "college", "theme", "mentions", "negative", "negative_pct")
    assert ("chess", "Joy", 1, 50.0) in found(sg.emotion_by_event(signal), "event_name", "emotion", "responses", "share_pct")


def test_tone(rows):
    assert found(sg.sentiment_signal(rows), "avg_polarity", "avg_subjectivity", "direction", "strength") == [(0.2, 0.4875, "POSITIVE SIGNAL", 80.0)]
    assert found(sg.average_confidence(rows), "responses", "avg_confidence") == [(4, 44.0625)]
    assert found(sg.event_sentiment_matrix(rows), "event_name", "positive", "neutral", "negative") == [("chess", 1, 0, 1), ("robots", 1, 1, 0)]
    assert found(sg.signal_trend(rows), "entity", "avg_polarity", "avg_subjectivity", "positive_rate") == [
        ("chess", 0.2, 0.55, 50.0), ("robots", 0.2, 0.425, 50.0)]


def test_risk(rows):
    assert found(sg.risk_alerts(rows), "rank", "entity", "risk_score", "avg_confidence") == [(1, "chess", 85.0, 60.62), (2, "robots", 15.0, 27.5)]
    assert found(sg.risk_alerts(rows, k=1), "entity") == [("chess",)]
    every = found(sg.risk_all_dimensions(rows), "dimension", "rank", "entity")
    assert len(every) == 6 and ("event_name", 1, "chess") in every and ("state", 1, "Assam") in every
    brief = {r.code: r for r in rp.signal_brief(rows).collect()}
    assert (brief["riskiest"].subject, brief["riskiest"].value, brief["top_emotion"].subject) == ("chess", 85.0, "Joy")


def test_benchmark_views(rows):
    card = found(bm.benchmark_scorecard(rows), "rank", "entity", "score", "revenue_share")
    assert card == [(1, "South", 62.5, 50.0), (2, "North", 37.5, 50.0)]
    assert found(bm.benchmark_headline(rows), "entities", "leader", "best_score") == [(2, "South", 62.5)]
    assert found(bm.benchmark_headline(rows.where("false")), "entities") == []
    assert ("South", "rating", 100.0) in found(bm.benchmark_profiles(rows), "entity", "metric", "value")
    assert found(bm.benchmark_quality_map(rows), "rank", "avg_rating", "positive_rate") == [(1, 4.5, 50.0), (2, 3.5, 50.0)]
    assert ("college", 1, "South", 62.5) in found(bm.benchmark_all_dimensions(rows), "dimension", "rank", "entity", "score")
    assert (0.0, 100.0, "South", 100.0) in found(bm.benchmark_weight_sweep(rows), "wp", "wr", "leader", "best_score")


def test_filters_by_state_and_event(rows):
    assert found(fl.apply_filters(rows, fl.FilterSpec(states=("Goa",))), "reg_id") == [(1,), (3,)]
    assert found(fl.apply_filters(rows, fl.FilterSpec(events=("robots",))), "reg_id") == [(3,), (4,)]


def test_revenue_and_happiest_college(rows):
    assert found(sm.revenue_by_event(rows), "event_name", "revenue") == [("chess", 150.0), ("robots", 150.0)]
    assert found(sm.happiest_college(rows), "college", "positive_pct", "registrations") == [("North", 50.0, 2)]  # first of two with half


def test_profile_of_an_empty_table_lists_its_columns(rows):
    profile = column_quality_profile(rows.where("false"))
    assert found(profile.where("rows = 0 and distinct_values = 0"), "column_name") == sorted((c,) for c in rows.columns)
