"""Approximate views, scorecards, tagged texts, reports by state, streamed spikes and the dashboard refresh."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pytest

from feedback_analytics.operators import approx as ax
from feedback_analytics.operators import documents as dc
from feedback_analytics.operators import reports as rp
from feedback_analytics.operators import summaries as sm
from feedback_analytics.plans import jobs
from feedback_analytics.plans.dashboard import dashboard_refresh
from feedback_analytics.sources import tables as tb

SCHEMA = (
    "student_name string, college string, state string, event_name string, event_type string, "
    "amount_paid double, rating double, feedback string, sentiment string"
)
#: Made up for these tests.
ROWS = [
    ("p", "North", "Goa", "chess", "Individual", 100.0, 5.0, "Loved the mentors, loved it", "Positive"),
    ("q", "North", "Assam", "chess", "Group", 50.0, 2.0, "queue", "Negative"),
    ("r", "South", "Goa", "chess", "Group", None, 4.0, "nothing special", "Neutral"),
    (None, "South", "Goa", "robots", "Individual", 0.1, 5.0, "the best room", "Positive"),
    ("t", None, "Goa", "robots", "Individual", 0.2, 1.0, "", "Negative"),
    ("u", "West", None, None, "Individual", 7.0, 3.0, None, "Neutral"),
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA).cache()


@pytest.fixture(scope="module")
def stop_words(spark):
    return spark.createDataFrame([("the",), ("It",)], "word string")


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_approximate_figures(rows):
    assert found(ax.approx_headline_kpis(rows)) == [(6, 3, 2, 20 / 6, 157.3, "chess")]
    assert found(ax.approx_headline_kpis(rows.where("false"))) == [(0, 0, 0, None, 0.0, None)]
    assert found(ax.approx_state_summary(rows)) == [("Assam", 1, 1, 50.0), ("Goa", 3, 2, 100.3)]
    assert found(ax.approx_rating_quantiles(rows)) == [("chess", 3, 2.0, 4.0, 5.0), ("robots", 2, 1.0, 1.0, 5.0)]


def test_approximate_distinct_counts_stay_near(spark):
    many = spark.range(60_000).selectExpr(
        "'s' student_name", "concat('college ', id % 20000) college", "'Goa' state", "'chess' event_name", "1D amount_paid", "4D rating"
    )
    assert ax.approx_headline_kpis(many).first()["colleges"] == pytest.approx(20_000, rel=0.06)


def test_approximate_top_terms(rows, stop_words):
    want = [("Negative", "queue", 1, 1), ("Neutral", "nothing", 1, 1), ("Positive", "loved", 2, 1)]
    assert found(ax.approx_top_terms(rows, stop_words, k=1)) == want


def test_event_scorecards(spark, rows):
    catalogue = spark.createDataFrame([("chess", 6), ("quiz", 5)], "event_name string, capacity long")
    got = {r["event_name"]: r.asDict() for r in sm.event_scorecards(rows, catalogue).collect()}
    assert got == {
        "chess": {
            "event_name": "chess", "registrations": 3, "avg_rating": 11 / 3, "positive": 1, "neutral": 1, "negative": 1,
            "meaningful_feedback": 2, "rated_5": 1, "revenue": 150.0, "capacity": 6, "fill_pct": 50.0,
        },
        "robots": {
            "event_name": "robots", "registrations": 2, "avg_rating": 3.0, "positive": 1, "neutral": 0, "negative": 1,
            "meaningful_feedback": 1, "rated_5": 1, "revenue": 0.3, "capacity": None, "fill_pct": None,
        },
    }


def test_report_by_state_equals_a_report_on_each_state(rows):
    got = found(rp.insight_report_by_state(rows))
    want = [(state, *r) for state in ("Assam", "Goa") for r in rp.insight_report(rows.where(f"state = '{state}'")).collect()]
    assert got == sorted(want, key=repr)


def test_tagged_documents(spark, stop_words):
    docs = spark.createDataFrame(
        [(1, "en", "Late, LATE queue: the worst delay"), (2, "en", "no of"), (3, None, None), (4, None, "It is the Delay delay")],
        "doc_id long, lang string, text string",
    )
    assert found(dc.document_signal_tags(docs)) == [
        (1, 6, "Frustration", ["Scheduling", "Registration"]),
        (2, 0, "Neutral", ["General"]),
        (3, 0, "Neutral", ["General"]),
        (4, 3, "Frustration", ["Scheduling"]),
    ]
    assert found(dc.document_top_terms(docs, stop_words, k=2)) == [
        ("en", "delay", 1, 2, 0.5), ("en", "late", 2, 1, 1.0), (None, "delay", 2, 1, 1.0),
    ]


def test_streamed_negative_spikes(spark, data_root):
    """Made-up feedback: events with 12, 20 and 9 responses in one hour, of which 3 each are negative."""
    folder, hour = tempfile.mkdtemp(prefix="run-"), datetime(2026, 1, 5, 10)
    raw, reg_id = [], 0
    for event, n in (("chess", 12), ("quiz", 20), ("robots", 9)):
        for k in range(n):
            reg_id += 1
            at = hour + timedelta(minutes=k)
            raw.append((reg_id, "s", "c", None, None, "Goa", event, "Group", "10", "bad" if k < 3 else "good", "4", at, at))
    columns = tb.read_registrations(spark, os.path.join(data_root, "sf0.001")).schema
    spark.createDataFrame(raw, columns).write.parquet(f"{folder}/registrations.parquet")
    lexicon = [("bad", "word", -0.7, 0.6, None), ("good", "word", 0.7, 0.6, None)]
    spark.createDataFrame(lexicon, "word string, kind string, polarity double, subjectivity double, intensity double").write.parquet(
        f"{folder}/sentiment_lexicon.parquet"
    )
    # 3 of 20 is exactly the threshold, and 9 responses are too few.
    assert found(jobs.stream_negative_spikes(spark, folder)) == [(hour, "chess", 12, 3, 25.0)]


def test_dashboard_refresh_publishes_what_the_single_jobs_return(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    published = {r["output"]: r for r in dashboard_refresh(spark, data_dir).collect()}
    for name in ("event_scorecards", "happiest_college", "insight_report", "revenue_by_event", "risk_alerts"):
        want = found(getattr(jobs, name)(spark, data_dir))
        assert found(spark.read.parquet(published[name]["path"])) == want
        assert published[name]["rows"] == len(want)
    assert published["signal_table"]["rows"] == jobs.scored_slice(spark, data_dir).count()
