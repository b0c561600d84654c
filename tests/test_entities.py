"""Students, colleges, events, seats and saved filters against plain loops over made-up registrations."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
import tempfile
from collections import Counter, defaultdict

import pytest
from feedback_analytics.operators.filters import FilterSpec
from feedback_analytics.operators.saved_filters import EXAMPLE_FILTERS, saved_filter_report
from feedback_analytics.operators.summaries import college_quality_trend
from feedback_analytics.schema import FEST_EVENTS

FIELDS = ["reg_id", "student_name", "college", "phone_number", "state", "event_name", "event_type", "amount_paid", "rating", "feedback", "sentiment", "registered_at"]
SCHEMA = (
    "reg_id long, student_name string, college string, phone_number string, state string, event_name string, event_type string, "
    "amount_paid double, rating double, feedback string, sentiment string, registered_at timestamp"
)
CATALOGUE = [
    (7, "CHESS ", "Group", 50.0, "games", 3), (4, "Chess", "Individual", 50.0, "games", 40), (5, "Quiz Bowl", "Group", 80.0, "quiz", 2),
    (6, "Logic Ladder", "Individual", 80.0, "quiz", 0), (8, "Nobody's Event", "Group", 10.0, "none", 9),
]


def key(text):
    return None if text is None else text.strip(" \t\r\n").lower()


def digits(phone):
    found = re.sub("[^0-9]", "", re.sub(r"^[ \t\r\n]*\+00", "", phone or ""))
    return found or None


@pytest.fixture(scope="module")
def rows():
    random.seed(11)
    start = dt.datetime(2025, 1, 31, 23, 30, tzinfo=dt.timezone.utc)
    rows = []
    for reg_id in range(500):
        chess = random.random() < 0.6  # one event holds most rows
        rows.append(dict(zip(FIELDS, (
            reg_id,
            random.choice(["Zoë", "zoë ", "Zoe", "Ali", "Bo", "Cy", None]),
            random.choice(["Elm", "ELM", " Elm\n", "elm", "Oak College", "oak college", "Ash", None]),
            random.choice(["555 123 4567", "+00 5551234567", "5551234567", "1", "none", None]),
            random.choice(["Aurelia", "Goa", None]),
            random.choice(["Chess", "chess\t", "CHESS"]) if chess else random.choice(["Quiz Bowl", "Logic Ladder", "quiz bowl", "Fencing", None]),
            random.choice(["Group", "Individual", "group", None]),
            random.choice([50.0, 0.1, 0.2, None]),
            random.choice([0.0, 1.0, 2.0, 3.5, 4.1, 5.0, None]),
            random.choice(["", "short", "long enough to count"]),
            random.choice(["Positive", "Neutral", "Negative"]),
            start + dt.timedelta(hours=random.choice([0, 0, 1, 24 * 40, 24 * 200])),
        ), strict=True)))
    return rows


@pytest.fixture(scope="module")
def registrations(spark, rows):
    return spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA).repartition(6).cache()


@pytest.fixture(scope="module")
def catalogue(spark):
    return spark.createDataFrame(CATALOGUE, FEST_EVENTS)


def catalogue_row(name):
    return min((c for c in CATALOGUE if key(c[1]) == key(name)), default=None)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def folder():
    return tempfile.mkdtemp(prefix="run-") + "/rows"


def student(r):
    parts = key(r["student_name"]), key(r["college"]), digits(r["phone_number"])
    return None if None in parts else parts


def test_college_months_in_another_time_zone(spark, registrations, rows):
    months = defaultdict(list)
    for r in rows:
        if r["college"] is not None and (r["rating"] or 0) >= 1:
            months[r["college"], r["registered_at"].date().replace(day=1)].append(r)
    want, before = {}, {}
    for college, month in sorted(months):
        group = months[college, month]
        figures = sum(r["rating"] for r in group) / len(group), 100 * sum(r["sentiment"] == "Negative" for r in group) / len(group)
        want[college, month] = (len(group), *figures, *before.get(college, (None, None)))
        before[college] = figures
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = {tuple(r[:2]): tuple(r[2:]) for r in college_quality_trend(registrations.where("rating >= 1")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_saved_filters(registrations, rows):
    filters = {**EXAMPLE_FILTERS, "elsewhere": FilterSpec(states=("Nowhere",)), "low": FilterSpec(min_rating=0)}
    reads = {}
    for name, f in filters.items():
        kept = [
            r for r in rows
            if r["rating"] is not None and r["rating"] >= f.min_rating and (not f.states or r["state"] in f.states)
            and (not f.events or r["event_name"] in f.events) and f.event_type in ("All", r["event_type"]) and r["sentiment"] in f.sentiments
        ]
        events = Counter(r["event_name"] for r in kept if r["event_name"] is not None)
        colleges = defaultdict(list)
        for r in kept:
            colleges[r["college"]].append(r["sentiment"] == "Positive")
        colleges.pop(None, None)
        revenue = sum(r["amount_paid"] or 0 for r in kept)
        reads[name] = (
            len(kept), 100 * len(kept) / len(rows), len(colleges), len({r["state"] for r in kept} - {None}),
            sum(r["rating"] for r in kept) / len(kept) if kept else None, revenue,
            min(events, key=lambda e: (-events[e], e), default=None), sum(len(r["feedback"]) > 10 for r in kept), sum(r["rating"] == 5 for r in kept),
            min(colleges, key=lambda c: (-sum(colleges[c]) / len(colleges[c]), c), default=None), min(100.0, revenue / 3000 * 100),
        )
    got = {r[0]: tuple(r[1:]) for r in saved_filter_report(registrations, filters, goal=3000).collect()}
    assert got.keys() == reads.keys()
    for name, want in reads.items():
        assert [g if isinstance(g, str) else pytest.approx(g) for g in got[name]] == list(want), name
    assert [tuple(r) for r in saved_filter_report(registrations, {"nothing": FilterSpec(sentiments=())}).collect()] == [
        ("nothing", 0, 0.0, 0, 0, None, 0.0, None, 0, 0, None, 0.0)]
