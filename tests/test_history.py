"""Figures of past days, terms behind ratings, and views over a stored table."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedback_analytics.operators import filters as fl
from feedback_analytics.operators.benchmark import benchmark_ranking
from feedback_analytics.operators.history import kpi_history
from feedback_analytics.operators.ingest import current_registrations
from feedback_analytics.operators.signals import rating_drivers
from feedback_analytics.operators.summaries import headline_kpis, happiest_college
from feedback_analytics.plans import jobs
from feedback_analytics.plans.dashboard import dashboard_view
from feedback_analytics.schema import RAW_REGISTRATIONS


def test_each_day_equals_the_headline_of_what_had_arrived(spark):
    random.seed(12)
    start, rows = dt.datetime(2025, 3, 1, 21, tzinfo=dt.timezone.utc), []
    for reg_id in range(60):  # made up: colleges and events that come and go as versions replace each other
        for _ in range(random.choice([1, 1, 2, 3])):
            row = {"reg_id": reg_id, "college": random.choice(["Elm", "Oak", "Ash", None]), "state": random.choice(["Goa", "Assam", "NA"]),
                   "event_name": random.choice(["chess", "quiz", "darts", None]), "rating": random.choice(["5", "4.1", "0", "x"]),
                   "amount_paid": random.choice(["0.1", "300", "waived"]), "registered_at": start,
                   "received_at": start + dt.timedelta(hours=random.randrange(0, 240, 5))}
            rows += [tuple(row.get(f.name) for f in RAW_REGISTRATIONS.fields)] * random.choice([1, 2])
    at = {f.name: n for n, f in enumerate(RAW_REGISTRATIONS.fields)}
    unique = {(r[at["reg_id"]], r[at["received_at"]]): r for r in rows}  # copies of one arrival are equal
    rows = [*unique.values(), *random.choices([*unique.values()], k=20)]
    raw = spark.createDataFrame(rows, RAW_REGISTRATIONS).cache()
    history = {r.day: tuple(r)[1:] for r in kpi_history(raw).collect()}
    assert set(history) == {r[at["received_at"]].date() for r in rows}
    for day, found in list(sorted(history.items()))[::2] + [max(history.items())]:
        end = dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
        so_far = raw.where(F.col("received_at") < F.lit(end))
        want = headline_kpis(fl.default_slice(current_registrations(so_far))).first()
        corrections = sum(a[1].date() == day and any(b[0] == a[0] and b[1] < a[1] for b in unique) for a in unique)
        assert found == (*want, corrections), day


def test_terms_behind_ratings(spark):
    # Made-up feedback.
    rows = [(5.0, "Seat  allocation was slow. Queue"), (1.0, "queue queue, SEAT\nAllocation and the seat"), (3.0, ""), (4.5, "Café lab42 seat_no xy Kelvin")]
    stops = {"was", "and", "the"}
    mean, want = sum(r for r, _ in rows) / len(rows), defaultdict(list)
    for rating, text in rows:
        words = [(m.group().lower(), m.start(), m.end()) for m in re.finditer(r"(?<!\w)[A-Za-z]{3,}(?!\w)", text) if m.group().lower() not in stops]
        terms = {w for w, *_ in words} | {f"{a[0]} {b[0]}" for a, b in zip(words, words[1:]) if re.fullmatch(r"[ \t\r\n]+", text[a[2] : b[1]])}
        for term in terms:
            want[term].append(rating)
    got = rating_drivers(spark.createDataFrame(rows, "rating double, feedback string"), spark.createDataFrame([(w,) for w in stops], "word string"))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {
        t: (len(r), pytest.approx(sum(r) / len(r)), pytest.approx(sum(x - mean for x in r), abs=1e-9)) for t, r in want.items()}
    assert "seat allocation" in want and "queue queue" in want


def test_views_and_export_over_filtered_rows(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "scored")
    scored = jobs.ingest_registrations(spark, data, path)
    spec = fl.FilterSpec(event_type="Group", min_rating=3, sentiments=("Positive", "Neutral"))
    kept = scored.where("event_type = 'Group' and rating >= 3 and sentiment != 'Negative'")
    assert dashboard_view(spark, path, "benchmark_ranking", spec).collect() == benchmark_ranking(kept).collect()
    assert dashboard_view(spark, path, "happiest_college", spec).collect() == happiest_college(kept).collect()
    with pytest.raises(ValueError, match="no view pie"):
        dashboard_view(spark, path, "pie")
    exported = jobs.export_filtered_slice(spark, data, spec, os.path.join(tempfile.mkdtemp(prefix="run-"), "csv"))
    assert 0 < exported.count() == kept.count()
    assert exported.exceptAll(kept.select(*exported.columns)).count() == 0
