"""Scored dashboard views against a pandas statement of their rules, on the brute-force scored table."""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
import pytest

from feedback_analytics.plans import jobs
from feedback_analytics.sources import tables as tb
from tests import reference_impl as ref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} missing")
    raw = tb.read_registrations(spark, data_dir).toPandas()
    lex = tb.read_lexicon(spark, data_dir).toPandas()
    lexicon = {r.word: r._asdict() for r in lex.itertuples(index=False)}
    latest = raw.sort_values("received_at").groupby("reg_id", as_index=False).tail(1)
    rows = []
    for r in latest.itertuples(index=False):
        p, s, label = ref.sentiment(r.feedback, lexicon)
        fb = ref.clean_text(r.feedback)
        rows.append({
            "reg_id": r.reg_id, "student_name": ref.clean_text(r.student_name), "college": ref.clean_text(r.college),
            "state": ref.clean_text(r.state), "event_name": ref.clean_text(r.event_name),
            "event_type": ref.clean_text(r.event_type), "amount_paid": ref.parse_number(r.amount_paid),
            "rating": ref.parse_number(r.rating), "feedback": "" if fb is None else fb,
            "polarity": p, "subjectivity": s, "sentiment": label,
        })
    scored = pd.DataFrame(rows)
    sl = scored[scored["rating"] >= 1].copy()
    n = sl["feedback"].map(lambda t: len(ref.signal_tokens(t)))
    b = np.where(sl["sentiment"].isin(["Positive", "Negative"]), 0.1, 0.0)
    raw_conf = (0.45 * np.minimum(n / 20, 1) + 0.45 * np.minimum(sl["polarity"].abs() / 0.5, 1) + b) * 100
    sl["confidence"] = np.rint(np.clip(raw_conf, 0, 100) * 100) / 100
    stops = set(tb.read_stop_words(spark, data_dir).toPandas()["word"])
    return data_dir, sl, stops


def _scale(x: pd.Series) -> pd.Series:
    x = x.fillna(0.0)
    lo, hi = x.min(), x.max()
    return pd.Series(50.0, index=x.index) if hi == lo else (x - lo) / (hi - lo) * 100


def test_benchmark_ranking(spark, case):
    data_dir, sl, _ = case
    g = sl[sl["college"].notna()].groupby("college")
    m = pd.DataFrame({
        "participants": g["student_name"].count(),
        "avg_rating": g["rating"].mean(),
        "positive_rate": g["sentiment"].apply(lambda s: (s == "Positive").sum() / len(s) * 100.0),
        "revenue": g["amount_paid"].sum(min_count=0),
    })
    raw = (_scale(m.participants) * 35 + _scale(m.avg_rating) * 25 + _scale(m.positive_rate) * 20 + _scale(m.revenue) * 20) / 100
    m["score"] = np.rint(raw * 100) / 100
    m = m.reset_index().sort_values(["score", "participants", "college"], ascending=[False, False, True])
    want = list(zip(m["college"], m["score"]))
    got = [(r.entity, r.score) for r in jobs.benchmark_ranking(spark, data_dir).orderBy("rank").collect()]
    assert got == want


def test_risk_ranking(spark, case):
    data_dir, sl, _ = case
    g = sl[sl["event_name"].notna()].groupby("event_name")
    m = pd.DataFrame({
        "neg": g["sentiment"].apply(lambda s: (s == "Negative").sum() / len(s) * 100.0),
        "rating": g["rating"].mean(),
        "conf": g["confidence"].mean(),
    })
    m["risk"] = _scale(m.neg) * 0.5 + _scale(5 - m.rating) * 0.35 + _scale(100 - m.conf) * 0.15
    m = m.reset_index().sort_values(["risk", "event_name"], ascending=[False, True])
    got = jobs.risk_ranking(spark, data_dir).orderBy("rank").collect()
    assert [r.entity for r in got] == list(m["event_name"])
    assert np.allclose([r.risk_score for r in got], m["risk"], atol=1e-9)


def test_confidence_distribution(spark, case):
    data_dir, sl, _ = case
    band = np.where(sl["confidence"] <= 40, "Low", np.where(sl["confidence"] <= 70, "Medium", "High"))
    want = {b: int((band == b).sum()) for b in ("Low", "Medium", "High")}
    got = {r.band: r.responses for r in jobs.confidence_distribution(spark, data_dir).collect()}
    assert got == want


def test_top_terms(spark, case):
    data_dir, sl, stops = case
    pat = re.compile(r"[^\W]+")
    counts: dict = {}
    for text, sentiment in zip(sl["feedback"], sl["sentiment"]):
        for w in pat.findall(text):
            if re.fullmatch(r"[A-Za-z]{3,}", w) and w.lower() not in stops:
                key = (sentiment, w.lower())
                counts[key] = counts.get(key, 0) + 1
    want = set()
    for s in {k[0] for k in counts}:
        words = sorted(((c, w) for (ss, w), c in counts.items() if ss == s), key=lambda t: (-t[0], t[1]))[:60]
        want |= {(s, w, c, i + 1) for i, (c, w) in enumerate(words)}
    got = {(r.sentiment, r.word, r.occurrences, r.rank) for r in jobs.top_terms(spark, data_dir).collect()}
    assert got == want


def test_kpi_cube_all_level(spark, case):
    data_dir, sl, _ = case
    got = {(r.level, r.state, r.event_name): r for r in jobs.kpi_cube(spark, data_dir).collect()}
    top = got[("all", None, None)]
    assert top.registrations == len(sl)
    assert top.revenue == pytest.approx(sl["amount_paid"].sum())
    assert top.negative_pct == pytest.approx((sl["sentiment"] == "Negative").mean() * 100)
    per_state = sl[sl["state"].notna()].groupby("state").size()
    for state, rows in per_state.items():
        assert got[("state", state, None)].registrations == rows


def test_insight_report(spark, case):
    data_dir, sl, _ = case
    n = len(sl)
    got = {r.code: r for r in jobs.insight_report(spark, data_dir).collect()}
    ev = sl[sl["event_name"].notna()].groupby("event_name").size().reset_index(name="c")
    top = ev.sort_values(["c", "event_name"], ascending=[False, True]).iloc[0]
    assert got["top_event"].subject == top.event_name and got["top_event"].other_value == top.c
    st = sl[sl["state"].notna()].groupby("state").size().reset_index(name="c").sort_values(["c", "state"], ascending=[False, True])
    assert got["state_reach"].subject == st.iloc[0].state and got["state_reach"].other == st.iloc[-1].state
    neg = (sl["sentiment"] == "Negative").sum() / n * 100.0
    code = "negative_alert" if neg > 15 else "healthy"
    assert got[code].value == pytest.approx(neg)
    means = sl[sl["event_name"].notna()].groupby("event_name")["rating"].mean().reset_index()
    best = means.sort_values(["rating", "event_name"], ascending=[False, True]).iloc[0]
    worst = means.sort_values(["rating", "event_name"], ascending=[True, True]).iloc[0]
    gap = got["rating_gap"]
    assert (gap.subject, gap.other) == (best.event_name, worst.event_name)
    colleges = sl["college"].dropna().nunique()
    assert got["college_diversity"].other_value == colleges
    assert got["college_diversity"].value == pytest.approx(colleges / n * 100.0)
