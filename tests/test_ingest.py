"""The scored registration table against a plain-Python statement of its rules."""

from __future__ import annotations

import pandas as pd
import pytest

from feedback_analytics.operators.ingest import ingest_registrations
from feedback_analytics.sources import tables as tb
from tests import reference_impl as ref


def _expected(raw: pd.DataFrame, lex: pd.DataFrame) -> pd.DataFrame:
    lexicon = {r.word: r._asdict() for r in lex.itertuples(index=False)}
    latest = raw.sort_values("received_at").groupby("reg_id", as_index=False).tail(1)
    rows = []
    for r in latest.itertuples(index=False):
        p, s, label = ref.sentiment(r.feedback, lexicon)
        fb = ref.clean_text(r.feedback)
        rows.append(
            {
                "reg_id": r.reg_id,
                "state": ref.clean_text(r.state),
                "event_type": ref.clean_text(r.event_type),
                "rating": ref.parse_number(r.rating),
                "amount_paid": ref.parse_number(r.amount_paid),
                "feedback": "" if fb is None else fb,
                "polarity": p,
                "subjectivity": s,
                "sentiment": label,
            }
        )
    return pd.DataFrame(rows).set_index("reg_id").sort_index()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_brute_force(spark, data_root, folder):
    import os

    data_dir = os.path.join(data_root, folder) if folder != "odd" else os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} missing")
    raw = tb.read_registrations(spark, data_dir)
    lex = tb.read_lexicon(spark, data_dir)
    got = (
        ingest_registrations(raw, lex)
        .select("reg_id", "state", "event_type", "rating", "amount_paid", "feedback", "polarity", "subjectivity", "sentiment")
        .toPandas()
        .set_index("reg_id")
        .sort_index()
    )
    want = _expected(raw.toPandas(), lex.toPandas())
    assert len(got) == len(want)
    assert got.index.is_unique
    pd.testing.assert_frame_equal(got, want, check_dtype=False)
