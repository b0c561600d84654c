"""Removal of repeated windows of words against a look-up of every window."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from feedback_analytics.llm.repeated_windows import WINDOW, removal_report, without_repeated_windows


def plain_report(docs):
    last = 1 << 63
    first, report = {}, []
    words = [(last if i is None else i, i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in docs]
    for order, _, ws in sorted(words, key=lambda d: d[0]):
        for at in range(len(ws) - WINDOW + 1):
            first.setdefault(tuple(ws[at : at + WINDOW]), order)
    for order, i, ws in words:
        gone = [False] * len(ws)
        for at in range(len(ws) - WINDOW + 1):
            if first[tuple(ws[at : at + WINDOW])] < order:
                gone[at : at + WINDOW] = [True] * WINDOW
        kept = " ".join(w for w, out in zip(ws, gone, strict=True) if not out)
        report.append((i, len(ws), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(report, key=str)


def shared_passages():
    """Made-up texts: a passage in most of them, its parts in others, periodic texts, repeated ids and rows."""
    random.seed(6)
    write = lambda n, words="abcdefgh": [random.choice(words) + random.choice("éßxyz") for _ in range(n)]
    passage = write(90)
    docs = [" ".join(write(random.randint(0, 40)) + passage + write(random.randint(0, 40))) for _ in range(60)]
    docs += [" \n".join(passage[a : a + n]) for a in range(0, 40, 5) for n in (49, 50, 51)]
    docs += ["la " * n for n in (49, 50, 51, 260)] + ["la li " * 40, "La " * 60, " ".join(write(3000)), None, ""]
    rows = [(i, text) for i, text in enumerate(random.sample(docs, len(docs)))]
    return rows + [rows[3], (3, docs[0]), (None, docs[1]), (None, docs[1]), (None, " ".join(passage))]


@pytest.mark.parametrize("many", [2000, 3])
def test_report(spark, many):
    rows = shared_passages()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, row int, place string").repartition(5)
    got = sorted(map(tuple, removal_report(docs, many).collect()), key=str)
    assert got == plain_report(rows)
    assert sum(r[2] > 0 for r in got) > 60


def test_odd_documents(odd_docs, odd_rows, no_docs):
    assert sorted(map(tuple, removal_report(odd_docs).collect()), key=str) == plain_report([r[:2] for r in odd_rows])
    kept = {r.doc_id: hashlib.sha256(r.text.encode()).hexdigest() for r in without_repeated_windows(odd_docs).collect()}
    assert kept == {r[0]: r[3] for r in plain_report([r[:2] for r in odd_rows])}
    assert removal_report(no_docs).count() == 0
