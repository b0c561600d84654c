"""Personal data against plain regular expressions."""

from __future__ import annotations

import re

import ahocorasick

from feedback_analytics.llm.personal_data import _automaton, find_spans, luhn, personal_data, without_personal_data

#: Made up for these tests; none of it belongs to anyone.
TEXTS = [
    "write to a.b+c@mail.example.org, or x@y@z.co. not@host",
    "10.0.0.255 300.1.1.1 1.2.3.4.5.6.7.8 001.002.003.004",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 12345678901234567890",
    "+44 (20) 7946-0958 and +1 23 or ++49 30 1234567. +5",
    "é💬 +44 20 7946 0958x@q.io 4111111111111111@b.c",
    "",
]


def plain(text):
    digits = lambda found: [int(c) for c in found if c in "0123456789"]
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return {kind: [m.span() for m in re.finditer(rule, text) if valid(m[0])] for kind, (rule, valid) in rules.items()}


def test_base_kinds():
    anchors = _automaton()
    assert isinstance(anchors, ahocorasick.Automaton)
    for text in [*TEXTS, " ".join(TEXTS)]:
        found = find_spans(text, anchors)
        assert {kind: found[kind] for kind in ("email", "ip", "card", "phone")} == plain(text)


def test_tables(spark, odd_docs, no_docs):
    assert personal_data(odd_docs).count() == odd_docs.count()
    assert personal_data(no_docs).count() == 0
    docs = spark.createDataFrame([(1, "mail me: a@b.org now"), (1, None)], "doc_id long, text string")
    assert {r.text for r in without_personal_data(docs).collect()} == {"mail me: [email] now", None}
