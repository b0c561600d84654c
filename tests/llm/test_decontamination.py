"""Benchmark decontamination against a look-up of every window."""

from __future__ import annotations

import re

import pytest

from feedback_analytics.llm.decontamination import contamination, without_benchmark_passages, without_contaminated

SCHEMA = "item_id string, text string, key string"


@pytest.fixture(scope="module")
def items(odd_rows):
    long = next(row[1] for row in odd_rows if row[1] and len(row[1]) > 9000).split()
    return [("a", " ".join(long[50:90]), None), ("b", "ONE, two!", None), ("c", None, None), ("d", "...", None), ("e", " ".join(long[70:82]), None)]


def judged(docs, items):
    read = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item, text, _ in items:
        words = read(text)
        n = min(13, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[k : k + n]), set()).add(item)
    rows = []
    for doc_id, text in docs:
        words, hit, found = read(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if items_ := windows.get(tuple(words[k : k + n])):
                    hit |= set(range(k, k + n))
                    found |= items_
        rows.append((doc_id, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    return sorted(rows)


def test_contamination(spark, odd_docs, odd_rows, items):
    want = judged([row[:2] for row in odd_rows], items)
    benchmark = spark.createDataFrame(items, SCHEMA)
    assert sorted(map(tuple, contamination(odd_docs, benchmark).collect())) == want
    assert sum(row[2] > 0 for row in want) >= 2
    kept = without_contaminated(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns
    assert kept.count() == sum(not row[4] for row in want)


def test_cut_passages_and_empty_tables(spark, odd_docs, no_docs, items):
    benchmark = spark.createDataFrame(items, SCHEMA)
    docs = spark.createDataFrame([(1, "Say one: TWO, three."), (2, "nothing")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_benchmark_passages(docs, benchmark).collect()} == {1: "Say, three.", 2: "nothing"}
    assert contamination(no_docs, benchmark).count() == 0
    assert contamination(odd_docs, benchmark.where("false")).where("contaminated").count() == 0
