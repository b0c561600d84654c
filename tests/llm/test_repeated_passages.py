"""Removal of repeated passages against a look-up of every string."""

from __future__ import annotations

import hashlib

from feedback_analytics.llm import repeated_passages
from feedback_analytics.llm.repeated_passages import LENGTH, removal_report, without_repeated_passages


def removed(docs):
    first, report = {}, []
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - LENGTH + 1):
            if first.setdefault(data[at : at + LENGTH], doc_id) < doc_id:
                gone[at : at + LENGTH] = b"\1" * LENGTH
        kept = bytes(byte for byte, out in zip(data, gone, strict=True) if not out)
        spans = len(bytes(gone).replace(b"\0", b" ").split())
        report.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return report


def test_report(odd_docs, odd_rows):
    got = sorted(map(tuple, removal_report(odd_docs).collect()))
    want = removed([row[:2] for row in odd_rows])
    assert got == want
    assert sum(row[2] > 0 for row in want) > 8


def test_repeated_letters_and_neighbouring_passages(spark):
    passage = "a passage that is certainly longer than fifty bytes, é included. "
    docs = [(3, "x" * 70), (1, "x" * 60), (2, passage + "between"), (4, passage + passage[::-1] + passage), (5, "x" * 49)]
    got = removal_report(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == removed(docs)


def test_strings_that_share_a_sample_are_moved_as_phrases(spark, tmp_path, monkeypatch):
    """A row for each string would take several times the room."""
    monkeypatch.setattr(repeated_passages, "run_folder", lambda *_: str(tmp_path))
    # Made-up texts: a passage that all share, between words of their own.
    passage = "the part that every one of these documents has in common with the others"
    docs = spark.range(300).selectExpr("id as doc_id", f"concat(sha2(string(id), 256), '{passage}', sha2(string(-id - 1), 256)) as text")
    assert repeated_passages.repeated_strings(docs).select("doc_id").distinct().count() == 299
    moved = spark.read.parquet(f"{tmp_path}/texts").selectExpr("count(*)", "sum(place % 64)", "sum(length(phrase))").first()
    assert moved[1] > 5 * moved[0] and moved[2] < 10 * moved[1]


def test_texts_and_empty_tables(odd_docs, no_docs):
    assert without_repeated_passages(odd_docs).count() == odd_docs.count()
    assert removal_report(no_docs).count() == 0
