"""Source mixing: targets, what is taken, and repeated runs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from feedback_analytics.llm.mixing import mixed_documents, mixed_sizes, seeded_place, water_fill


def test_capped_targets(spark):
    sources = spark.createDataFrame([("a", 10, 3.0), ("b", 100, 1.0), ("c", 90, 2.0), (None, 0, 1.0)], "source string, source_size long, weight double")
    got = {r.source: r.target for r in water_fill(sources).collect()}
    # 300 in all: a stops at 20, and the other 280 are shared 1 to 2 until c stops at 180.
    assert got == pytest.approx({"a": 20.0, "b": 100.0, "c": 180.0, None: 0.0})


def test_mix(odd_docs, no_docs):
    rows = mixed_sizes(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert sorted(rows, key=str) == sorted(mixed_sizes(odd_docs.repartition(3)).collect(), key=str)
    assert all(r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(60, 0.05 * own[0].target) or max(r.size for r in own) > 5000
    mixed = mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixed.count() == sum(r.taken // r.size for r in rows if r.size) + sum(1 for _ in mixed.where("trim(coalesce(text, '')) = '' or text = ' \n\t '").collect())
    assert mixed_sizes(no_docs).count() == 0


def test_words_taken_equal_a_plain_walk_through_each_source(spark):
    random.seed(5)
    docs = [(i, "w " * random.choice((0, 1, 7, 40, 90)), random.choice("aaaaab") if i % 9 else None) for i in range(500)]
    docs.append((500, "w " * 6000, "b"))
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string")
    places = {r.doc_id: r.place for r in docs.select("doc_id", seeded_place(F.col("doc_id"), 42).alias("place")).collect()}
    rows = mixed_sizes(docs).collect()
    assert len(rows) == 501
    for source in ("a", "b", None):
        own = sorted((r for r in rows if r.source == source), key=lambda r: places[r.doc_id])
        whole, missing = divmod(own[0].target, own[0].source_size)
        once_more = set()
        for r in own:
            if r.size > missing:
                break
            missing -= r.size
            once_more.add(r.doc_id)
        rest = [r for r in own if r.doc_id not in once_more and 0 < r.size < 2 * missing]
        once_more |= {r.doc_id for r in sorted(rest, key=lambda r: (abs(missing - r.size), places[r.doc_id]))[:1]}
        assert [r.taken for r in own] == [r.size * (int(whole) + (r.doc_id in once_more)) for r in own]
