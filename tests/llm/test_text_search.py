"""Text search against a score of every document for every query."""

from __future__ import annotations

import math
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedback_analytics.llm.text_search import B, K1, Shard, _shard, build_index, search, similar_documents


def scored(docs, queries, k):
    read = lambda text: Counter(re.findall(r"[^\W_]+|[^\x00-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    held = {i: read(text) for i, text in docs}
    count = sum(1 for words in held.values() if words)
    average = sum(sum(words.values()) for words in held.values()) / count
    lists = defaultdict(list)
    for i, words in held.items():
        norm = K1 * (1 - B + B * sum(words.values()) / average)
        for word, n in words.items():
            lists[word].append((i, (K1 + 1) * n / (n + norm)))
    found = []
    for query, text in queries:
        added = defaultdict(list)
        for word in read(text):
            weight = math.log1p((count - len(lists[word]) + 0.5) / (len(lists[word]) + 0.5))
            for i, impact in lists[word]:
                added[i].append(weight * impact)
        best = sorted(((i, math.fsum(parts)) for i, parts in added.items()), key=lambda hit: (-hit[1], hit[0]))[:k]
        found += [(query, i, rank + 1, pytest.approx(total, rel=1e-12)) for rank, (i, total) in enumerate(best)]
    return sorted(found, key=lambda hit: hit[:2])


def test_search_is_exact_over_several_shards(odd_docs, odd_rows):
    docs = [row[:2] for row in odd_rows if "💬" not in (row[1] or "")]
    some = odd_docs.where("text is null or not contains(text, '💬')")
    got = sorted(map(tuple, similar_documents(some, k=4).collect()))
    assert got == scored(docs, [d for d in docs if d[0] % 20 == 0], 4)


def test_close_scores_and_words_of_all_documents(spark):
    """Lengths that differ by one word in hundreds, and a word that is in every document."""
    docs = [(i, "all " + "rare " * (i < 20) + "filler " * (40 - i if i < 20 else 800)) for i in range(600)]
    queries = [(1, "rare"), (2, "all"), (3, "all rare filler")]
    index = build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    got = search(index, spark.createDataFrame(queries, "query_id long, text string"), 10)
    assert sorted(map(tuple, got.collect())) == scored(docs, queries, 10)


def test_copies_come_by_id(spark):
    docs = spark.createDataFrame([(i, "same words") for i in range(30)] + [(99, "other words")], "doc_id long, text string").repartition(3)
    queries = spark.createDataFrame([(1, "same"), (2, "unknown"), (3, None), (None, "same")], "query_id long, text string")
    found = search(build_index(docs), queries, 5).orderBy("rank").collect()
    assert [(r.query_id, r.doc_id) for r in found] == [(1, i) for i in range(5)]


def test_empty_tables(no_docs):
    assert similar_documents(no_docs).count() == 0


def test_memory_of_scoring_does_not_follow_the_number_of_queries():
    draw = np.random.default_rng(1)
    index = _shard(np.arange(3000), draw.integers(0, 20_000, 300_000).astype(np.uint64), np.full(3000, 100))
    shard = Shard({name: index.column(name)[0] for name in index.schema.names}, 100.0)
    peaks = []
    for queries in (16, 64):
        query, term = np.repeat(np.arange(queries), 2000), np.tile(np.arange(2000), queries)
        tracemalloc.start()
        shard.search(query, term, np.ones(len(query)), np.full(queries, 2.0**30), np.zeros(queries), 10)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 2 * peaks[0]
