"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from feedback_analytics.llm.near_duplicates import near_duplicates, without_near_duplicates


def groups(docs, words, percent):
    sets = {}
    for doc_id, text in docs:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1 :]:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return [(i, len(sets[i]), group[i]) for i in ids]


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_groups(odd_docs, odd_rows, words, percent):
    got = sorted(map(tuple, near_duplicates(odd_docs, words, percent).collect()))
    assert got == groups([row[:2] for row in odd_rows], words, percent)


def test_chains_of_edits(spark):
    random.seed(11)
    docs, text = [], [str(random.random()) for _ in range(150)]
    for i in range(60):
        if i % 20 == 0:
            text = [str(random.random()) for _ in range(random.choice((20, 90, 400)))]
        text[random.randrange(len(text))] = str(i)
        docs.append((i, " ".join(text)))
    random.shuffle(docs)
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), 3, 85)
    assert sorted(map(tuple, got.collect())) == groups(docs, 3, 85)


def test_kept_documents(odd_docs, no_docs):
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.where("text is null").count() == 1
    assert without_near_duplicates(no_docs).count() == 0


def test_repeated_rows(spark):
    rows = [(1, "a text that comes twice"), (1, "a text that comes twice"), (2, "A text that comes twice"), (3, None), (3, None), (4, "another one")]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, kept.collect())) == [(1, rows[0][1]), (3, None), (4, "another one")]
