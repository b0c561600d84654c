"""Documents that every operator must cope with."""

from __future__ import annotations

import random

import pytest

#: Made up: nulls, empty and blank texts, copies, one very long text, and columns named like those that operators use inside.
SCHEMA = "doc_id long, text string, source string, key string, score double, n long, term string, a long, row long, size string"


@pytest.fixture(scope="session")
def odd_rows():
    random.seed(3)
    words = ["".join(random.choices("abcdeéß", k=random.randint(2, 6))) for _ in range(300)]
    write = lambda n: " ".join(random.choices(words, k=n))
    passage, base = write(40), write(120)
    texts = [None, "", " \n\t ", "one", "One", "one two", "İ ß 💬 é", write(20_000)]
    texts += [base] * 4 + [base + " changed at its end", "New start " + base, base.upper()]
    texts += [f"{write(30)} {passage} {write(25)}" for _ in range(6)] + [write(60) for _ in range(15)]
    random.shuffle(texts)
    return [(i * 5, text, [None, "web", "books"][i % 3], None, 0.5, None, "x", 1, 2, "y") for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
