"""The quality classifier on texts it has not seen."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from feedback_analytics.llm.quality import good_documents, held_out, learn_quality, quality_scores


def test_held_out_accuracy(spark, odd_docs, no_docs):
    random.seed(5)
    words = "rain river stone walks under light quiet morning garden bread".split()
    rows = []
    for i in range(300):  # made up: sentences are good, runs of symbols are not
        good = i % 2
        text = ". ".join(" ".join(random.choices(words, k=7)).capitalize() for _ in range(4)) if good else "".join(random.choices("$#%&*0123 <>|", k=200))
        rows.append((i, text, good))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    net = learn_quality(table.drop("quality"), table.drop("text"))
    unseen = quality_scores(table, net).join(table, "doc_id").where(held_out(F.col("doc_id"))).collect()
    assert sum((r.score >= 0.5) == r.quality for r in unseen) >= 0.95 * len(unseen) > 40
    odd = quality_scores(odd_docs, net).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert quality_scores(no_docs, net).count() == 0
    assert good_documents(odd_docs, table.drop("text")).columns == odd_docs.columns
    assert good_documents(odd_docs, table.drop("text").where("false")).count() == odd_docs.count()
