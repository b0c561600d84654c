"""Sentiment learnt from ratings: held-out quality, and what must not influence an answer."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedback_analytics.operators.learned_sentiment import _with_terms, learn_sentiment, sentiment_quality
from feedback_analytics.plans import jobs

SCHEMA = "reg_id long, rating double, feedback string, sentiment string"


def test_quality_on_held_out_rows(spark, data_root):
    rows = jobs.scored_slice(spark, os.path.join(data_root, "sf0.01")).select("reg_id", "rating", "feedback", "sentiment").cache()
    labelled = learn_sentiment(rows).cache()
    quality = {r.label: r for r in sentiment_quality(labelled, rows).collect()}
    assert set(quality) == {"Positive", "Neutral", "Negative", "mean"}
    assert quality["mean"].model_pct >= 60
    assert quality["mean"].model_pct > quality["mean"].word_list_pct
    assert labelled.count() == rows.count()
    # Equal feedback gets equal answers.
    answers = labelled.join(rows, "reg_id").groupBy("feedback").agg(F.count_distinct("predicted").alias("n"))
    assert answers.where("n > 1").count() == 0
    # Held-out ratings have no influence.
    turned = rows.withColumn("rating", F.when(F.col("reg_id") % 5 == 0, 6 - F.col("rating")).otherwise(F.col("rating")))
    again = learn_sentiment(turned)
    assert again.select("reg_id", "predicted").exceptAll(labelled.select("reg_id", "predicted")).count() == 0


def test_few_labels_and_no_rows(spark):
    # Made-up feedback.
    rows = [(1, 5.0, "great day", "Positive"), (2, 1.0, "bad day", "Negative"), (5, 5.0, "bad", "Negative"), (10, 1.0, "great great", "Positive"), (3, 3.5, "", "Neutral")]
    got = {r.reg_id: (r.label, r.predicted) for r in learn_sentiment(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[5] == ("Positive", "Negative") and got[10] == ("Negative", "Positive") and got[3] == ("Neutral", "Neutral")
    only = learn_sentiment(spark.createDataFrame(rows[:1] + rows[2:3], SCHEMA))
    assert {r.predicted for r in only.collect()} == {"Positive"}
    none = spark.createDataFrame([], SCHEMA)
    assert learn_sentiment(none).count() == sentiment_quality(learn_sentiment(none), none).count() == 0


def test_words_are_looked_for_once(spark):
    # Made-up feedback.
    found = _with_terms(spark.createDataFrame([("Très bon jour",), ("ok",), ("",)], "feedback string"))
    assert [r.terms for r in found.collect()] == [["très", "bon", "jour", "très bon", "bon jour"], ["ok"], []]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
