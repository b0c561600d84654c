"""The broadcast-map and the exploded-join sentiment strategies give identical scores."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedback_analytics.functions.sentiment import score_sentiment, score_with_join, score_with_map
from feedback_analytics.operators.ingest import current_registrations
from feedback_analytics.sources import tables as tb


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_join_strategy_matches_map_strategy(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} missing")
    current = current_registrations(tb.read_registrations(spark, data_dir)).select("reg_id", "feedback")
    lexicon = tb.read_lexicon(spark, data_dir)
    cols = ["reg_id", "polarity", "subjectivity", "sentiment"]
    by_map = sorted(score_with_map(current, lexicon).select(*cols).collect())
    by_join = sorted(score_with_join(current, lexicon, ["reg_id"]).select(*cols).collect())
    assert by_map == by_join


def test_oversized_lexicon_switches_to_join(spark):
    # Made-up texts and lexicon entries for the test.
    texts = spark.createDataFrame(
        [(1, "Not very good, really bad"), (2, "no words here"), (3, None), (4, "very very good")],
        "reg_id int, feedback string",
    )
    lexicon = spark.createDataFrame(
        [("good", "word", 0.7, 0.6, None), ("bad", "word", -0.7, 0.67, None),
         ("very", "intensifier", None, None, 1.3), ("really", "intensifier", None, None, 1.2),
         ("not", "negator", None, None, None)],
        "word string, kind string, polarity double, subjectivity double, intensity double",
    )
    small = score_sentiment(texts, lexicon, key_cols=["reg_id"])
    forced = score_sentiment(texts, lexicon, key_cols=["reg_id"], max_broadcast_words=1)
    cols = ["reg_id", "polarity", "subjectivity", "sentiment"]
    assert sorted(small.select(*cols).collect()) == sorted(forced.select(*cols).collect())
    got = {r.reg_id: r for r in small.collect()}
    # "not very good": 0.7 * 1.3 = 0.91, negated -> -0.455; "really bad": -0.84 -> mean -0.6475
    assert got[1].polarity == pytest.approx(-0.6475) and got[1].sentiment == "Negative"
    assert got[2].polarity == 0.0 and got[2].sentiment == "Neutral"
    assert got[3].polarity == 0.0
    assert got[4].polarity == 0.91
    assert small.where(F.col("reg_id") == 3).count() == 1


def test_words_are_told_apart_in_a_batch_of_texts(spark):
    # Made-up texts and lexicon entries for the test.
    texts = ["very", "good", "good'bad'good'bad", "good''bad", "'not'good", "NOT Very gOOd", "", None, "é good", "not very very good", "good " * 30]
    df = spark.createDataFrame(list(enumerate(texts)), "reg_id int, feedback string").coalesce(1)
    lexicon = spark.createDataFrame(
        [("good", "word", 0.7, 0.6, None), ("good'bad", "word", 0.05, None, None), ("bad", "word", None, 0.3, None),
         ("very", "intensifier", None, None, 1.3), ("not", "negator", None, None, None)],
        "word string, kind string, polarity double, subjectivity double, intensity double",
    )
    cols = ["reg_id", "polarity", "subjectivity", "sentiment"]
    scored = sorted(score_with_map(df, lexicon).select(*cols).collect())
    assert scored == sorted(score_with_join(df, lexicon, ["reg_id"]).select(*cols).collect())
    assert [r.polarity for r in scored] == [0.0, 0.7, 0.05, 0.7, 0.0, -0.455, 0.0, 0.0, 0.7, 0.91, 0.7]
    assert scored[2].sentiment == "Neutral"
