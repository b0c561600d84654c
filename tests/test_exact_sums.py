"""Sums and means don't depend on the order of rows: equal ratings scale and compare as equal."""

from __future__ import annotations

import random

from feedback_analytics.functions.numeric import exact_sum
from feedback_analytics.operators.benchmark import benchmark_ranking
from feedback_analytics.operators.reports import single_insight
from feedback_analytics.operators.signals import risk_ranking


def test_entities_with_the_same_ratings_in_another_order(spark):
    random.seed(8)
    ratings = [round(random.uniform(1, 5), random.choice([0, 1, 2])) for _ in range(500)]
    rows = []
    for college in ("Elm", "Oak", "Ash"):
        random.shuffle(ratings)
        rows += [("Made-up", college, f"{college} quiz", "Goa", "Group", r, r * 10, "fine", 0.0, 0.0, "Neutral") for r in ratings]
    schema = ("student_name string, college string, event_name string, state string, event_type string, "
              "rating double, amount_paid double, feedback string, polarity double, subjectivity double, sentiment string")
    for parts in (1, 7):
        df = spark.createDataFrame(rows, schema).repartition(parts)
        ranking = benchmark_ranking(df).collect()
        assert {(r.n_rating, r.n_revenue, r.score) for r in ranking} == {(50.0, 50.0, 50.0)}
        assert {r.risk_score for r in risk_ranking(df).collect()} == {50.0}
        assert single_insight(df, "rating_gap").first().code == "no_gap"


def test_exact_sum_of_odd_values(spark):
    total = lambda *values: spark.createDataFrame([(v,) for v in values], "x double").agg(exact_sum("x")).first()[0]
    assert total(*[0.1] * 10) == 1.0
    assert total(None) is None
    assert total(1e300, None) == 1e300
    assert total(1e25, 0.5) == 1e25
    assert total(-0.3, 0.1, 0.2) == 0.0
