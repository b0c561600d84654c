"""Feedback sentiment learnt from star ratings, beside the word list's.

A naive Bayes model counts, for each label, in how many responses a word or pair of
words occurs. That takes one pass over the training rows, whose sums are added before
they are shuffled, so training on all rows costs little more than reading them.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedback_analytics.functions.numeric import pct
from feedback_analytics.schema import SENTIMENTS

#: Words and pairs are told apart by a hash of this many values.
FEATURES = 1 << 18


def rating_label(rating: Column) -> Column:
    return F.when(rating >= 4, "Positive").when(rating <= 2, "Negative").otherwise("Neutral")


def _with_terms(df: DataFrame) -> DataFrame:
    """Add `terms`: the lower-case words of `feedback`, in any language, and pairs of neighbours.

    The words are a column of their own, so that Spark looks for them once.
    """
    found = df.withColumn("words", F.regexp_extract_all(F.lower("feedback"), F.lit(r"[\p{L}']+"), F.lit(0)))
    pairs_at = lambda start: F.slice("words", start, F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = F.zip_with(pairs_at(1), pairs_at(2), lambda a, b: F.concat(a, F.lit(" "), b))
    return found.withColumn("terms", F.concat("words", pairs)).drop("words")


def learn_sentiment(df: DataFrame) -> DataFrame:
    """(reg_id, held_out, label, sentiment, predicted) for a rated slice of the scored table.

    `label` follows from the rating. The model learns it from the feedback of all rows but
    every fifth reg_id, each label weighing the same however many rows it has. Feedback
    without words, or a slice without training rows, is predicted Neutral.
    """
    rows = _with_terms(df).select(
        "reg_id", (F.col("reg_id") % 5 == 0).alias("held_out"), rating_label(F.col("rating")).alias("label"), "sentiment", "terms"
    )
    counts = {r.label: r["count"] for r in rows.where("not held_out").groupBy("label").count().collect()}  # three labels at most
    labels = sorted(counts)
    if not labels:
        return rows.drop("terms").withColumn("predicted", F.lit("Neutral"))
    number = F.array_position(F.array(*map(F.lit, labels)), F.col("label")) - 1
    weight = F.element_at(F.array(*[F.lit(1.0 / counts[name]) for name in labels]), number.cast("int") + 1)
    hashed = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True).transform(rows)
    training = hashed.where("not held_out").select("features", number.cast("double").alias("number"), (weight * sum(counts.values())).alias("weight"))
    model = NaiveBayes(featuresCol="features", labelCol="number", weightCol="weight", predictionCol="answer").fit(training)
    answer = F.element_at(F.array(*map(F.lit, labels)), F.col("answer").cast("int") + 1)
    predicted = F.when(F.size("terms") == 0, "Neutral").otherwise(answer)
    return model.transform(hashed).select("reg_id", "held_out", "label", "sentiment", predicted.alias("predicted"))


def sentiment_quality(labelled: DataFrame, feedback: DataFrame) -> DataFrame:
    """How often the model and the word list are right on held-out rows with feedback, per label and as the mean of labels.

    `labelled` comes from `learn_sentiment`; `feedback` has the texts by reg_id. One row per
    label, and one with label 'mean'.
    """
    judged = labelled.where("held_out").join(feedback.where("feedback != ''").select("reg_id"), "reg_id", "left_semi")
    right = lambda c: pct(F.count_if(F.col(c) == F.col("label")), F.count("*"))
    per_label = judged.groupBy("label").agg(F.count("*").alias("responses"), right("predicted").alias("model_pct"), right("sentiment").alias("word_list_pct"))
    per_label = per_label.where(F.col("label").isin(SENTIMENTS))
    mean = per_label.agg(F.lit("mean").alias("label"), F.sum("responses").alias("responses"), F.avg("model_pct").alias("model_pct"), F.avg("word_list_pct").alias("word_list_pct"))
    return per_label.union(mean.where("responses > 0"))
