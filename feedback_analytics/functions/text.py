"""Text signal expressions: tokens, emotion, themes, confidence, content words.

Everything here builds plain Spark column expressions (regex extraction and
higher-order array functions), so the work stays in the JVM inside the
projection that needs it and never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedback_analytics.functions.lexicons import (
    EMOTION_WORDS,
    NO_EMOTION,
    NO_THEME,
    THEME_WORDS,
)
from feedback_analytics.functions.numeric import round_half_even

# Signal tokens: maximal runs of three or more ASCII letters of the
# lower-cased text, in order, with repeats ("Café lab42" -> caf, lab).
SIGNAL_TOKEN_PATTERN = "[a-z]{3,}"
# Content words: whole words (maximal runs of letters, digits and underscore)
# made of three or more ASCII letters only. The lookarounds reject a run of
# ASCII letters that touches any other word character, so one extraction
# finds exactly those whole words ("Café lab42" gives none).
CONTENT_WORD_PATTERN = r"(?<![\p{L}\p{N}_])[A-Za-z]{3,}(?![\p{L}\p{N}_])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signal_tokens(text: Column | str) -> Column:
    """Lower-case the text and take every run of 3+ ASCII letters; null text gives []."""
    t = F.coalesce(_col(text), F.lit(""))
    return F.regexp_extract_all(F.lower(t), F.lit(SIGNAL_TOKEN_PATTERN), 0)


def _word_array(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def emotion_of(tokens: Column | str) -> Column:
    """Dominant emotion: the label with most distinct keyword hits.

    Ties go to the alphabetically first label; no hit at all is Neutral.
    The minimum of (-hits, label) structs picks exactly that label.
    """
    toks = _col(tokens)
    candidates = [
        F.struct(
            (-F.size(F.array_intersect(toks, _word_array(words)))).alias("neg_hits"),
            F.lit(label).alias("label"),
        )
        for label, words in sorted(EMOTION_WORDS.items())
    ]
    best = F.array_min(F.array(*candidates))
    return F.when(best["neg_hits"] < 0, best["label"]).otherwise(F.lit(NO_EMOTION))


def themes_of(tokens: Column | str) -> Column:
    """Every theme sharing a token with the text, in lexicon order; ['General'] when none."""
    toks = _col(tokens)
    hits = F.array_compact(
        F.array(
            *[
                F.when(F.arrays_overlap(toks, _word_array(words)), F.lit(label))
                for label, words in THEME_WORDS.items()
            ]
        )
    )
    return F.when(F.size(hits) > 0, hits).otherwise(F.array(F.lit(NO_THEME)))


def signal_confidence(token_count: Column, polarity: Column, sentiment: Column) -> Column:
    """0..100 confidence from text length and polarity strength, 2 dp half-even.

    (0.45 * min(n/20, 1) + 0.45 * min(|p|/0.5, 1) + b) * 100 with b = 0.1 for a
    polar label, clamped to [0, 100].
    """
    length_part = F.least(token_count.cast("double") / F.lit(20.0), F.lit(1.0))
    strength_part = F.least(F.abs(polarity) / F.lit(0.5), F.lit(1.0))
    bonus = F.when(sentiment.isin("Positive", "Negative"), F.lit(0.1)).otherwise(F.lit(0.0))
    raw = (F.lit(0.45) * length_part + F.lit(0.45) * strength_part + bonus) * F.lit(100.0)
    return round_half_even(F.greatest(F.lit(0.0), F.least(raw, F.lit(100.0))), 2)


def confidence_band(confidence: Column) -> Column:
    """Right-closed bands: <= 40 Low, <= 70 Medium, otherwise High."""
    return (
        F.when(confidence <= 40, F.lit("Low"))
        .when(confidence <= 70, F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def content_words_as_written(text: Column | str) -> Column:
    """Whole words of 3+ ASCII letters, in their original case."""
    t = F.coalesce(_col(text), F.lit(""))
    return F.regexp_extract_all(t, F.lit(CONTENT_WORD_PATTERN), 0)


def content_words(text: Column | str) -> Column:
    """Whole words of 3+ ASCII letters, lower-cased; stop words are removed separately."""
    return F.transform(content_words_as_written(text), lambda w: F.lower(w))


def with_signal_columns(df: DataFrame, text_col: str = "feedback") -> DataFrame:
    """Add tokens, token_count, emotion and themes computed from one tokenisation."""
    return (
        df.withColumn("tokens", signal_tokens(text_col))
        .withColumn("token_count", F.size("tokens"))
        .withColumn("emotion", emotion_of("tokens"))
        .withColumn("themes", themes_of("tokens"))
    )
