"""Lexicon sentiment scorer: polarity, subjectivity and a three-way label.

Rules, applied to the lower-cased text:

* tokens are maximal runs of ASCII letters, each optionally followed by one
  apostrophe and more letters ("wasn't");
* a token whose lexicon kind is `word` is scored with its polarity p and
  subjectivity s;
* an `intensifier` just before it multiplies p and s by its intensity,
  clamped to [-1, 1] and [0, 1];
* a `negator` just before the word, or just before that intensifier,
  multiplies p by -0.5;
* polarity and subjectivity are the means over scored words (0 and 0 when
  there are none), summed exactly as decimals and rounded half to even to
  4 decimals;
* the label uses the unrounded mean polarity: above 0.05 Positive, below
  -0.05 Negative, otherwise Neutral.

Two physical strategies give the same values:

* `map` (default): every task gets the lexicon and finds the words of a whole
  batch of texts at once, with numpy and Arrow. No shuffle of the (large) text
  table at all.
* `join`: for a lexicon too large to broadcast, tokens are exploded with
  their position and two predecessors, joined with the lexicon, and the
  scored words are folded back per text in text order. It needs a unique
  key; when the input is already hash-partitioned by it, as the current
  registration table is after deduplication, no further shuffle is added.

`score_sentiment` picks `map` when the lexicon has at most
`max_broadcast_words` entries, else `join`.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

SENTIMENT_TOKEN_PATTERN = "[a-z]+(?:'[a-z]+)?"
POSITIVE_ABOVE = 0.05
NEGATIVE_BELOW = -0.05
NEGATION_FACTOR = -0.5
# Upper bound on lexicon entries sent to every task. A lexicon of
# 200k short words is a few MB, well inside a broadcast.
MAX_BROADCAST_WORDS = 200_000


def sentiment_label(polarity: Column) -> Column:
    """Three-way label; both 0.05 and -0.05 are Neutral."""
    return (
        F.when(polarity > POSITIVE_ABOVE, F.lit("Positive"))
        .when(polarity < NEGATIVE_BELOW, F.lit("Negative"))
        .otherwise(F.lit("Neutral"))
    )


def sentiment_tokens(text: Column) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(SENTIMENT_TOKEN_PATTERN), 0
    )


def _find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.StringArray]:
    """Where each token of lower-cased texts starts, and the tokens. Every text ends with a space."""
    letter = (data >= ord("a")) & (data <= ord("z"))
    step = np.diff(letter.view(np.int8), prepend=np.int8(0))
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    # Runs of letters with one apostrophe between them are joined in twos.
    close = (starts[1:] - ends[:-1] == 1) & (data[ends[:-1]] == ord("'"))
    at = np.arange(len(close))
    joined = close & ((at - np.maximum.accumulate(np.where(close, -1, at))) % 2 == 1)
    letter[ends[:-1][joined]] = True
    first, last = np.ones(len(starts), bool), np.ones(len(starts), bool)
    first[1:], last[:-1] = ~joined, ~joined
    starts, ends = starts[first], ends[last]
    bounds = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=bounds[1:])
    return starts, pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[letter]))


def _sums(values: np.ndarray, missing: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Per text: how many values there are, and their exact sum as billionths and 10^-18."""
    different, which = np.unique(np.where(missing, 0.0, values), return_inverse=True)
    # As when Spark makes a decimal of a double: its shortest text counts, to 18 places.
    units = [int(Decimal(repr(x)).scaleb(18).quantize(Decimal(1), ROUND_HALF_UP)) if np.isfinite(x) else 0 for x in different.tolist()]
    parts = np.array([divmod(x, 10**9) for x in units], np.int64).reshape(-1, 2)[which]
    count, high, low = (np.diff(np.concatenate(([0], np.cumsum(x)))[bounds]) for x in (~missing, parts[:, 0], parts[:, 1]))
    return [count, high + low // 10**9, low % 10**9]


def _text_sums(lexicon: list[Row]) -> Callable[[pa.Array], pa.Array]:
    """Sums of the word scores of each lower-cased text, after intensifiers and negators."""
    if len({entry.word for entry in lexicon}) < len(lexicon):
        raise ValueError("the lexicon lists a word more than once")
    known = pa.array([entry.word for entry in lexicon], pa.string())
    # The last place is for tokens that the lexicon doesn't have.
    kinds = np.array([entry.kind for entry in lexicon] + [None], object)
    is_word, is_intensifier, is_negator = (kinds == kind for kind in ("word", "intensifier", "negator"))
    number = lambda name: np.array([getattr(entry, name) for entry in lexicon] + [None], np.float64)
    polarity, subjectivity, intensity = map(number, ("polarity", "subjectivity", "intensity"))
    no_polarity, no_subjectivity, no_intensity = (
        np.array([getattr(entry, name) is None for entry in lexicon] + [True]) for name in ("polarity", "subjectivity", "intensity")
    )
    intensity[no_intensity] = 1.0

    def run(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        starts, tokens = _find_words(data, offsets)
        entry = pc.fill_null(pc.index_in(tokens, value_set=known), len(known)).to_numpy(zero_copy_only=False)
        scored = np.flatnonzero(is_word[entry])
        text_start = offsets[np.searchsorted(offsets, starts[scored], "right") - 1]

        def before(n: int) -> np.ndarray:
            """The entry of the token n places before each scored word in its text."""
            at = np.maximum(scored - n, 0)
            return np.where((scored >= n) & (starts[at] >= text_start), entry[at], len(known))

        one, two, word = before(1), before(2), entry[scored]
        strong, factor = is_intensifier[one], intensity[one]
        p = np.where(strong, np.fmax(-1.0, np.fmin(1.0, polarity[word] * factor)), polarity[word])
        s = np.where(strong, np.fmax(0.0, np.fmin(1.0, subjectivity[word] * factor)), subjectivity[word])
        p = np.where(is_negator[np.where(strong, two, one)], p * NEGATION_FACTOR, p)
        bounds = np.searchsorted(starts[scored], offsets)
        sums = _sums(p, no_polarity[word], bounds) + _sums(s, no_subjectivity[word], bounds)
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in sums], ["n_p", "high_p", "low_p", "n_s", "high_s", "low_s"])

    return run


def _exact_mean(total: str, count: str) -> Column:
    n = F.col(count)
    return F.when(n > 0, F.col(total).cast("decimal(30,18)") / n.cast("decimal(10,0)")).otherwise(
        F.lit(0).cast("decimal(30,18)")
    )


def _finish(df: DataFrame) -> DataFrame:
    """Means from exact decimal sums: the label compares the exact mean, rounding is half-even on it.

    A word whose lexicon score is missing is left out of that score's mean
    only, as SQL AVG does.
    """
    mean_p = _exact_mean("_sum_p", "_n_p")
    mean_s = _exact_mean("_sum_s", "_n_s")
    return (
        df.withColumn("sentiment", sentiment_label(mean_p))
        .withColumn("polarity", F.bround(mean_p, 4).cast("double"))
        .withColumn("subjectivity", F.bround(mean_s, 4).cast("double"))
        .drop("_sum_p", "_sum_s", "_n_p", "_n_s")
    )


# Word scores are summed as decimals, so a mean that is exactly 0.05 stays
# exactly 0.05 whatever the summation order.
_EXACT = "decimal(38,18)"


def _exact_sum(arr: str, field: str) -> Column:
    zero = F.lit(0).cast(_EXACT)
    return F.aggregate(
        arr, zero, lambda acc, x: (acc + F.coalesce(x[field].cast(_EXACT), F.lit(0).cast(_EXACT))).cast(_EXACT)
    )


def _present(arr: str, field: str) -> Column:
    return F.size(F.filter(arr, lambda x: x[field].isNotNull()))


def score_with_map(df: DataFrame, lexicon: DataFrame, text_col: str = "feedback") -> DataFrame:
    """Score batches of texts against a lexicon that every task has (no shuffle)."""
    entries = lexicon.where("word is not null").select("word", "kind", "polarity", "subjectivity", "intensity").collect()
    text_sums = F.arrow_udf(_text_sums(entries), "n_p long, high_p long, low_p long, n_s long, high_s long, low_s long")
    lowered = F.concat(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(" "))

    def total(name: str) -> Column:
        high = F.col(f"_sums.high_{name}").cast("decimal(17,0)") * F.lit(Decimal("1e-9"))
        return (high + F.col(f"_sums.low_{name}").cast("decimal(9,0)") * F.lit(Decimal("1e-18"))).cast(_EXACT)

    with_sums = df.withColumn("_sums", text_sums(lowered)).select(
        *[F.col(c) for c in df.columns],
        F.col("_sums.n_p").alias("_n_p"),
        F.col("_sums.n_s").alias("_n_s"),
        total("p").alias("_sum_p"),
        total("s").alias("_sum_s"),
    )
    return _finish(with_sums)


def word_scores(df: DataFrame, lexicon: DataFrame, key_cols: list[str], text_col: str = "feedback") -> DataFrame:
    """One row per scored word: key, position, and p and s after intensifier and negator."""
    toks = sentiment_tokens(F.col(text_col))
    # Predecessors are shifted copies of the token array, zipped before the
    # explode, so each exploded row carries two strings, not the whole array.
    shifted = df.select(*key_cols, toks.alias("_t")).select(
        *key_cols,
        F.arrays_zip(
            F.col("_t").alias("tok"),
            F.concat(F.array(F.lit(None).cast("string")), F.slice("_t", 1, F.greatest(F.size("_t") - 1, F.lit(0)))).alias("prev1"),
            F.concat(
                F.array(F.lit(None).cast("string"), F.lit(None).cast("string")),
                F.slice("_t", 1, F.greatest(F.size("_t") - 2, F.lit(0))),
            ).alias("prev2"),
        ).alias("_z"),
    )
    exploded = shifted.select(*key_cols, F.posexplode("_z").alias("pos", "_e")).select(
        *key_cols, "pos", F.col("_e.tok").alias("tok"), F.col("_e.prev1").alias("prev1"), F.col("_e.prev2").alias("prev2")
    )
    lex = lexicon.select("word", "kind", "polarity", "subjectivity", "intensity")
    words = lex.where(F.col("kind") == "word").select(F.col("word").alias("tok"), "polarity", "subjectivity")
    modifiers = lex.where(F.col("kind").isin("intensifier", "negator"))
    m1 = modifiers.select(F.col("word").alias("prev1"), F.col("kind").alias("_k1"), F.col("intensity").alias("_f1"))
    m2 = modifiers.select(F.col("word").alias("prev2"), F.col("kind").alias("_k2"))
    hits = exploded.join(words, "tok").join(m1, "prev1", "left").join(m2, "prev2", "left")
    intensified = F.coalesce(F.col("_k1") == "intensifier", F.lit(False))
    p1 = F.when(
        intensified, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("polarity") * F.coalesce(F.col("_f1"), F.lit(1.0))))
    ).otherwise(F.col("polarity"))
    s1 = F.when(
        intensified, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("subjectivity") * F.coalesce(F.col("_f1"), F.lit(1.0))))
    ).otherwise(F.col("subjectivity"))
    negated = F.when(intensified, F.coalesce(F.col("_k2") == "negator", F.lit(False))).otherwise(
        F.coalesce(F.col("_k1") == "negator", F.lit(False))
    )
    p = F.when(negated, p1 * F.lit(NEGATION_FACTOR)).otherwise(p1)
    return hits.select(*key_cols, "pos", p.alias("p"), s1.alias("s"))


def score_with_join(
    df: DataFrame, lexicon: DataFrame, key_cols: list[str], text_col: str = "feedback"
) -> DataFrame:
    """Score by exploding tokens and joining the lexicon; for lexicons too big to broadcast."""
    scored = word_scores(df, lexicon, key_cols, text_col)
    # Fold each text's scored words in text order: the same sums, bit for
    # bit, whatever order the rows arrive in.
    ordered = scored.groupBy(*key_cols).agg(
        F.array_sort(F.collect_list(F.struct("pos", "p", "s"))).alias("_w")
    )
    sums = ordered.select(
        *key_cols,
        _present("_w", "p").alias("_n_p"),
        _present("_w", "s").alias("_n_s"),
        _exact_sum("_w", "p").alias("_sum_p"),
        _exact_sum("_w", "s").alias("_sum_s"),
    )
    joined = df.join(sums, key_cols, "left").fillna(0, subset=["_n_p", "_n_s", "_sum_p", "_sum_s"])
    return _finish(joined)


def score_sentiment(
    df: DataFrame,
    lexicon: DataFrame,
    text_col: str = "feedback",
    key_cols: list[str] | None = None,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Add polarity, subjectivity and sentiment for `text_col`.

    The lexicon's size is checked before it is broadcast; beyond the bound,
    the join strategy is used, which needs `key_cols` identifying a row.
    """
    size = lexicon.count()
    if size <= max_broadcast_words:
        return score_with_map(df, lexicon, text_col)
    if not key_cols:
        raise ValueError("a lexicon this large needs key_cols for the join strategy")
    return score_with_join(df, lexicon, key_cols, text_col)
