"""Benchmark decontamination: find and remove training text that repeats test items.

The n-grams of the benchmark are turned into a hash set, a bit array of fixed
size that travels with every scan task. Each document's word windows are
looked up in it where the document is read, so only windows that very likely
occur in the benchmark leave the scan. These are verified by their words, and
words inside verified windows count as hit. Everything is Spark SQL.

An item with fewer than `n` words is one window of its own length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAM = 13
#: What stands between words; letters A-Z are lower-cased, other cases stay as they are.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The hash set: 2^14 numbers of 64 bits.
SLOTS = 1 << 14
#: A window is hashed as a whole only if its first words open a window of the benchmark.
OPENING = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _lower_ascii(word: Column) -> Column:
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def words(text: Column) -> Column:
    """The normalised words of a text; none for null."""
    found = F.filter(F.split(F.coalesce(text, F.lit("")), SEPARATORS + "+"), lambda w: w != "")
    return F.transform(found, _lower_ascii)


def _hashes(all_words: Column) -> Column:
    return F.transform(all_words, lambda w: F.xxhash64(w))


def _key(hashes: Column, start: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(hashes, start + k) for k in range(length)])


def _starts(hashes: Column, length: int) -> Column:
    """Where windows of `length` words start."""
    none = F.array().cast("array<int>")
    return F.when(F.size(hashes) >= length, F.sequence(F.lit(0), F.size(hashes) - length)).otherwise(none)


def _windows(hashes: Column, starts: Column, length: int) -> Column:
    """(start, length, opening, key) of the windows at `starts`: hashes of their first words and of all words."""

    def window(i: Column) -> Column:
        opening = _key(hashes, i, min(OPENING, length))
        return F.struct(i.alias("start"), F.lit(length).alias("length"), opening.alias("opening"), _key(hashes, i, length).alias("key"))

    return F.transform(starts, window)


def _slot(key: Column) -> Column:
    return F.pmod(key, F.lit(SLOTS)).cast("int")


def _bit(key: Column) -> Column:
    return F.shiftrightunsigned(key, 58).cast("int")


def _phrase(all_words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(all_words, start + 1, length), " ")


def benchmark_ngrams(benchmark: DataFrame, n: int = NGRAM) -> DataFrame:
    """One row per distinct window of the items (item_id, text): phrase, length, opening, key, item_ids."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("hashes", _hashes(F.col("words"))).withColumn("n", F.least(F.size("words"), F.lit(n)))
    hashes = F.col("hashes")
    by_length = F.array(*[F.when(F.col("n") == k, _windows(hashes, _starts(hashes, k), k)) for k in range(1, n + 1)])
    windows = items.select("item_id", "words", F.explode(F.get(by_length, F.col("n") - 1)).alias("w"))
    phrase = _phrase(F.col("words"), F.col("w.start"), F.col("w.length")).alias("phrase")
    return (
        windows.select("item_id", phrase, "w.length", "w.opening", "w.key")
        .groupBy("phrase", "length", "opening", "key")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
    )


def _hash_set(keys: DataFrame) -> Callable[[Column], Column]:
    """A test for membership among the numbers of a one-column table.

    The table becomes a constant bit array, whose size doesn't depend on the
    table's. Some other numbers pass as well.
    """
    key = F.col(keys.columns[0])
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _bit(key))
    filled = [0] * SLOTS
    for slot, bits in keys.groupBy(_slot(key).alias("slot")).agg(F.bit_or(bit)).collect():
        filled[slot] = bits
    known = F.from_json(F.lit(str(filled)), "array<bigint>")
    return lambda number: F.getbit(F.element_at(known, _slot(number) + 1), _bit(number)) == 1


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, n: int = NGRAM) -> DataFrame:
    """Per document (doc_id, text): n_words, the verified hits (start, length; in words) and the item_ids they belong to.

    Rows that repeat a doc_id are judged each by itself. Null and empty texts
    have no words and no hits; an empty benchmark hits nothing.
    """
    ngrams = benchmark_ngrams(benchmark, n).checkpoint()
    lengths = sorted(r.length for r in ngrams.select("length").distinct().collect())  # n values at most
    opens, listed = _hash_set(ngrams.select("opening")), _hash_set(ngrams.select("key"))

    def candidates(hashes: Column, length: int) -> Column:
        starts = F.filter(_starts(hashes, length), lambda i: opens(_key(hashes, i, min(OPENING, length))))
        return F.filter(_windows(hashes, starts, length), lambda w: listed(w["key"]))

    def scan(found: Column) -> Column:
        none = F.array().cast("array<struct<start:int,length:int,opening:bigint,key:bigint>>")
        windows = _let(_hashes(found), lambda hashes: F.concat(none, *[candidates(hashes, length) for length in lengths]))
        phrases = F.transform(
            windows,
            lambda w: F.struct(w["start"].alias("start"), w["length"].alias("length"), _phrase(found, w["start"], w["length"]).alias("phrase")),
        )
        return F.struct(F.size(found).cast("long").alias("n_words"), phrases.alias("windows"))

    scanned = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _let(words(F.col("text")), scan).alias("scan"))
    scanned = scanned.select("doc_id", "row", "scan.*").checkpoint()
    hits = (
        scanned.select("row", F.explode("windows").alias("w"))
        .select("row", "w.*")
        .join(ngrams.select("phrase", "item_ids"), "phrase")
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "length"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
        )
    )
    none = F.array().cast("array<struct<start:int,length:int>>")
    return scanned.drop("windows").join(hits, "row", "left").select(
        "row", "doc_id", "n_words", F.coalesce("hits", none).alias("hits"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    )


def words_hit(hits: Column) -> Column:
    """How many words lie inside any of the hits, which are sorted by start."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(total: Column, hit: Column) -> Column:
        end = F.greatest(total["end"], hit["start"] + hit["length"])
        return F.struct(end.alias("end"), (total["n"] + end - F.greatest(total["end"], hit["start"])).alias("n"))

    return F.aggregate(hits, start, add, lambda total: total["n"])


def contamination(docs: DataFrame, benchmark: DataFrame, n: int = NGRAM, one_in: int = 20) -> DataFrame:
    """Per document: n_words, n_hit, the items found, and whether at least one word in `one_in` is hit."""
    counted = benchmark_hits(docs, benchmark, n).withColumn("n_hit", words_hit(F.col("hits")))
    contaminated = (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))
    return counted.select("doc_id", "n_words", "n_hit", "item_ids", contaminated.alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = NGRAM, one_in: int = 20) -> DataFrame:
    """The documents that are not contaminated, as they came; doc_id tells them apart."""
    bad = contamination(docs, benchmark, n, one_in).where("contaminated").select(F.col("doc_id").alias("bad_id")).distinct()
    return docs.join(bad, docs["doc_id"].eqNullSafe(F.col("bad_id")), "left_anti")


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, n: int = NGRAM) -> DataFrame:
    """doc_id and text of every document, with the words that are hit cut out of the text.

    A word goes together with the separators before it. Needs one row per doc_id.
    """
    hits = benchmark_hits(docs, benchmark, n).select("doc_id", "hits")
    pieces = F.regexp_extract_all(F.col("text"), F.lit(f"{SEPARATORS}*[^{SEPARATORS[1:-1]}]+"), F.lit(0))
    inside = lambda i: F.exists("hits", lambda h: (i >= h["start"]) & (i < h["start"] + h["length"]))
    kept = F.array_join(F.filter(pieces, lambda piece, i: ~inside(i)), "")
    ending = F.regexp_extract(F.col("text"), f"{SEPARATORS}*$", 0)
    cut = F.when(F.size("hits") > 0, F.concat(kept, ending)).otherwise(F.col("text"))
    return docs.select("doc_id", "text").join(hits, "doc_id").select("doc_id", cut.alias("text"))
