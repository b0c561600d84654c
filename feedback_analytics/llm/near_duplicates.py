"""Near-duplicate documents by HyperMinHash.

A text is the set of its distinct word shingles. The set is summarised by one
register per hash bucket: the number of leading zeros of the bucket's smallest
hash, and the bits that follow (the mantissa). Registers in bands bring
similar documents together; the share of equal registers, corrected for
registers that agree by chance, sorts out the others; what is left is
confirmed on the full shingle sets. Links then join documents into components.

What keeps large groups cheap without losing links:

* Documents with equal sets count as one document from the start.
* Within a band, every document is compared with the band's smallest id only.
* Where that leaves a band's documents in different components, these documents
  are compared anew by an exact rule: two similar sets share one of their rarest
  shingles. What makes copies differ is rare and what they have in common is not,
  so copies that are too different never meet, however many there are.
* Sets of up to `SHORT` shingles, for which bands are unreliable, meet by an
  exact rule: two sets that similar share one of their few smallest hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedback_analytics.llm.components import connected_components
from feedback_analytics.llm.text_bytes import lowered_words, mix, pieces
from feedback_analytics.plans.storage import run_folder, stored

BUCKETS, BANDS, MANTISSA = 128, 25, 10
ROWS = BUCKETS // BANDS
SHORT = 64
#: Shingles are counted in so many slots; a set's size class spans 5 per cent.
SLOTS, SIZE_CLASS = 1 << 16, 1.05
#: Standard deviations by which an estimate may fall short of the threshold before a pair is dropped.
SLACK = 5.0
_FIRST = (np.arange(BUCKETS, dtype=np.uint64) << np.uint64(57))
#: The chance that two different hashes give one register: equal leading zeros (1/3) and mantissa.
CHANCE = 2.0**-MANTISSA / 3
#: Which registers form which band; neighbours are apart, as an empty bucket borrows from its neighbour.
_BAND = np.arange(BANDS * ROWS).reshape(ROWS, BANDS).T


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    hashes, first = lowered_words(data, offsets)
    joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        joined += mix(hashes[k : k + len(joined)], k)
    joined = mix(joined)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= words:
            yield np.unique(joined[a : b - words + 1])
        elif b > a:
            short = np.uint64(b - a)
            for k in range(a, b):
                short = short + mix(hashes[k : k + 1], int(k - a))
            yield mix(short, words)
        else:
            yield joined[:0]


def registers(found: np.ndarray) -> np.ndarray:
    """One 16-bit register per bucket of a sorted, non-empty set; an empty bucket takes the next hash there is."""
    least = found[np.searchsorted(found, _FIRST) % len(found)]
    rest = least << np.uint64(7)
    exponent = np.frexp(np.maximum(rest, np.uint64(1)).astype(np.float64))[1]
    zeros = np.minimum(64 - exponent, 53).astype(np.uint64)
    mantissa = (rest << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA)
    return (zeros << np.uint64(MANTISSA) | mantissa).astype(np.uint16)


def _signed(x: np.ndarray) -> np.ndarray:
    return np.asarray(x, np.uint64).view(np.int64)


def _meeting_keys(found: np.ndarray, signature: np.ndarray, similarity: float) -> np.ndarray:
    """Numbers of which two similar sets share at least one."""
    keys = []
    if len(found) > SHORT:
        bands = signature[_BAND].astype(np.uint64)
        key = np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            key = mix(key ^ (bands[:, k] << np.uint64(16)), k)
        keys.append(key)
    if len(found) * similarity <= SHORT:
        keys.append(mix(found[: len(found) - int(np.ceil(similarity * len(found) - 1e-9)) + 1], 99))
    return np.concatenate(keys)


def _summaries(words: int, similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch):
                sizes, names, signatures, keys = [], [], [], []
                for found in shingle_sets(data, offsets, words):
                    sizes.append(len(found))
                    names.append((mix(found, 1).sum(), mix(found, 2).sum()))
                    signature = registers(found) if len(found) else np.empty(0, np.uint16)
                    signatures.append(signature.tobytes())
                    keys.append(_signed(_meeting_keys(found, signature, similarity)) if len(found) else [])
                a, b = _signed(np.array(names, np.uint64).T)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(sizes, pa.int64()), pa.array(a), pa.array(b), pa.array(signatures, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "registers", "keys"],
                )

    return run


def _likely(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Drop pairs whose registers rule the similarity out."""
    least = similarity - SLACK * np.sqrt(similarity * (1 - similarity) / BUCKETS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, BUCKETS) for k in (2, 3))
            estimate = ((a == b).mean(axis=1) - CHANCE) / (1 - CHANCE)
            short = np.minimum(batch.column(4), batch.column(5)) <= 2 * SHORT
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array((estimate >= least) | short))

    return run


def _sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch):
                found = [one.tobytes() for one in shingle_sets(data, offsets, words)]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.binary())], ["doc_id", "shingles"])

    return run


def _held_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The full shingle sets of the documents in `ids`."""
    return docs.join(ids.distinct(), "doc_id").select("doc_id", "text").mapInArrow(_sets(words), "doc_id long, shingles binary").checkpoint()


def _confirmed(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep pairs (a, b, and their sets) that have enough in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                both = np.concatenate((one, other))
                both.sort()
                common = np.count_nonzero(both[1:] == both[:-1])
                linked.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _confirm(pairs: DataFrame, held: DataFrame, percent: int) -> DataFrame:
    one, other = (held.withColumnsRenamed({"doc_id": name, "shingles": f"{name}_set"}) for name in "ab")
    sides = pairs.join(one, "a").join(other, "b").select("a", "b", "a_set", "b_set")
    return sides.mapInArrow(_confirmed(percent), "a long, b long").checkpoint()


def _likely_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sizes and registers don't rule a link out."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("registers").alias(f"{name}_r"), F.col("n_shingles").alias(f"{name}_n"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(f"100 * least(a_n, b_n) >= {percent} * greatest(a_n, b_n)")
        .select("a", "b", "a_r", "b_r", "a_n", "b_n")
        .mapInArrow(_likely(percent / 100), "a long, b long")
        .checkpoint()
    )


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for one in batch.column(0):
            total += np.bincount((np.frombuffer(one.as_buffer(), np.uint64) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLOTS)), pa.array(total)], ["slot", "n"])


def _rare_keys(counts: np.ndarray, similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keys of which any two similar sets share one: a rare shingle, and the size classes of both sets.

    A set of n shingles that is to have `least` of them in common with another
    shares one of its n - least + 1 rarest with the other's rarest.
    """
    share, log = similarity / (1 + similarity), np.log(SIZE_CLASS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, keys = [], []
            for row, one in enumerate(batch.column(2)):
                found = np.frombuffer(one.as_buffer(), np.uint64)
                n, slots = len(found), (found % np.uint64(SLOTS)).astype(np.int64)
                found = found[np.lexsort((found, counts[slots]))]
                own = int(np.log(n) / log + 1e-9)
                for other in range(int(np.log(n * similarity) / log - 1e-9) if n > 1 else 0, int(np.log(n / similarity) / log + 1e-9) + 1):
                    smallest = max(np.ceil(SIZE_CLASS**other * (1 - 1e-9)), np.ceil(n * similarity - 1e-9))
                    least = int(np.ceil(share * (n + smallest) - 1e-9))
                    rarest = found[: max(0, n - least + 1)]
                    keys.append(mix(rarest ^ np.uint64(min(own, other) << 32 | max(own, other)), 5))
                    owners.append(np.full(len(rarest), row))
            at = pa.array(np.concatenate(owners) if owners else np.empty(0, np.int64))
            keys = pa.array(_signed(np.concatenate(keys)) if keys else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), keys], ["doc_id", "component_id", "key"])

    return run


def _pairs_apart(held: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """Pairs that may be similar and are in different components.

    In each key, only documents outside its largest component are paired with the others.
    """
    slots = held.select("shingles").mapInArrow(_slot_counts, "slot long, n long").groupBy("slot").agg(F.sum("n")).collect()
    counts = np.zeros(SLOTS, np.int64)
    for slot, n in slots:
        counts[slot] = n
    placed = held.join(labels, "doc_id").select("doc_id", "component_id", "shingles")
    keyed = placed.mapInArrow(_rare_keys(counts, similarity), "doc_id long, component_id long, key long").checkpoint()
    sizes = keyed.groupBy("key", "component_id").count()
    major = sizes.groupBy("key").agg(F.max_by("component_id", F.struct("count", "component_id")).alias("major"), F.count("*").alias("n"))
    keyed = keyed.join(major.where("n > 1"), "key")
    minor = keyed.where("component_id != major").select("key", F.col("doc_id").alias("one"), F.col("component_id").alias("one_in"))
    pairs = minor.join(keyed, "key").where("one_in != component_id")
    return pairs.select(F.least("one", "doc_id").alias("a"), F.greatest("one", "doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document (doc_id, text): n_shingles and component_id, the smallest doc_id it is linked to over any path.

    Two documents are linked if their sets of `words`-word shingles have at
    least `percent` per cent of their union in common. Null texts and texts
    without words have no shingles and stay alone. doc_id must be unique and not
    null; other columns are ignored. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    sets = docs.mapInArrow(
        _summaries(words, percent / 100),
        "doc_id long, n_shingles long, set_a long, set_b long, registers binary, keys array<long>",
    ).checkpoint()
    some = sets.where("n_shingles > 0")
    names = some.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")).checkpoint()
    firsts = some.join(names.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    met = firsts.select("doc_id", F.explode("keys").alias("key"))
    centres = met.groupBy("key").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    met = met.join(centres, "key").select("key", "a", F.col("doc_id").alias("b")).checkpoint()
    near = _likely_pairs(met.where("a < b").select("a", "b").distinct(), firsts, percent)
    links = _confirm(near, _held_sets(docs, near.select(F.explode(F.array("a", "b")).alias("doc_id")), words), percent)
    labels = connected_components(links)

    label = F.coalesce("component_id", "b").alias("component_id")
    placed = met.join(labels.withColumnRenamed("doc_id", "b"), "b", "left").select("key", F.col("b").alias("doc_id"), label)
    mixed = placed.groupBy("key").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low < high")
    open_docs = placed.join(mixed, "key", "left_semi").select("doc_id", "component_id").distinct().checkpoint()
    held = _held_sets(docs, open_docs.select("doc_id"), words)
    late = _confirm(_likely_pairs(_pairs_apart(held, open_docs, percent / 100), firsts, percent), held, percent)
    labels = connected_components(links.union(late))

    first_of = some.join(names, ["set_a", "set_b"]).select("doc_id", "first_id")
    first_of = first_of.join(labels.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    first_of = first_of.select("doc_id", F.coalesce("component_id", "first_id").alias("component_id"))
    return sets.select("doc_id", "n_shingles").join(first_of, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest doc_id, as it came.

    Of rows that repeat both doc_id and text, one is kept.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    folder = run_folder(docs.sparkSession, "near_duplicates")
    # Stored tables have a known size, so that Spark sends small ones to the documents instead of moving all texts.
    dropped = stored(near_duplicates(docs, words, percent).where("doc_id != component_id").select("doc_id"), f"{folder}/dropped")
    kept = docs.join(dropped, "doc_id", "left_anti").select(*columns)
    # Only rows with a repeated doc_id are compared by text.
    repeated = stored(docs.groupBy("doc_id").agg(F.count("*").alias("n_rows")).where("n_rows > 1").select("doc_id"), f"{folder}/repeated")
    copies = kept.join(repeated, "doc_id", "left_semi").select(*columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(*columns).union(copies)
