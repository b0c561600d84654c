"""Passages of 50 words or more that repeat an earlier document.

A window is `WINDOW` words in a row. Its minimiser is the group of `GROUP` words in it
with the smallest hash, so equal windows have equal minimisers wherever they stand.
Neighbouring windows mostly share theirs; such a run is one string, and its minimiser
says to which bucket it belongs. Three steps decide which windows also start in a
document with a smaller doc_id, each for what the one before leaves open:

1. Buckets that one document has to itself repeat nothing, and most do. Where all
   strings of a bucket are the same, all but those of the first document are repeated.
2. Of other buckets, strings that an earlier document has as a whole are repeated.
3. The first string of each kind travels to its bucket as packed words. There the
   windows of all strings are sorted, and neighbours compared.

Every count is taken before rows move, so copies of a passage cost no more than one.
A bucket with more than `MANY` different strings, such as the neighbours of a line that
very many documents hold, isn't sorted in one task: its windows are counted one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedback_analytics.llm.text_bytes import mix, pieces, span_hashes, word_spans
from feedback_analytics.plans.storage import run_folder, stored

WINDOW, GROUP, MANY = 50, 8, 2000
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: The id of documents without one: the greatest.
_LAST = (1 << 63) - 1


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * _ODD + right)


def _window_names(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minimiser and name of the window that starts at each word, as hashes."""
    names, size, group = words, 1, words
    while size * 2 <= WINDOW:
        names, size = _joined(names[:-size], names[size:]), size * 2
        group = names if size == GROUP else group
    names = _joined(names[: len(names) - (WINDOW - size)], names[WINDOW - size :])
    width, span = WINDOW - GROUP + 1, 1
    while span * 2 <= width:
        group, span = np.minimum(group[:-span], group[span:]), span * 2
    return np.minimum(group[: len(group) - (width - span)], group[width - span :]), names


def _hashed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and at which word each text starts."""
    starts, ends = word_spans(data, offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that share a minimiser, at most `WINDOW` each: bucket, name, place (first word times 64, plus length)."""
    for batch in batches:
        for rows, data, offsets in pieces(batch):
            words, first = _hashed(data, offsets)
            if len(words) < WINDOW:
                continue
            bucket, name = _window_names(words)
            edge = np.zeros(len(words) + 1, bool)  # where a text starts, and where its last window is past
            edge[first] = True
            edge[np.maximum(first[:-1], first[1:] - WINDOW + 1)] = True
            edge = edge[: len(bucket)]
            edge[1:] |= bucket[1:] != bucket[:-1]
            edge[0] = True
            start = np.flatnonzero(edge)
            n = np.diff(start, append=len(bucket))
            parts = -(-n // WINDOW)
            part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            start, n = np.repeat(start, parts) + part * WINDOW, np.minimum(WINDOW, np.repeat(n, parts) - part * WINDOW)
            text = np.searchsorted(first, start, "right") - 1
            whole = start + WINDOW <= first[text + 1]
            start, n, text = start[whole], n[whole], text[whole]
            named = _joined(_joined(name[start], name[start + n - 1]), n.astype(np.uint64))  # both windows together hold all words
            place = (start - first[text]) * 64 + n
            ids = [rows.column(k).take(pa.array(text)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*ids, *(pa.array(c.view(np.int64)) for c in (bucket[start], named, place))], ["id", "row", "bucket", "name", "place"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the chosen strings (bucket, place, many) of each text."""
    for batch in batches:
        for rows, data, offsets in pieces(batch):
            starts, ends = word_spans(data, offsets)
            chosen = rows.column(3)
            text = np.repeat(np.arange(len(rows)), np.diff(np.asarray(chosen.offsets)))
            bucket, place, many = chosen.flatten().flatten()
            at = np.searchsorted(starts, offsets)[text] + np.asarray(place) // 64
            until = ends[at + np.asarray(place) % 64 + WINDOW - 2]
            raw = data.tobytes()
            words = pa.array([raw[a:b] for a, b in zip(starts[at].tolist(), until.tolist(), strict=True)], pa.binary())
            ids = [rows.column(k).take(pa.array(text)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*ids, bucket, place, many, words], ["id", "row", "bucket", "place", "many", "words"])


def _windows(strings: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Of packed strings (id, row, bucket, place, words): which string each window is of, and its name."""
    column = strings.column(4).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    words, first = _hashed(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0])
    n = np.asarray(strings.column(3)) % 64
    string = np.repeat(np.arange(len(n)), n)
    at = first[string] + np.arange(len(string)) - np.repeat(np.cumsum(n) - n, n)
    return string, _window_names(words)[1][at]


def _rows(strings: pa.RecordBatch, string: np.ndarray, name: np.ndarray | None = None, chosen: np.ndarray | None = None) -> pa.RecordBatch:
    """A row for each (chosen) window, as a string of its own: id, row, place, and with its name also bucket and name."""
    place = np.asarray(strings.column(3))
    n = place % 64
    single = (place // 64)[string] + np.arange(len(string)) - np.repeat(np.cumsum(n) - n, n)
    chosen = slice(None) if chosen is None else chosen
    of = pa.array(string[chosen])
    columns = [strings.column(0).take(of), strings.column(1).take(of), pa.array(single[chosen] * 64 + 1)]
    if name is None:
        return pa.RecordBatch.from_arrays(columns, ["id", "row", "place"])
    return pa.RecordBatch.from_arrays([*columns, strings.column(2).take(of), pa.array(name.view(np.int64))], ["id", "row", "place", "bucket", "name"])


def _sorted_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of packed strings in order of buckets: the windows that a smaller id has too. A bucket is judged once it is complete."""

    def judged(strings: pa.RecordBatch) -> pa.RecordBatch:
        string, name = _windows(strings)
        ids, bucket = np.asarray(strings.column(0))[string], np.asarray(strings.column(2))[string]
        order = np.lexsort((ids, name, bucket))
        new = np.ones(len(order), bool)
        new[1:] = (name[order][1:] != name[order][:-1]) | (bucket[order][1:] != bucket[order][:-1])
        earliest = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        repeated = np.zeros(len(order), bool)
        repeated[order] = earliest < ids[order]
        return _rows(strings, string, chosen=repeated)

    held = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        bucket = np.asarray(batch.column(2))
        complete = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
        held = batch.slice(complete)
        if complete:
            yield judged(batch.slice(0, complete))
    if held is not None and len(held):
        yield judged(held)


def _lone_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            yield _rows(batch, *_windows(batch))


def _identified(docs: DataFrame) -> DataFrame:
    """(id, row, text, doc_id): `row` tells rows apart that share an id."""
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"), "text", "doc_id")
    return docs.select("id", F.xxhash64("id", "text").alias("row"), "text", "doc_id")


def _repeated(docs: DataFrame, many: int) -> DataFrame:
    """(row, places): the windows of each text that also start in a document with a smaller id."""
    folder = run_folder(docs.sparkSession, "repeated_windows")
    ids = "id long, row long"
    strings = docs.select("id", "row", "text").mapInArrow(_strings, f"{ids}, bucket long, name long, place long")
    buckets = strings.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last"), (F.min("name") == F.max("name")).alias("alike"))
    shared = stored(strings.join(buckets.where("first < last").drop("last"), "bucket"), f"{folder}/shared")

    kinds = shared.where("not alike").groupBy("bucket", "name").agg(F.min("id").alias("earliest"))
    sizes = kinds.groupBy("bucket").agg((F.count("*") > many).alias("many"))
    mixed = shared.where("not alike").join(kinds.join(sizes, "bucket"), ["bucket", "name"])
    travelling = mixed.where("id = earliest").groupBy("row").agg(F.collect_list(F.struct("bucket", "place", "many")).alias("chosen"))
    packed = docs.join(travelling, "row").select("id", "row", "text", "chosen")
    packed = stored(packed.mapInArrow(_packed, f"{ids}, bucket long, place long, many boolean, words binary"), f"{folder}/packed")

    by_bucket = packed.where("not many").drop("many").repartition("bucket").sortWithinPartitions("bucket")
    lone = packed.where("many").drop("many").mapInArrow(_lone_windows, f"{ids}, place long, bucket long, name long")
    earliest = lone.groupBy("bucket", "name").agg(F.min("id").alias("earliest"))
    found = [
        shared.where("alike and id > first"),
        mixed.where("id > earliest"),
        by_bucket.mapInArrow(_sorted_windows, f"{ids}, place long"),
        lone.join(earliest, ["bucket", "name"]).where("id > earliest"),
    ]
    places = [f.select("row", "place") for f in found]
    everything = places[0].union(places[1]).union(places[2]).union(places[3])
    return everything.groupBy("row").agg(F.collect_list("place").alias("places"))


def _kept_words(text: str | None, places: np.ndarray | None) -> tuple[int, list[bytes]]:
    """How many words a text has, and those outside all given windows."""
    words = (text or "").encode().split()
    if places is None or not len(words):
        return len(words), words
    starts = np.bincount(places // 64, minlength=len(words) + 1)
    ends = np.bincount(places // 64 + places % 64 + WINDOW - 1, minlength=len(words) + 1)
    return len(words), list(compress(words, np.cumsum(starts - ends)[:-1] == 0))


def _judged(docs: DataFrame, many: int, result: Callable[[int, list[bytes]], tuple], columns: dict[str, pa.DataType], ddl: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in pieces(batch):
                places = [np.asarray(p.values) if p.is_valid else None for p in rows.column(2)]
                found = [result(*_kept_words(t.as_py(), p)) for t, p in zip(rows.column(1), places, strict=True)]
                values = [pa.array(c, kind) for c, kind in zip(zip(*found, strict=True), columns.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column(0), *values], ["doc_id", *columns])

    docs = _identified(docs)
    judged = docs.join(_repeated(docs, many), "row", "left").select("doc_id", "text", "places")
    return judged.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {ddl}")


def removal_report(docs: DataFrame, many: int = MANY) -> DataFrame:
    """Per document (doc_id, text): its words, how many are removed, and a digest of the others, joined by one space.

    Words are separated by ASCII white space. A word is removed if any window over it also
    starts in a document with a smaller doc_id. Null texts have no words, and texts of
    fewer than `WINDOW` words lose none. Rows that share a doc_id are judged each, and not
    against each other; documents without a doc_id count as the last. Other columns are ignored.
    """
    columns = {"n_words": pa.int64(), "n_removed": pa.int64(), "kept_sha256": pa.string()}
    digest = lambda n, kept: (n, n - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest())
    return _judged(docs, many, digest, columns, "n_words long, n_removed long, kept_sha256 string")


def without_repeated_windows(docs: DataFrame, many: int = MANY) -> DataFrame:
    """doc_id and what is left of each text, its words joined by one space; the rules are those of `removal_report`."""
    return _judged(docs, many, lambda n, kept: (b" ".join(kept).decode(),), {"text": pa.string()}, "text string")
