"""Passages that repeat an earlier document, down to the byte.

A byte is removed if it lies in any string of `LENGTH` bytes that also starts in a
document with a smaller doc_id. Sorting every suffix of the corpus would decide
it, but only a cover of the positions has to be sorted:

1. Sample. In every string of `LENGTH` bytes, the 16 bytes with the smallest hash
   are its sample. Equal strings have equal samples wherever they stand, which is
   what a difference cover does for fixed positions. Neighbouring strings mostly
   share their sample and form one phrase.
2. Name and sort. Phrases are sorted by sample, then by a name for their whole
   text, then by document. A phrase whose neighbour has the same name and a
   smaller doc_id is repeated as a whole.
3. Merge the rest. Where phrases share a sample but not a name, as at the edges of
   a repeated passage, the first of each name travels as text to the others of its
   sample. It is cut into its single strings only there, as these take several times
   the room; strings are sorted, and neighbours compared, as phrases were.

Sorted rows are read as a stream, so a passage that stands in very many documents
needs no more memory than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedback_analytics.llm.text_bytes import mix, pieces
from feedback_analytics.plans.storage import run_folder, stored

LENGTH, SAMPLE = 50, 16
_C = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]
#: A place is the first byte of a run of strings times 64, plus the number of strings.
_ROW = "sample long, name long, doc_id long, place long"
_NAMES = ["sample", "name", "doc_id", "place"]


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), 0, (1,)).copy()


def _string_names(eight: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit name for each string of LENGTH bytes."""
    name = np.zeros(len(at), np.uint64)
    for k, step in enumerate([*range(0, LENGTH - 7, 8), LENGTH - 8]):
        name = mix(name ^ eight[at + step], k)
    return name


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of `width` neighbours, for each start."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sample, name, text and place of every phrase in the texts."""
    if len(data) < LENGTH:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    eight = _eights(data)
    hashed = eight[:-8] * _C[0] + eight[8:] * _C[1]
    hashed = (hashed ^ (hashed >> np.uint64(32))) * _C[2]
    sample = _least(hashed ^ (hashed >> np.uint64(29)), LENGTH - SAMPLE + 1)
    edge = np.zeros(len(data) + 1, bool)  # where a text starts, and where its last string is past
    edge[offsets] = True
    edge[np.maximum(offsets[:-1], offsets[1:] - LENGTH + 1)] = True
    edge = edge[: len(sample)]
    edge[1:] |= sample[1:] != sample[:-1]
    edge[0] = True
    start = np.flatnonzero(edge)
    n = np.diff(start, append=len(sample))
    parts = -(-n // LENGTH)  # a phrase has LENGTH strings at most
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start, n = np.repeat(start, parts) + part * LENGTH, np.minimum(LENGTH, np.repeat(n, parts) - part * LENGTH)
    text = np.searchsorted(offsets, start, "right") - 1
    whole = start + LENGTH <= offsets[text + 1]
    start, n, text = start[whole], n[whole], text[whole]
    name = mix(_string_names(eight, start) ^ mix(_string_names(eight, start + n - 1), 11) ^ n.astype(np.uint64), 12)
    return sample[start].view(np.int64), name.view(np.int64), text, (start - offsets[text]) * 64 + n


def _phrase_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in pieces(batch):
            sample, name, text, place = phrases(data, offsets)
            yield pa.RecordBatch.from_arrays([pa.array(sample), pa.array(name), rows.column(0).take(pa.array(text)), pa.array(place)], _NAMES)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by sample, name and doc_id: those repeated from a smaller doc_id, and those that share only the sample.

    The first rows of the last name are held back until the next name is known.
    """
    held, before = [np.empty(0, np.int64)] * 4, None

    def sift(rows: list[np.ndarray], last: bool) -> tuple[pa.RecordBatch, list[np.ndarray], int | None]:
        sample, name, doc_id = rows[:3]
        new = np.ones(len(sample), bool)
        new[1:] = (sample[1:] != sample[:-1]) | (name[1:] != name[:-1])
        run, starts = np.cumsum(new) - 1, np.flatnonzero(new)
        of_run = sample[starts]
        shared = np.zeros(len(starts), bool)
        shared[1:] = of_run[1:] == of_run[:-1]
        shared[:-1] |= shared[1:]
        shared[0] |= before is not None and of_run[0] == before
        repeated = doc_id > doc_id[starts][run]
        held_back = ~repeated & (run == run[-1]) & (not last)
        out = (repeated | shared[run]) & ~held_back
        columns = [pa.array(c[out]) for c in (sample, doc_id, rows[3], repeated)]
        previous = of_run[-2] if len(starts) > 1 else before
        return pa.RecordBatch.from_arrays(columns, ["sample", "doc_id", "place", "repeated"]), [r[held_back] for r in rows], previous

    for batch in batches:
        if len(batch):
            found, held, before = sift([np.concatenate((h, np.asarray(c))) for h, c in zip(held, batch.columns, strict=True)], last=False)
            yield found
    if len(held[0]):
        yield sift(held, last=True)[0]


def _neighbours(rows: DataFrame) -> DataFrame:
    """What `_compare_neighbours` finds in each partition; rows of one sample must be in one partition."""
    ordered = rows.sortWithinPartitions("sample", "name", "doc_id")
    return ordered.mapInArrow(_compare_neighbours, "sample long, doc_id long, place long, repeated boolean")


def _phrase_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the chosen phrases (sample, place) of each text."""
    for batch in batches:
        for rows, data, offsets in pieces(batch):
            chosen = rows.column(2)
            text = np.repeat(np.arange(len(rows)), np.diff(np.asarray(chosen.offsets)))
            sample, place = chosen.flatten().flatten()
            start = offsets[text] + np.asarray(place) // 64
            size = np.asarray(place) % 64 + LENGTH - 1
            ends = np.cumsum(size)
            copied = data[np.repeat(start - ends + size, size) + np.arange(size.sum())]
            phrase = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(copied)])
            yield pa.RecordBatch.from_arrays([sample, rows.column(0).take(pa.array(text)), place, phrase], ["sample", "doc_id", "place", "phrase"])


def _string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every single string of the given phrases, as a row of its own that has its name for a sample."""
    for batch in batches:
        if not len(batch):
            continue
        place = np.asarray(batch.column(2))
        n = place % 64
        phrase = np.repeat(np.arange(len(n)), n)
        within = np.arange(len(phrase)) - np.repeat(np.cumsum(n) - n, n)
        size = n + LENGTH - 1
        data = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8)
        name = _string_names(_eights(data), (np.cumsum(size) - size)[phrase] + within).view(np.int64)
        ids = batch.column(1).take(pa.array(phrase))
        yield pa.RecordBatch.from_arrays([pa.array(name), pa.array(np.zeros_like(name)), ids, pa.array((place[phrase] // 64 + within) * 64 + 1)], _NAMES)


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Runs of strings that also start in a document with a smaller doc_id: (doc_id, place), in bytes."""
    folder = run_folder(docs.sparkSession, "repeated_passages")
    found = stored(_neighbours(docs.mapInArrow(_phrase_rows, _ROW).repartition("sample")), f"{folder}/phrases")
    left = found.where("not repeated")
    shared = left.groupBy("sample").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    chosen = left.join(shared, "sample").groupBy("doc_id").agg(F.collect_list(F.struct("sample", "place")).alias("chosen"))
    texts = docs.join(chosen, "doc_id").select("doc_id", "text", "chosen")
    texts = stored(texts.mapInArrow(_phrase_texts, "sample long, doc_id long, place long, phrase binary"), f"{folder}/texts")
    # Equal strings have equal samples, so their rows are in one partition already.
    strings = _neighbours(texts.repartition("sample").mapInArrow(_string_rows, _ROW))
    return found.union(strings).where("repeated").select("doc_id", "place")


def _kept(data: np.ndarray, runs: np.ndarray | None) -> tuple[np.ndarray, int]:
    """The bytes outside all given strings, and in how many places others were removed."""
    if runs is None or not len(runs):
        return data, 0
    depth = np.bincount(runs // 64, minlength=len(data) + 1) - np.bincount(runs // 64 + runs % 64 + LENGTH - 1, minlength=len(data) + 1)
    removed = np.cumsum(depth)[:-1] > 0
    return data[~removed], int(removed[0]) + np.count_nonzero(removed[1:] & ~removed[:-1])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in pieces(batch):
            sizes, removed, spans, digests = np.diff(offsets), [], [], []
            for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                kept, places = _kept(data[a:b], np.asarray(rows.column(2)[k].values) if rows.column(2)[k].is_valid else None)
                removed.append(b - a - len(kept))
                spans.append(places)
                digests.append(hashlib.sha256(kept).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(digests, pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in pieces(batch):
            runs = [np.asarray(r.values) if r.is_valid else None for r in rows.column(2)]
            kept = [_kept(data[a:b], r)[0].tobytes().decode("utf-8", "ignore") for a, b, r in zip(offsets[:-1], offsets[1:], runs, strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(kept, pa.string())], ["doc_id", "text"])


def _with_runs(docs: DataFrame) -> DataFrame:
    docs = docs.select("doc_id", "text")
    runs = repeated_strings(docs).groupBy("doc_id").agg(F.collect_list("place").alias("runs"))
    return docs.join(runs, "doc_id", "left").select("doc_id", "text", "runs")


def removal_report(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its bytes, how many are removed in how many runs, and a digest of the others.

    Null texts count as empty, and texts of less than `LENGTH` bytes lose nothing.
    doc_id must be unique and not null. Other columns are ignored.
    """
    return _with_runs(docs).mapInArrow(_digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id and what is left of each text. A character that loses some of its bytes is dropped; null texts become empty."""
    return _with_runs(docs).mapInArrow(_cut, "doc_id long, text string")
