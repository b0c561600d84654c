"""Document quality from bytes: a small convolutional network in numpy.

Learned filters look at eight bytes at a time, four bytes further each time, over
the whole text. Each filter's highest answer in every passage of `PASSAGE` chunks
is kept; their mean and their maximum over all passages are combined into one
probability. The network is trained on a bounded sample of labelled texts, and
scoring is one pass over all texts without any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedback_analytics.llm.text_bytes import pieces
from feedback_analytics.llm.token_files import release_encoders

STEP, FILTERS, PASSAGE = 4, 24, 128
#: Texts are read in parts of so many bytes, which bounds memory.
PART = STEP * PASSAGE * 512


def _byte_codes() -> np.ndarray:
    """What a filter sees of a byte: its kind, and its lowest four bits."""
    byte = np.arange(256)
    lower, upper, digit = (byte >= 97) & (byte <= 122), (byte >= 65) & (byte <= 90), (byte >= 48) & (byte <= 57)
    space, line, high = byte == 32, np.isin(byte, [9, 10, 13]), byte >= 128
    stop = np.isin(byte, [33, 34, 39, 44, 45, 46, 58, 59, 63])
    other = ~(lower | upper | digit | space | line | high | stop) & (byte > 0)
    return np.stack([lower, upper, digit, space, line, high, stop, other, *((byte >> k) & 1 for k in range(4))], 1).astype(np.float32)


CODES = _byte_codes()
WIDTH = STEP * (CODES.shape[1] + 1)
#: How far back a byte is compared to tell repetition.
BACK = range(2, 25)


def _seen(data: np.ndarray) -> np.ndarray:
    """The codes of all bytes, and whether the last four bytes also stand a little further back."""
    four = np.ndarray(len(data) - 3, "<u4", np.ascontiguousarray(data), 0, (1,)).copy()
    again = np.zeros(len(data), bool)
    for lag in BACK:
        again[3 + lag :] |= four[lag:] == four[: max(0, len(four) - lag)]
    return np.concatenate((CODES[data], (again & (data > 0))[:, None].astype(np.float32)), axis=1)


@dataclass
class Network:
    """Filters over two neighbouring steps of bytes, and the weights of their pooled answers."""

    near: np.ndarray
    far: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def answers(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The steps of a text, as the filters see them, and the answers of all filters, in passages."""
        steps = -(-len(data) // STEP)
        passages = -(-steps // PASSAGE)
        padded = np.zeros((passages * PASSAGE + 1) * STEP, np.uint8)
        padded[: len(data)] = data
        seen = _seen(padded).reshape(-1, WIDTH)
        found = seen[:-1] @ self.near + seen[1:] @ self.far + self.bias
        return seen, found.reshape(passages, PASSAGE, FILTERS)

    def pooled(self, data: np.ndarray) -> np.ndarray:
        """Mean and maximum over all passages of the highest answer of each filter."""
        total, most, passages = np.zeros(FILTERS, np.float32), np.zeros(FILTERS, np.float32), 0
        for start in range(0, len(data), PART):
            highest = np.maximum(self.answers(data[start : start + PART])[1].max(axis=1), 0)
            total, most, passages = total + highest.sum(axis=0), np.maximum(most, highest.max(axis=0)), passages + len(highest)
        return np.concatenate((total / max(1, passages), most))

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pooled.astype(np.float64) @ self.out + self.out_bias, -30, 30)))


def train(texts: list[bytes], labels: np.ndarray, steps: int = 400, batch: int = 32, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit a network by gradient descent (Adam) on the log loss; the same input gives the same network."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, 0.15, shape).astype(np.float32)
    net = Network(draw(WIDTH, FILTERS), draw(WIDTH, FILTERS), np.zeros(FILTERS, np.float32), draw(2 * FILTERS), np.zeros(1, np.float32))
    if not texts:
        net.out[:] = 0
    names = list(vars(net))
    first, second = ({k: np.zeros_like(v) for k, v in vars(net).items()} for _ in range(2))
    epochs, step = max(1, round(steps * batch / max(1, len(texts)))), 0
    columns = np.arange(FILTERS)
    for epoch in range(epochs):
        order = random.permutation(len(texts))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            slopes = {k: np.zeros_like(v) for k, v in vars(net).items()}
            for k in chosen:
                seen, found = net.answers(np.frombuffer(texts[k], np.uint8))
                if not len(found):
                    continue
                where = found.argmax(axis=1)
                highest = np.maximum(np.take_along_axis(found, where[:, None], 1)[:, 0], 0)
                top = highest.argmax(axis=0)
                pooled = np.concatenate((highest.mean(axis=0), highest[top, columns]))
                error = np.float32((net.score(pooled)[0] - labels[k]) / len(chosen))
                slopes["out"] += error * pooled
                slopes["out_bias"] += error
                back = np.tile(error * net.out[:FILTERS] / len(found), (len(found), 1))
                back[top, columns] += error * net.out[FILTERS:]
                back *= highest > 0
                at = where + np.arange(len(found))[:, None] * PASSAGE
                slopes["near"] += np.einsum("pf,pfw->wf", back, seen[at])
                slopes["far"] += np.einsum("pf,pfw->wf", back, seen[at + 1])
                slopes["bias"] += back.sum(axis=0)
            step += 1
            pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for name in names:
                first[name] = 0.9 * first[name] + 0.1 * slopes[name]
                second[name] = 0.999 * second[name] + 0.001 * slopes[name] ** 2
                getattr(net, name)[...] -= (pace * first[name] / (np.sqrt(second[name]) + 1e-8)).astype(np.float32)
    return net


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id, is never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learn_quality(docs: DataFrame, labels: DataFrame, most_texts: int = 3000) -> Network:
    """Train on at most `most_texts` labelled documents (doc_id, quality 0 or 1) that aren't held out, picked by a hash of the id.

    Labels that are null, belong to no document, or to one of more than `PART`
    bytes, are left out. Without any label, every text scores 0.5.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts)  # small enough to broadcast
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("data")).where(F.octet_length("text") <= PART)
    found = sorted(rows.join(F.broadcast(sample), "doc_id").select("doc_id", "data", "quality").collect())
    return train([bytes(r.data) for r in found], np.array([r.quality for r in found], np.float32))


def _scorer(net: Network) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch):
                pooled = np.stack([net.pooled(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(net.score(pooled), pa.float64())], [*rows.schema.names[:-1], "score"])

    return run


def quality_scores(docs: DataFrame, net: Network) -> DataFrame:
    """doc_id and score of every document (doc_id, text): near 1 for good texts. Null and empty texts score alike."""
    return docs.select("doc_id", "text").mapInArrow(_scorer(net), "doc_id long, score double")


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents that score at least `least`, as they came. The text is judged where it is read, and sent there once."""
    net = learn_quality(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        for batch in batches:
            packed = batch.column(0)
            texts = pa.RecordBatch.from_arrays([packed, packed.field("text")], ["doc", "text"])
            for rows, data, offsets in pieces(texts):
                pooled = np.stack([net.pooled(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
                good = pa.array(net.score(pooled) >= least)
                yield pa.RecordBatch.from_arrays([rows.column(0).filter(good)], ["doc"])

    packed = docs.select(F.struct("*").alias("doc"))
    return packed.mapInArrow(run, f"doc {packed.schema['doc'].dataType.simpleString()}").select("doc.*")
