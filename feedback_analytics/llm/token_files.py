"""Documents as token ids in entropy-coded files.

Texts are put in ascending order of doc_id, encoded with a public tokenizer, and
written as a table of segments: each row holds whole documents, one frequency
table, and the blocks it encodes (see `entropy_coding`). Spark writes and
reads the table, so any shared storage will do and a lost task is just repeated.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedback_analytics.llm.entropy_coding import BLOCK, LANES, Block, Table, decode_block, encode_block
from feedback_analytics.llm.text_bytes import pieces
from feedback_analytics.plans.storage import run_folder

#: A segment is closed after the document that takes it to so many tokens.
SEGMENT = 3 << 20
END = 2
#: How byte-level BPE files split a text into words, and the letters in which they write its bytes.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in _PLAIN)}
SPACE = chr(BYTE_LETTERS[32])
#: Chunks of text, and words inside them, whose ids a Python worker remembers.
REMEMBERED, REMEMBERED_WORDS = 400_000, 100_000

_SEGMENT_TYPE = (
    "part int, segment long, doc_ids array<long>, lengths array<long>, frequencies binary, "
    "blocks array<struct<n_tokens: long, words: binary, states: binary, places: binary, checksum: long>>"
)
_BLOCK = pa.struct(
    [("n_tokens", pa.int64()), ("words", pa.binary()), ("states", pa.binary()), ("places", pa.binary()), ("checksum", pa.int64())]
)


class ChunkEncoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library, each different word once.

    A single space between two other characters always starts a new word of
    such a tokenizer, so texts are cut there and the pieces looked up. Only new
    pieces are split into words as the tokenizer does it, and only new words go
    through its merges. A text with other white space next to a space is encoded whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.new: list[str] = []
        self.known = _Numbered(self.new)
        self.words: dict[str, list[int]] = {}
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _forget(self, first: int) -> None:
        """Drop the chunks from number `first` on. The frequent ones came early and stay."""
        for chunk in self.new:
            del self.known[chunk]
        self.known.next = first
        self.ids, self.ends = self.ids[: self.ends[first]], self.ends[: first + 1]

    def _learn(self) -> None:
        """Encode the new chunks and append their ids."""
        added, sizes, words, tokenize = [], [], self.words, self.model.tokenize
        for chunk in self.new:
            before = len(added)
            if chunk.isascii() and chunk.isalpha():
                added += [token.id for token in tokenize(f"{SPACE}{chunk}")]
            else:
                for word in WORDS.findall(chunk[1:] if chunk[0] == "\0" else f" {chunk}"):
                    if (ids := words.get(word)) is None:
                        letters = word.encode().decode("latin-1").translate(BYTE_LETTERS)
                        ids = [token.id for token in tokenize(letters)]
                        if len(words) < REMEMBERED_WORDS:
                            words[word] = ids
                    added += ids
            sizes.append(len(added) - before)
        self.ids = np.concatenate((self.ids, np.array(added, np.uint32)))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes, dtype=np.int64)))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each text has."""
        first = self.known.next
        chunks = [f"\0{text}".split(" ") for text in texts]  # the first has no space before it
        edges = np.cumsum([0, *map(len, chunks)])
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(chunks)), np.int64, edges[-1])
        if self.new:
            self._learn()
        odd = np.flatnonzero(np.minimum.reduceat(numbers, edges[:-1]) < 0) if texts else []
        for k in odd:
            numbers[edges[k] : edges[k + 1]] = -1
        sizes = np.where(numbers < 0, 0, self.ends[numbers + 1] - self.ends[numbers])
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.ends[numbers] - ends + sizes, sizes)]
        per_text = np.add.reduceat(sizes, edges[:-1]) if texts else np.empty(0, np.int64)
        if self.known.next > REMEMBERED:
            self._forget(first)
        self.new.clear()
        if len(odd):
            parts = np.split(ids, np.cumsum(per_text)[:-1])
            for k, found in zip(odd, self.tokenizer.encode_batch_fast([texts[k] for k in odd], add_special_tokens=False), strict=True):
                parts[k], per_text[k] = np.array(found.ids, np.uint32), len(found.ids)
            ids = np.concatenate(parts)
        return ids, per_text


class _Numbered(dict):
    """Numbers chunks as they are first seen; -1 for one that touches other white space."""

    def __init__(self, new: list[str]) -> None:
        self.new, self.next = new, 0

    def __missing__(self, chunk: str) -> int:
        if not chunk.isalnum():
            bare = chunk[1:] if chunk[:1] == "\0" else chunk
            if not bare or bare[0].isspace() or bare[-1].isspace() or "\0" in bare:
                self[chunk] = -1
                return -1
        self[chunk] = number = self.next
        self.next += 1
        self.new.append(chunk)
        return number


_encoders: dict[int, ChunkEncoder] = {}


def _encoder(tokenizer_json: str) -> ChunkEncoder:
    """One encoder for each Python worker, which serves many tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ChunkEncoder(tokenizer_json)
    return _encoders[key]


def release_encoders() -> None:
    """Free what earlier tasks of this Python worker remember of a tokenizer, for tasks that need the memory."""
    _encoders.clear()


def _segments(tokenizer_json: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = _encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        doc_ids, lengths, held = [], [], []

        def segment() -> pa.RecordBatch:
            tokens = np.concatenate(held)
            table = Table.of(tokens)
            counts, starts = table.by_id()
            step = LANES * BLOCK
            blocks = [vars(encode_block(tokens[k : k + step], counts, starts)) for k in range(0, len(tokens), step)]
            columns = [pa.array([part], pa.int32()), pa.array([number], pa.int64())]
            columns += [pa.array([np.concatenate(x)], pa.list_(pa.int64())) for x in (doc_ids, lengths)]
            columns += [pa.array([table.to_bytes()], pa.binary()), pa.array([blocks], pa.list_(_BLOCK))]
            return pa.RecordBatch.from_arrays(columns, ["part", "segment", "doc_ids", "lengths", "frequencies", "blocks"])

        for batch in batches:
            for rows, _, _ in pieces(batch):
                ids, sizes = encode([text or "" for text in rows.column(1).to_pylist()])
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                doc_ids.append(np.asarray(rows.column(0)))
                lengths.append(sizes + 1)
                held.append(ids)
                if sum(map(len, held)) >= SEGMENT:
                    yield segment()
                    number += 1
                    doc_ids, lengths, held = [], [], []
        if held:
            yield segment()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END) -> None:
    """Write the token ids of all documents (doc_id, text) to `path`, in ascending order of doc_id.

    `tokenizer` is the path of a byte-level BPE file of the tokenizers library; the
    default is byte_bpe_50k.json in the folder TOKENIZER_DIR. Each document ends
    with `end_id`, so a null or empty text has that one id. Other columns are ignored.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        run = _segments(file.read(), end_id)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _SEGMENT_TYPE).write.parquet(path)


def decoded(rows: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Decode the segments of a batch: part, number, doc_ids, lengths and all tokens of each."""
    for row in range(len(rows)):
        value = lambda name, row=row: rows.column(rows.schema.get_field_index(name))[row]
        table = Table.from_bytes(value("frequencies").as_py())
        slots = table.by_slot()
        tokens = np.concatenate([decode_block(Block(**block), table, slots) for block in value("blocks").as_py()])
        yield value("part").as_py(), value("segment").as_py(), np.asarray(value("doc_ids").values), np.asarray(value("lengths").values), tokens


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, number, doc_ids, lengths, tokens in decoded(batch):
            ends = np.cumsum(lengths)
            data = tokens.astype("<u4")
            sums = [zlib.crc32(data[end - n : end]) for end, n in zip(ends, lengths, strict=True)]
            same = lambda value, kind, n=len(ends): pa.array(np.full(n, value), kind)
            yield pa.RecordBatch.from_arrays(
                [same(part, pa.int32()), same(number, pa.int64()), pa.array(doc_ids), pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                ["part", "segment", "doc_id", "offset", "n_tokens", "ids_crc32"],
            )


def read_token_index(files: DataFrame) -> DataFrame:
    """Decode token files: per document its place among all ids (start), its number of ids, and their crc32."""
    docs = files.mapInArrow(_documents, "part int, segment long, doc_id long, offset long, n_tokens long, ids_crc32 long")
    sizes = files.select("part", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("size"))
    before = F.sum("size").over(Window.orderBy("part", "segment")) - F.col("size")
    starts = sizes.select("part", "segment", before.alias("before"))
    return docs.join(starts, ["part", "segment"]).select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def token_index(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared folder, read them back, and list what they hold."""
    path = run_folder(docs.sparkSession, "token_files")
    write_token_files(docs, path, tokenizer)
    return read_token_index(docs.sparkSession.read.parquet(path))
