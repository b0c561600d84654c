"""Exact top-k text search by BM25 over an inverted index in shards, with block-max pruning.

Every shard is one row of a stored table: posting lists of the texts that one
task has read, so building the index moves no text between machines. Document
frequencies and lengths are then summed over all shards, which makes scores
comparable, and each shard's best documents are merged exactly.

Queries are looked up in blocks of bounded size. A shard holds its documents in
small blocks of similar ones. What a block can score at most is known from the
lists of rare words and from each frequent word's highest impact in the block.
Blocks that can't reach a query's k-th best score so far are skipped, and a task
carries these scores on from shard to shard.

Documents are picked by sums of single precision, with a margin for their error,
and then scored in double precision. There, what each word adds is a multiple of
one power of two, chosen by query so that no sum is rounded. A score is thus the
same in any order of summing, and ties are true ties; they go to the smaller doc_id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedback_analytics.llm.text_bytes import PUNCTUATION, lowered_words, mix, pieces

K1, B = 1.2, 0.75
#: Sums of single precision are wrong by a smaller share than this.
MARGIN = 1e-4
#: A shard is closed after so many bytes of text; its documents are looked at in blocks of `DOCS`.
SHARD, DOCS = 8 << 20, 256
#: So many words of a shard at most count as frequent.
FREQUENT = 1024
#: Queries are spread in blocks of about so many words, and scored so many at a time.
QUERY_WORDS, TOGETHER = 1_000_000, 64
#: Fewer are scored at a time if a shard has many documents: so many pairs of both at most.
PAIRS = 1 << 22
_INDEX = "n_docs long, n_words long, ids binary, members binary, lengths binary, terms binary, sizes binary, docs binary, counts binary"


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.empty(0, np.int64)


def _each(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the given runs, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _counted(words: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct words; then word number, document and count of every posting, sorted."""
    order = np.argsort(words)
    words, docs = words[order], docs[order]
    start = _runs(words)
    key = np.repeat(np.arange(len(start)) << 32, np.diff(start, append=len(words))) | docs
    key.sort()
    first = _runs(key)
    return words[start], key[first] >> 32, key[first] & 0xFFFFFFFF, np.diff(first, append=len(key))


def _shard(ids: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
    """The index of texts given by their word hashes. Texts with the same words are one document with several ids."""
    text = np.repeat(np.arange(len(ids)), lengths)
    ends = np.cumsum(lengths)
    bags = []
    for salt in (1, 2):
        total = np.concatenate(([np.uint64(0)], np.cumsum(mix(words, salt))))
        bags.append(total[ends] - total[ends - lengths])
    del total  # as large as all words
    order = np.lexsort((ids, bags[1], bags[0], lengths))
    order = order[lengths[order] > 0]
    new = np.zeros(len(order), bool)
    for part in (*bags, lengths):
        new[_runs(part[order])] = True
    firsts = order[new]
    members = np.diff(np.flatnonzero(new), append=len(order))

    number = np.full(len(ids), -1)
    number[firsts] = np.arange(len(firsts))
    held = number[text] >= 0
    terms, term, doc, count = _counted(words[held], number[text[held]])
    sizes = np.bincount(term, minlength=len(terms))
    # Similar documents become neighbours: by the very frequent word they use most, then by length.
    common = np.argsort(-sizes, kind="stable")[:16]
    uses = np.zeros((len(firsts), 16), np.int64)
    for k, t in enumerate(common):
        rows = slice(*np.searchsorted(term, (t, t + 1)))
        uses[doc[rows], k] = count[rows]
    place = np.lexsort((lengths[firsts], uses.argmax(axis=1)))
    moved = np.empty(len(place), np.int64)
    moved[place] = np.arange(len(place))
    in_order = _each((np.cumsum(members) - members)[place], members[place])
    copies = np.bincount(term, members[doc], len(terms)).astype(np.int64)
    columns = [ids[order][in_order], members[place], lengths[firsts][place], terms, np.stack((sizes, copies)), moved[doc].astype(np.uint32), count.astype(np.uint32)]
    numbers = [pa.array([len(order)]), pa.array([int(lengths.sum())])]
    names = [column.split()[0] for column in _INDEX.split(", ")]
    return pa.RecordBatch.from_arrays([*numbers, *(pa.array([c.tobytes()], pa.binary()) for c in columns)], names)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, words, lengths, size = [], [], [], 0
    for batch in batches:
        for rows, data, offsets in pieces(batch):
            found, first = lowered_words(data, offsets, PUNCTUATION)
            ids.append(np.asarray(rows.column(0)))
            words.append(found)
            lengths.append(np.diff(first))
            size += len(data)
            if size >= SHARD:
                yield _shard(*map(np.concatenate, (ids, words, lengths)))
                ids, words, lengths, size = [], [], [], 0
    if ids:
        yield _shard(*map(np.concatenate, (ids, words, lengths)))


def build_index(docs: DataFrame) -> DataFrame:
    """The inverted index of all documents (doc_id, text), stored: one row per shard."""
    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(_index, _INDEX).checkpoint()


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for terms, sizes in zip(*batch.columns, strict=True):
            terms, sizes = np.frombuffer(terms.as_buffer(), np.int64), np.frombuffer(sizes.as_buffer(), np.int64)
            for k in range(0, len(terms), 1 << 18):
                part = slice(k, k + (1 << 18))
                yield pa.RecordBatch.from_arrays([pa.array(terms[part]), pa.array(sizes[len(terms) :][part])], ["term", "n"])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in pieces(batch):
            words, first = lowered_words(data, offsets, PUNCTUATION)
            terms, term, query, _ = _counted(words, np.repeat(np.arange(len(rows)), np.diff(first)))
            yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(query)), pa.array(terms[term].view(np.int64))], ["query_id", "term"])


def _rounded(impacts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Their products as whole numbers, in the place of `impacts`."""
    impacts *= weights
    return np.rint(impacts, out=impacts)


@dataclass
class Queries:
    """A block of queries: their ids, and the words of all, by query."""

    ids: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class Shard:
    """One row of the index, ready to be searched."""

    def __init__(self, row: dict, average: float) -> None:
        read = lambda name, kind=np.int64: np.frombuffer(row[name].as_buffer(), kind)
        self.ids, self.members, self.terms = read("ids"), read("members"), read("terms", np.uint64)
        self.first_id = np.cumsum(self.members) - self.members
        self.sizes = read("sizes")[: len(self.terms)]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.docs = read("docs", np.uint32).astype(np.int64)
        count, norm = read("counts", np.uint32), K1 * (1 - B + B * read("lengths") / average)
        self.impacts = (K1 + 1) * count / (count + norm[self.docs])
        n = len(self.members)
        frequent = np.argsort(-self.sizes, kind="stable")[:FREQUENT]
        frequent = frequent[self.sizes[frequent] * 64 > n]
        self.column = np.full(len(self.terms), -1)
        self.column[frequent] = np.arange(len(frequent))
        self.dense = np.zeros((n, len(frequent)), np.float32)
        at = _each(self.starts[frequent], self.sizes[frequent])
        columns = np.repeat(np.arange(len(frequent)), self.sizes[frequent])
        self.dense[self.docs[at], columns] = self.impacts[at]
        by_doc = np.argsort(self.docs[at].astype(np.min_scalar_type(n)), kind="stable")  # small numbers are sorted faster
        self.held, self.held_column = at[by_doc], columns[by_doc]  # the frequent words of each document
        self.n_held = np.bincount(self.docs[at], minlength=n)
        self.first_held = np.cumsum(self.n_held) - self.n_held
        self.blocks = np.arange(0, n, DOCS)
        self.highest = np.maximum.reduceat(self.dense, self.blocks).T if n else self.dense.T

    def search(self, query: np.ndarray, term: np.ndarray, weight: np.ndarray, scale: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """Query, doc_id and score of all that may be among the k best of each query.

        Words come as (query, term, weight). Each query's scores are multiples of 1 / `scale`;
        `least` is the score that its results must reach.
        """
        n, queries = len(self.members), len(least)
        weight, least = weight * scale[query], least * scale  # from here on, scores are whole numbers
        column = self.column[term]
        often = column >= 0
        weights = np.zeros((queries, self.dense.shape[1]))
        weights[query[often], column[often]] = weight[often]
        wanted = weights.astype(np.float32)
        query, term, weight = query[~often], term[~often], weight[~often]
        rare = np.empty((queries, n))
        for start in range(0, queries, 16):  # few, as their postings take more memory than all scores
            some = rare[start : start + 16]
            part = slice(*np.searchsorted(query, (start, start + 16)))
            sizes = self.sizes[term[part]]
            at = _each(self.starts[term[part]], sizes)
            place = self.docs[at]
            place += np.repeat((query[part] - start) * n, sizes)
            some[:] = np.bincount(place, _rounded(self.impacts[at], np.repeat(weight[part], sizes)), some.size).reshape(some.shape)

        most = np.maximum.reduceat(rare, self.blocks, axis=1) + wanted @ self.highest
        reaches = (most > 0) & (most * (1 + MARGIN) >= least[:, None])
        about = np.zeros((queries, n), np.float32)
        for block, start in enumerate(self.blocks):
            if len(some := np.flatnonzero(reaches[:, block])):
                part = slice(start, start + DOCS)
                about[some, part] = rare[some, part] + wanted[some] @ self.dense[part].T
        # What a word adds is a whole number, so half of one is more than no word adds.
        enough = lambda least: np.maximum(least * (1 - MARGIN), 0.5).astype(np.float32)[:, None]
        good = about >= enough(least)
        many = np.flatnonzero(np.count_nonzero(good, axis=1) > k)
        if len(many):
            best = np.partition(about[many], n - k, axis=1)[:, n - k]
            good[many] = about[many] >= enough(np.maximum(least[many], best * (1 - MARGIN)))
        query, doc = np.nonzero(good)
        score = rare[query, doc]
        for start in range(0, len(doc), 1024):
            part = slice(start, start + 1024)
            sizes = self.n_held[doc[part]]
            at = _each(self.first_held[doc[part]], sizes)
            column = self.held_column[at]
            column += np.repeat(query[part] * weights.shape[1], sizes)
            added = _rounded(self.impacts[self.held[at]], weights.ravel()[column])
            score[part] += np.bincount(np.repeat(np.arange(len(sizes)), sizes), added, len(sizes))
        score /= scale[query]
        copies = np.minimum(self.members[doc], k)
        return np.repeat(query, copies), self.ids[_each(self.first_id[doc], copies)], np.repeat(score, copies)


def _best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best of each query, and their ranks from 0."""
    order = np.lexsort((doc, -score, query))
    query, doc, score = query[order], doc[order], score[order]
    first = _runs(query)
    rank = np.arange(len(query)) - np.repeat(first, np.diff(first, append=len(query)))
    return tuple(x[rank < k] for x in (query, doc, score, rank))


def _searcher(shared, average: float, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = shared.value
        distinct, number = np.unique(queries.terms, return_inverse=True)
        ends = np.cumsum(queries.sizes)
        # No sum of a query's words reaches 2**52 multiples of 1 / scale.
        highest = (K1 + 1) * np.add.reduceat(queries.weights, ends - queries.sizes) if len(ends) else np.empty(0)
        scale = np.exp2(52 - np.frexp(highest)[1])
        best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        least = np.zeros(len(queries.ids))
        for batch in batches:
            for row in range(len(batch)):
                shard = Shard({name: batch.column(name)[row] for name in batch.schema.names}, average)
                if not len(shard.terms):
                    continue
                at = np.minimum(np.searchsorted(shard.terms, distinct), len(shard.terms) - 1)
                at[shard.terms[at] != distinct] = -1
                found = [best]
                together = max(1, min(TOGETHER, PAIRS // len(shard.members)))
                for start in range(0, len(ends), together):
                    stop = min(start + together, len(ends))
                    words = slice(ends[start] - queries.sizes[start], ends[stop - 1])
                    term = at[number[words]]
                    here = term >= 0
                    query = np.repeat(np.arange(stop - start), queries.sizes[start:stop])
                    query, doc, score = shard.search(query[here], term[here], queries.weights[words][here], scale[start:stop], least[start:stop], k)
                    found.append([query + start, doc, score])
                *best, rank = _best(*map(np.concatenate, zip(*found, strict=True)), k)
                least[best[0][rank == k - 1]] = best[2][rank == k - 1]
        yield pa.RecordBatch.from_arrays([pa.array(queries.ids[best[0]]), pa.array(best[1]), pa.array(best[2])], ["query_id", "doc_id", "score"])

    return run


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents for each query (query_id, text): query_id, doc_id, rank from 1, score.

    Each different word of a query counts once; words are runs of letters, digits
    and non-ASCII characters, with A-Z in lower case. Only documents that share a
    word with the query are found, so a null or empty query has no rows.
    query_id must be unique; queries without one are left out.
    """
    spark = index.sparkSession
    n_docs, n_words = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    average = (n_words or 0) / max(1, n_docs or 0)
    terms = queries.where("query_id is not null").select("query_id", "text").mapInArrow(_query_terms, "query_id long, term long")
    holding = index.select("terms", "sizes").mapInArrow(_frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    weight = F.log1p((F.lit(n_docs or 0) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighed = terms.join(holding, "term").groupBy("query_id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("words")).checkpoint()

    total = weighed.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = -(-total // QUERY_WORDS)
    tasks = index.coalesce(2 * spark.sparkContext.defaultParallelism)  # few, as each goes on from its own best scores
    found = spark.createDataFrame([], "query_id long, doc_id long, score double")
    for block in range(blocks):
        rows = weighed.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        words = rows.column("words").combine_chunks()
        held = Queries(
            np.asarray(rows.column("query_id")), np.diff(np.asarray(words.offsets)),
            np.asarray(words.flatten().field("term")).view(np.uint64), np.asarray(words.flatten().field("weight")),
        )
        shared = spark.sparkContext.broadcast(held)
        found = found.union(tasks.mapInArrow(_searcher(shared, average, k), "query_id long, doc_id long, score double"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "doc_id", "rank", "score")


def similar_documents(docs: DataFrame, one_in: int = 20, k: int = 10) -> DataFrame:
    """Search all documents (doc_id, text) with the whole text of every one whose doc_id is divisible by `one_in`.

    A document finds itself as well. doc_id must be unique; rows without one are left out.
    """
    queries = docs.where(F.col("doc_id") % one_in == 0).select(F.col("doc_id").alias("query_id"), "text")
    return search(build_index(docs), queries, k)
