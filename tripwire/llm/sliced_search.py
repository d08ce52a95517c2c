"""Ranked search over Bloom signatures that are stored bit by bit, for many documents side by side.

Every document has a signature, a Bloom filter of its terms.  Terms are entered once for each level of frequency that
they reach, so the signature also bounds how often a term occurs.  A block of documents stores, for each bit of the
signatures, one bitmap with a column for each document.  The bitmaps of a term's bits, put together by AND, mark every
document that holds the term and a few that do not: added up with the terms' weights, they are upper bounds of all
scores.  Only documents whose bound reaches the score of the tenth best known one are read again and scored exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from math import floor, log
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.session import materialize

#: Bytes outside of terms become spaces, A to Z lower case.  Bytes of other scripts belong to terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: A term is entered for each of these frequencies that it reaches.
LEVELS = np.array([1, 2, 3, 5, 9])
#: Bits of a signature for each entry, and bits set by each.
BITS, HASHES = 14, 6
#: Signatures grow no longer than this.  Those of longer texts fill up, so that their bounds are high, but still true.
MOST_BITS = 1 << 22
#: Bits of a block; one with long signatures holds fewer documents.
BLOCK_BITS = 1 << 26
#: Pairs of query and document that are sent to every task, at most; more of them are joined by a shuffle of the texts.
SENT_PAIRS = 500_000
#: Distinct terms of the queries that are answered together.
TERMS_AT_ONCE = 50_000

INDEX = "docs array<long>, lengths array<long>, bits int, slices binary"
_SEEDS = np.random.default_rng(13).integers(1, 2 ** 63, HASHES).astype(np.uint64) | np.uint64(1)


def terms(text: str | None) -> list[bytes]:
    """Terms of a text in order: runs of ASCII letters, ASCII digits and all characters that are not ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split(b" ") if text else []


def _counts(text: str | None) -> Counter[bytes]:
    found = Counter(terms(text))
    found.pop(b"", None)
    return found


def _bits(hashes: np.ndarray, levels: np.ndarray, bits: int) -> np.ndarray:
    """The bits of a signature that entries set, a row for each entry."""
    mixed = (hashes.astype(np.uint64) * np.uint64(16) + levels.astype(np.uint64) + np.uint64(1))[:, None] * _SEEDS
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(bits)).astype(np.int64)


def _term_hashes(found: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, found), np.uint32, len(found))


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents with signatures of one length, that of the document with the most entries."""
    for batch in batches:
        entries, lengths = [], []
        for text in batch["text"]:
            found = _counts(text.as_py())
            times = np.fromiter(found.values(), np.int64, len(found))
            reached = np.searchsorted(LEVELS, times, side="right")
            level = np.arange(reached.sum()) - np.repeat(np.cumsum(reached) - reached, reached)
            entries.append((np.repeat(_term_hashes(found), reached), level))
            lengths.append(int(times.sum()))
        order = [int(k) for k in np.argsort([len(hashes) for hashes, _ in entries], kind="stable") if lengths[k]]
        while order:
            # From the longest downwards, as many documents as fit and have at least half of its entries.
            longest = len(entries[order[-1]][0])
            bits = min(MOST_BITS, BITS * longest)
            room = max(8, BLOCK_BITS // bits)
            block = [k for k in order[-room:] if 2 * len(entries[k][0]) >= longest]
            del order[-len(block):]
            marks = np.zeros((bits, -(-len(block) // 8) * 8), bool)
            for column, k in enumerate(block):
                marks[_bits(*entries[k], bits).ravel(), column] = True
            yield pa.RecordBatch.from_arrays([
                pa.array([batch["doc"].take(pa.array(block)).to_pylist()], pa.list_(pa.int64())),
                pa.array([[lengths[k] for k in block]], pa.list_(pa.int64())), pa.array([bits], pa.int32()),
                pa.array([np.packbits(marks, axis=1).tobytes()], pa.binary())], ["docs", "lengths", "bits", "slices"])


class Index(NamedTuple):
    """Signatures of all documents that have a term, and how many documents and terms these are."""

    blocks: DataFrame
    documents: int
    terms: int


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Index:
    """Index of the whole texts, written to the checkpoint folder; it is about a fifth as large as they are."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    blocks = materialize(rows.mapInArrow(_index_batches, INDEX))
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda n, x: n + x)
    n, length = blocks.agg(F.sum(F.size("lengths")), F.sum(total(F.col("lengths")))).first()
    return Index(blocks, n or 0, length or 0)


class Query(NamedTuple):
    item: int
    terms: list[bytes]


class Weights(NamedTuple):
    """Queries with the weight of each of their terms, and what the length of a document does to its scores."""

    queries: list[Query]
    weight: dict[bytes, int]
    documents: int
    terms: int

    def scores(self, text: str, items: Sequence[int]) -> list[int]:
        """Exact scores of a text for the queries with these positions."""
        found = _counts(text)
        damping = 10 + 90 * sum(found.values()) * self.documents // self.terms
        value = {term: self.weight[term] * (1_000_000_000 * found[term] // (1000 * found[term] + 8 * damping))
                 for term in found.keys() & self.weight.keys()}
        return [sum(value.get(term, 0) for term in self.queries[k].terms) for k in items]


def _document_frequencies(docs: DataFrame, text: str, wanted: set[bytes]) -> dict[bytes, int]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch["text"]:
                found.update(wanted.intersection(terms(value.as_py())))
        yield pa.RecordBatch.from_pydict({"term": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n"))
    return {bytes(term): n for term, n in counted.collect()}


class Bounds:
    """Upper bounds of the scores in one block of documents after another."""

    def __init__(self, weights: Weights):
        self.weights = weights
        known = list(weights.weight)
        place = {term: k for k, term in enumerate(known)}
        self.hashes = _term_hashes(known)
        self.rows = [np.array([place[term] for term in query.terms if term in place], np.int64) for query in weights.queries]
        self.values = np.array([weights.weight[term] for term in known], float)

    def of(self, lengths: np.ndarray, bits: int, slices: bytes) -> np.ndarray:
        """A row for each query, a column for each document."""
        bitmaps = np.frombuffer(slices, np.uint8).reshape(bits, -1)
        damping = 9 + 90.0 * lengths * (self.weights.documents / self.weights.terms)  # not above the exact one, a whole number
        bounds, before = np.zeros((len(self.rows), len(lengths))), np.zeros(len(lengths))
        possible = np.full((len(self.hashes), bitmaps.shape[1]), 255, np.uint8)
        for level in range(len(LEVELS)):
            # A term on this level, but not on the next, occurs one time less than that level asks for at most.
            most = LEVELS[level + 1] - 1 if level + 1 < len(LEVELS) else lengths
            part = 1e9 * most / (1000 * most + 8 * damping)
            for bit in _bits(self.hashes, np.full(len(self.hashes), level), bits).T:
                possible &= bitmaps[bit]
            marked = np.unpackbits(possible, axis=1, count=len(lengths))
            for k, own in enumerate(self.rows):
                bounds[k] += (self.values[own] @ marked[own]) * (part - before)
            before = part
        return bounds * (1 + 1e-9)


def _bounded(index: Index, weights: Weights, least: Sequence[int] | None, first: int) -> DataFrame:
    """(item, doc, bound) of the documents whose bound reaches ``least``, or else of the ``first`` highest of each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(weights)
        for batch in batches:
            for docs, lengths, bits, slices in zip(*(batch[name] for name in ("docs", "lengths", "bits", "slices")), strict=True):
                ids = docs.values
                found = bounds.of(lengths.values.to_numpy(), bits.as_py(), slices.as_py())
                if least is None:
                    columns = np.argpartition(-found, min(first, found.shape[1]) - 1, axis=1)[:, :first]
                    items, columns = np.repeat(np.arange(len(found)), columns.shape[1]), columns.ravel()
                else:
                    items, columns = np.nonzero(found >= np.maximum(least, 1)[:, None])
                values = found[items, columns]
                yield pa.RecordBatch.from_pydict({"item": items.astype(np.int32), "doc": ids.take(pa.array(columns)), "bound": values}).filter(
                    pa.array(values > 0))
    return index.blocks.mapInArrow(run, "item int, doc long, bound double").where("doc is not null")


def _highest(rows: DataFrame, order: list[Column], count: int) -> DataFrame:
    """The first rows of each item.  Spark drops the others before it brings an item's rows together."""
    place = F.row_number().over(Window.partitionBy("item").orderBy(*order))
    return rows.withColumn("rank", place).where(F.col("rank") <= count)


def _scored(candidates: DataFrame, docs: DataFrame, doc_id: str, text: str, weights: Weights, least: Sequence[int]) -> DataFrame:
    """(item, doc, score) of the candidates with a score above 0 and not below ``least``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, ids, scores = [], [], []
            for doc, value, own in zip(batch["doc"], batch["text"], batch["items"], strict=True):
                own = own.as_py()
                for k, score in zip(own, weights.scores(value.as_py(), own), strict=True):
                    if score >= max(1, least[k]):
                        items.append(k), ids.append(doc.as_py()), scores.append(score)
            yield pa.RecordBatch.from_pydict({"item": pa.array(items, pa.int32()), "doc": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.int64())})

    pairs = materialize(candidates.select("item", "doc"))
    wanted = pairs.groupBy("doc").agg(F.collect_set("item").alias("items"))
    if pairs.count() <= SENT_PAIRS:
        wanted = F.broadcast(wanted)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    return texts.join(wanted, "doc").mapInArrow(run, "item int, doc long, score long")


def _answer(index: Index, docs: DataFrame, weights: Weights, count: int, doc_id: str, text: str) -> DataFrame:
    """(item, doc, score, rank) for queries that fit in memory together."""
    order = [F.col("score").desc(), F.col("doc")]
    likely = _highest(_bounded(index, weights, None, count), [F.col("bound").desc(), F.col("doc")], count)
    known = _highest(_scored(likely, docs, doc_id, text, weights, [0] * len(weights.queries)), order, count)
    least = [0] * len(weights.queries)
    for item, score in known.where(F.col("rank") == count).select("item", "score").collect():
        least[item] = score
    return _highest(_scored(_bounded(index, weights, least, count), docs, doc_id, text, weights, least), order, count)


def _query_blocks(queries: DataFrame) -> Iterator[list[Query]]:
    """Queries in blocks of about TERMS_AT_ONCE distinct terms; a block at a time is on the driver."""
    block, held = [], 0
    for item, value in queries.toLocalIterator():
        own = sorted(_counts(value))
        if own:
            block.append(Query(item, own))
            held += len(own)
        if held >= TERMS_AT_ONCE:
            yield block
            block, held = [], 0
    if block:
        yield block


def search(index: Index, docs: DataFrame, queries: DataFrame, count: int = 10, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``count`` documents with the highest score above 0 for each query.

    ``docs`` are the indexed documents.  A term's weight falls with the number of documents that hold it, and its
    frequency counts less the longer the document is.  Equal scores rank by ascending id.  Documents whose text is
    null or has no term are never found; those without an id count in the statistics, but are not ranked.  Rows that
    share an id are ranked one by one, as are queries that do; queries without a term have no rows.
    """
    answers = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _query_blocks(queries.select(F.col(item_id).cast("long"), F.col(item_text))) if index.documents else ():
        held = _document_frequencies(docs, text, {term for query in block for term in query.terms})
        weight = {term: floor(1000 * log((2 * index.documents + 2) / (2 * n + 1))) for term, n in held.items()}
        found = _answer(index, docs, Weights(block, weight, index.documents, index.terms), count, doc_id, text)
        names = docs.sparkSession.createDataFrame([(k, query.item) for k, query in enumerate(block)], "item int, item_id long")
        answers = answers.unionByName(materialize(found.join(F.broadcast(names), "item").select(
            "item_id", F.col("rank").cast("int").alias("rank"), F.col("doc").alias("doc_id"), "score")))
    return answers
