"""Near-duplicate classes by Order MinHash: sketches that follow the order of a text, not only its content.

Each of ``SKETCHES`` hash functions picks the ``ORDERED`` smallest word shingles of a text, where a shingle's
second and later occurrences count as shingles of their own, and keeps the picked ones in text order.  Texts that
agree in a sketch are candidates; an alignment of their shingles, in a band around the diagonal that a match can
not leave, decides.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.llm.components import connected_components
from tripwire.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
ORDERED = 2
#: Share of sketches in which a pair must agree to be aligned.  Texts at the similarity limit agree in about two thirds.
AGREEMENT = 0.2
#: Hashes in memory at a time; very long texts take one hash function after another.
HASHED_AT_ONCE = 4_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(7).integers(1, 2 ** 63, SKETCHES).astype(np.uint64)[:, None]


def word_codes(text: str) -> np.ndarray:
    """A 16-bit code for each word: shingles of five of them are as good as unique within two texts."""
    found = text.encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(crc32, found), np.uint32, len(found)).astype(np.uint16)


def shingles(codes: np.ndarray) -> np.ndarray:
    """Occurrence-labelled shingle hashes in text order, all distinct; a shorter text is one shingle."""
    n = max(1, len(codes) - SHINGLE_WORDS + 1)
    wide = codes.astype(np.uint64)
    hashes = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(codes))):
        hashes = (hashes ^ wide[k:k + n]) * _MIX
        hashes ^= hashes >> np.uint64(29)
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    if len(first) < n:
        occurrence = np.arange(n) - np.repeat(first, np.diff(np.r_[first, n]))
        hashes[order] = ranked + occurrence.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return hashes


def _smallest(hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Places, in text order, of the ORDERED shingles that are smallest by each hash function."""
    mixed = (hashes[None, :] ^ seeds) * _MIX
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX
    return np.sort(np.argpartition(mixed, ORDERED - 1, axis=1)[:, :ORDERED], axis=1)


def order_sketches(hashes: np.ndarray) -> np.ndarray:
    """One long per hash function: its smallest shingles, combined in text order."""
    if len(hashes) > ORDERED:
        turns = min(SKETCHES, 1 + len(hashes) * SKETCHES // HASHED_AT_ONCE)
        picked = np.concatenate([_smallest(hashes, seeds) for seeds in np.array_split(_SEEDS, turns)])
    else:
        picked = np.tile(np.arange(len(hashes)), (SKETCHES, 1))
    sketch = np.zeros(SKETCHES, np.uint64)
    for k in range(picked.shape[1]):
        sketch = (sketch ^ hashes[picked[:, k]]) * _MIX
        sketch ^= sketch >> np.uint64(31)
    return sketch.view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles aligned in order over all shingles of two texts (word codes), 0 if below ``least``.

    With ``m`` aligned of ``n`` in both together, ``m / (n - m) >= least`` leaves at most
    ``n (1 - least) / (1 + least)`` unaligned ones, which bounds how far a match is off the diagonal.
    """
    x, y = shingles(a), shingles(b)
    both = len(x) + len(y)
    if min(len(x), len(y)) < least * max(len(x), len(y)):
        return 0.0
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= both * (1 - least) / (1 + least) + 1e-9
    j = j[near][np.argsort(i[near])]
    aligned = len(j)
    if aligned / (both - aligned) < least:
        return 0.0
    if np.any(np.diff(j) < 0):
        ends: list[int] = []
        for at in j.tolist():
            k = bisect_left(ends, at)
            ends[k:k + 1] = [at]
        aligned = len(ends)
    similarity = aligned / (both - aligned)
    return similarity if similarity >= least else 0.0


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [word_codes(text.as_py()) for text in batch["text"]]
        sketches = np.array([order_sketches(shingles(c)) for c in codes]).reshape(-1, SKETCHES)
        columns = {"node": batch["node"], "doc_id": batch["doc_id"], "codes": pa.array([c.tobytes() for c in codes], pa.binary())}
        yield pa.RecordBatch.from_pydict(columns | {f"s{k}": sketches[:, k] for k in range(SKETCHES)})


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    read = lambda codes: np.frombuffer(codes.as_py(), np.uint16)
    for batch in batches:
        similar = [aligned_similarity(read(a), read(b)) > 0 for a, b in zip(batch["codes_u"], batch["codes_v"])]
        yield pa.RecordBatch.from_pydict({"u": batch["u"], "v": batch["v"]}).filter(pa.array(similar, pa.bool_()))


def _candidates(texts: DataFrame) -> DataFrame:
    """(u, v, agreement): each text u with the smallest text v of every bucket that both are in.

    Buckets are single sketches and pairs of neighbouring ones; the finer ones part texts that only share a passage.
    """
    sketches = [F.col(f"s{k}") for k in range(SKETCHES)]
    keys = [F.xxhash64(F.lit(k), s) for k, s in enumerate(sketches)]
    keys += [F.xxhash64(F.lit(-1 - k), s, sketches[k - 1]) for k, s in enumerate(sketches)]
    members = texts.select(F.col("node").alias("u"), F.explode(F.array(*keys)).alias("bucket"))
    smallest = members.groupBy("bucket").agg(F.min("u").alias("v"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = members.join(smallest, "bucket").where("u <> v").select("u", "v").distinct()
    side = lambda name: texts.select(F.col("node").alias(name), F.array(*sketches).alias(f"sketch_{name}"))
    agreement = F.aggregate(F.zip_with("sketch_u", "sketch_v", lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    return (pairs.join(side("u"), "u").join(side("v"), "v").select("u", "v", agreement.alias("agreement"))
            .where(F.col("agreement") >= AGREEMENT * SKETCHES))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (u, v) whose texts are similar enough.  ``texts`` stay in place: u's travel to v, once a pair."""
    first = pairs.select("u", "v").join(texts.select(F.col("node").alias("u"), F.col("codes").alias("codes_u")), "u")
    wanted = pairs.select(F.col("v").alias("node")).distinct()
    # As a computed key, v has both sides of the last join shuffled for it, so Spark can split a text with many partners.
    second = texts.join(wanted, "node", "left_semi").select(
        F.coalesce("node", F.lit(0)).alias("v"), F.col("codes").alias("codes_v"))
    return first.join(second, "v").select("u", "v", "codes_u", "codes_v").mapInArrow(_align_batches, "u long, v long")


def text_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(node, first_id, class_node, class_id) of each distinct text; ``node`` is ``text_node`` of it.

    Pairs whose texts are already in one class need no alignment.  So each text is aligned with its likeliest
    partner first, then each two classes by their likeliest pair, and last whatever pairs still join two classes.
    """
    rows = docs.select(text_node(F.col(text)).alias("node"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    columns = "node long, doc_id long, codes binary, " + ", ".join(f"s{k} long" for k in range(SKETCHES))
    sketched = rows.where("node is not null").mapInArrow(_sketch_batches, columns)
    one = lambda name: F.first(name).alias(name)
    texts = materialize(sketched.groupBy("node").agg(
        F.min("doc_id").alias("first_id"), one("codes"), *[one(f"s{k}") for k in range(SKETCHES)]))
    open_pairs = materialize(_candidates(texts))
    links = open_pairs.select("u", "v").limit(0)
    classes = links
    likeliest = F.max_by(F.struct("u", "v"), F.struct("agreement", "u", "v")).alias("pair")
    for group in (["u"], ["class_u", "class_v"], None):
        chosen = open_pairs if group is None else open_pairs.groupBy(*group).agg(likeliest).select("pair.*")
        classes = connected_components(classes.union(_verified(chosen, texts)))
        if group is None:
            break
        left = open_pairs.select("u", "v", "agreement").join(chosen.select("u", "v"), ["u", "v"], "left_anti")
        for side in "uv":
            own = classes.select(F.col("u").alias(side), F.col("v").alias("class"))
            left = left.join(own, side, "left").withColumn(f"class_{side}", F.coalesce("class", F.col(side))).drop("class")
        open_pairs = materialize(left.where("class_u <> class_v"))
    found = texts.select("node", "first_id").join(classes.select(F.col("u").alias("node"), F.col("v").alias("other")), "node", "left")
    found = found.select("node", "first_id", F.coalesce("other", "node").alias("class_node"))
    ids = found.groupBy("class_node").agg(F.min("first_id").alias("class_id"))
    return found.join(ids, "class_node").select("node", "first_id", "class_node", "class_id")


def text_node(text: Column) -> Column:
    """Number of a text: equal for equal texts, null for null and for texts without a word."""
    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(text))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, class_id) of each row: the smallest doc_id among the texts that chains of similar texts connect.

    Equal texts are always in one class.  Null texts and texts without a word stand alone.  Repeated rows stay.
    """
    classes = text_classes(docs, doc_id, text).select("node", "class_id")
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_node(F.col(text)).alias("node"))
    return rows.join(classes, "node", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents less all but one of each class: the one with the smallest doc_id.

    Rows whose text is null or has no word are kept.
    """
    classes = text_classes(docs, doc_id, text)
    best = F.min(F.struct("first_id", "node")).alias("best")
    kept = classes.groupBy("class_node").agg(best).select(F.col("best.node").alias("__node"), F.col("best.first_id").alias("__id"))
    # Both sides are keyed by text and id, which few rows share, and equal rows are dropped where the join has put them.
    key = [F.col("__node"), F.coalesce(F.col("__id"), F.lit(0)).alias("__key"), F.col("__id").isNull().alias("__no_id")]
    rows = docs.withColumn("__node", text_node(F.col(text)))
    first = rows.withColumn("__id", F.col(doc_id)).select(*docs.columns, *key).join(
        kept.select(*key), ["__node", "__key", "__no_id"]).dropDuplicates(["__node", "__key", "__no_id"]).select(docs.columns)
    return docs.where(text_node(F.col(text)).isNull()).unionByName(first)
