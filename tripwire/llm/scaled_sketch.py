"""Threshold-scaled sketches: the word-shingle hashes of a text that fall below a fixed share of the hash range.

Every text keeps the same share of its shingles, so sketches of very unequal texts compare directly, and the
sketch of a union of texts is the union of their sketches.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm.columns import bind, constant_array, words

SHINGLE_WORDS = 5
#: Share of the hash range below which a hash is kept: 99 % of texts of 20 words have a hash there.
SHARE = 1 / 4


def sketch(text: Column, share: float = SHARE) -> Column:
    """Sorted distinct shingle hashes below the threshold.

    A text of fewer words than a shingle is one shingle.  Where no hash is below the threshold the smallest one
    is kept, so only null texts and texts without words have an empty sketch.
    """
    threshold = F.lit(-(2 ** 63) + int(2 ** 64 * share))

    def hashes(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(0)))
        rest = lambda i: [F.get(w, i + k) for k in range(1, SHINGLE_WORDS)]
        return F.when(F.size(w) >= SHINGLE_WORDS, F.transform(starts, lambda x, i: F.xxhash64(x, *rest(i)))).when(
            F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))

    def least(h: Column) -> Column:
        below = F.filter(h, lambda x: x < threshold)
        return F.when(F.size(h) == 0, h).otherwise(
            bind(below, lambda b: F.when(F.size(b) > 0, F.array_sort(F.array_distinct(b))).otherwise(F.array(F.array_min(h)))))

    return bind(bind(words(text), hashes), least)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other holds, 0 where either has none."""
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise(F.lit(0.0))


def fingerprint(hashes: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, in order."""
    return F.lower(F.array_join(F.transform(hashes, lambda x: F.hex(x)), ""))


def _at_or_above(bounds: list[int], value: Column) -> Column:
    """How many of the sorted bounds are below ``value``, by binary search."""
    steps = F.array(*[F.lit(2 ** k) for k in reversed(range(max(1, len(bounds)).bit_length()))])
    below = lambda at: F.coalesce(F.get(constant_array(bounds), at - 1) < value, F.lit(False))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(below(at + step), at + step).otherwise(at))


def with_next(docs: DataFrame, order: str, columns: dict[str, str]) -> DataFrame:
    """The rows with ``columns`` (result name to column) of the row that follows in descending ``order``.

    The last row is followed by the first; a table's only row by itself.  Nulls come last; equal values of
    ``order`` follow each other by the columns asked for.  Rows are cut into about sqrt(rows) ranges of
    ``order``, each sorted by itself, and a range's first row also closes the range before it, so no task
    sorts more than its range.  Only the ranges' bounds reach the driver.
    """
    place = F.coalesce(F.col(order).cast("long"), F.lit(-(2 ** 63)))
    places = docs.select(place.alias("place"))
    ranges = max(1, math.isqrt(places.count()))
    shares = F.array(*[F.lit((k + 1) / ranges) for k in range(ranges)])
    guessed = places.agg(F.percentile_approx("place", shares, F.lit(max(10_000, 10 * ranges)))).first()[0]
    guessed = sorted({*(guessed or []), 2 ** 63 - 1})
    # The largest value that each range really holds: exact bounds, and no empty ranges.
    bounds = sorted(r.last for r in places.groupBy(_at_or_above(guessed, F.col("place")).alias("range"))
                    .agg(F.max("place").alias("last")).collect())
    at = _at_or_above(bounds, place)
    closes = F.get(constant_array(bounds), F.col("__range")) == place
    after = (F.col("__range") + 1) % F.lit(max(1, len(bounds)))
    spread = docs.withColumn("__range", at).select("*", F.posexplode(F.when(closes, F.array("__range", after)).otherwise(
        F.array("__range"))).alias("__guest", "__sorted_in"))
    ordered = Window.partitionBy("__sorted_in").orderBy("__guest", place.desc(), *columns.values())
    return (spread.withColumns({name: F.lead(column).over(ordered) for name, column in columns.items()})
            .where("__guest = 0").drop("__range", "__guest", "__sorted_in"))


def sketch_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Sketch each text, and the text after its last half gave way to the start of the next document.

    Returns (doc_id, n_chars, edited, sketch, edited_sketch, next_sketch); null texts count as empty.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = with_next(rows.withColumn("sketch", sketch(F.col("text"))), "doc_id",
                     {"next_text": "text", "next_sketch": "sketch"})
    n_chars = F.length("text").cast("long")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    return (rows.select("doc_id", n_chars.alias("n_chars"), "sketch", "next_sketch", edited.alias("edited"))
            .withColumn("edited_sketch", sketch(F.col("edited"))))
