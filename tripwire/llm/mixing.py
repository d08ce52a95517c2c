"""Mixing sources to target sizes by entropy balancing.

Every source has a number of words to give.  Its documents get the rates that are closest, in relative entropy, to
taking each once, and that add up to the target: ``exp(tilt * size)``, at most ``most``.  The tilts are the solution
of a convex dual problem, found by Newton steps over a table of document sizes.  Rates are then rounded to whole
copies, so that words taken keep up with words due.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripwire.llm.columns import constant_array, word_count
from tripwire.session import materialize

#: Newton steps end when every source is this close to its target, relatively.
TOLERANCE = 1e-4
MAX_STEPS = 60
#: Documents that are rounded together, about; each such group errs by less than its smallest document.
ROUNDED_TOGETHER = 200


class Source(NamedTuple):
    name: str | None
    n: int
    size: int
    target: float


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """``total`` shared by weight, none above ``most`` times its size; what is cut off goes to the others."""
    targets = [0.0] * len(sizes)
    free = set(range(len(sizes)))
    while free:
        unit = total / sum(weights[k] for k in free)
        full = {k for k in free if weights[k] * unit > most * sizes[k]}
        for k in full or free:
            targets[k] = float(most * sizes[k] if full else weights[k] * unit)
            total -= targets[k]
        free -= full or free
    return targets


def _rate(tilts: Sequence[float], scales: Sequence[float], most: float) -> Column:
    """The rate of a document of ``__size`` words in source number ``__source``."""
    at = lambda values: F.get(constant_array(list(map(float, values)), "double"), F.col("__source"))
    return F.least(F.lit(float(most)), F.exp(F.least(F.lit(50.0), at(tilts) * F.col("__size") / at(scales))))


def solve_tilts(sizes: DataFrame, sources: Sequence[Source], most: float) -> tuple[list[float], list[float]]:
    """Tilt and size scale of each source.  ``sizes``: (__source, __size, n), a row for each size of document.

    The words taken rise with the tilt, so a Newton step that leaves the interval known to hold the solution is
    replaced by its middle.  Each step is one aggregation, with a row for each source as its result.
    """
    target = np.array([s.target for s in sources])
    scale = np.array([max(1.0, s.size / max(1, s.n)) for s in sources])
    tilt, low, high = np.zeros(len(sources)), np.full(len(sources), -700.0), np.full(len(sources), 1e6)
    whole = target >= most * np.array([s.size for s in sources]) * (1 - TOLERANCE / 2)
    tilt[whole] = 1e6
    for _ in range(MAX_STEPS):
        rate = _rate(tilt, scale, most)
        words = F.col("n") * F.col("__size") * rate
        slope = F.when(rate < most, words * F.col("__size") / F.get(constant_array(scale.tolist(), "double"), F.col("__source"))).otherwise(0.0)
        taken, slopes = target.copy(), np.ones(len(sources))
        for row in sizes.groupBy("__source").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope")).collect():
            taken[row["__source"]], slopes[row["__source"]] = row.words, row.slope
        off = np.where(whole, 0.0, taken - target)
        if np.all(np.abs(off) <= TOLERANCE * np.maximum(target, 1.0)):
            break
        high, low = np.where(off > 0, tilt, high), np.where(off < 0, tilt, low)
        step = tilt - off / np.maximum(slopes, 1e-300)
        middle = np.where(high >= 1e6, np.maximum(2 * low, 1.0), np.where(low <= -700, np.minimum(2 * high, -1.0), (low + high) / 2))
        tilt = np.where(off == 0, tilt, np.where((step > low) & (step < high) & (np.abs(step) < 2 * np.abs(tilt) + 4), step, middle))
    else:
        raise ArithmeticError(f"the mix misses its targets after {MAX_STEPS} steps")
    return tilt.tolist(), scale.tolist()


def _round_rates(group: pa.Table) -> pa.Table:
    """Whole copies of each document of a group, largest first, so that small ones even out what large ones leave."""
    size, rate, draw = (group[name].to_numpy() for name in ("__size", "__rate", "__draw"))
    copies, due = np.zeros(len(size), np.int64), 0.0
    for k in np.lexsort((draw, -size)):
        due += rate[k] * size[k]
        least = int(rate[k] + 1e-9)
        more = least + (rate[k] > least + 1e-9)
        copies[k] = more if abs(due - more * size[k]) < abs(due - least * size[k]) else least
        due -= copies[k] * size[k]
    return group.append_column("copies", pa.array(copies))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
                doc_id: str = "doc_id", source: str = "source", size: Column | None = None) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes each.

    ``size`` is a column of longs, the words of ``text`` by default.

    Sources in order of their name, null last, have the weights in turn, and share ``share`` times all words; none
    gives more than ``most`` times its own.  Null and empty texts have size 0 and are taken once.  Input columns
    named like a result are replaced.  Only a row for each source reaches the driver.
    """
    own_size = word_count(F.col("text")) if size is None else size
    rows = docs.withColumn("__size", own_size).drop("size", "source_size", "target", "copies")
    counted = materialize(rows.groupBy(F.col(source).alias("source"), "__size").agg(F.count("*").alias("n")))
    found = counted.groupBy("source").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("__size")).alias("size")).collect()
    found.sort(key=lambda row: (row["source"] is None, (row["source"] or "").encode()))
    own = [weights[k % len(weights)] for k in range(len(found))]
    targets = share_out([row["size"] for row in found], own, share * sum(row["size"] for row in found), most)
    sources = [Source(row["source"], row["n"], row["size"], target) for row, target in zip(found, targets, strict=True)]

    numbers = docs.sparkSession.createDataFrame(
        [(k, s.name, s.size, s.target, -(-s.n // ROUNDED_TOGETHER)) for k, s in enumerate(sources)],
        "__source int, __name string, source_size long, target double, __groups long")
    numbered = lambda table, column: table.join(numbers, F.col(column).eqNullSafe(F.col("__name")))
    tilts, scales = solve_tilts(materialize(numbered(counted, "source").select("__source", "__size", "n")), sources, most)
    draw = F.xxhash64(F.lit("mix"), F.col(doc_id))
    rated = numbered(rows, source).drop("__name").withColumns({
        "__rate": _rate(tilts, scales, most), "__draw": draw, "__group": F.pmod(draw, F.col("__groups"))})
    schema = StructType([*rated.schema, StructField("copies", LongType())])
    return (rated.groupBy("__source", "__group").applyInArrow(_round_rates, schema)
            .withColumnRenamed("__size", "size").drop("__source", "__groups", "__rate", "__draw", "__group"))


def repeated(mixed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The mix itself: each document as often as it is taken."""
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mixed.select(*[F.col(f"`{c}`") for c in columns], times.alias("__copy")).drop("__copy")
