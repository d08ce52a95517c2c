"""Sliding and tumbling windows over pre-aggregated slots, without per-window row explosion.

A window grid is a size ``W``, a slide ``L`` and an offset: windows are
``[off + k*L, off + k*L + W)`` for integer ``k`` (times in epoch milliseconds).
Rows carry their grid in the columns ``_W`` and ``_L``; positions ``_u`` are
already shifted by the offset.  Events are first aggregated into slots (the
greatest common divisor of ``W`` and ``L``), so a slot lies wholly inside or
outside every window and the amount of data no longer depends on event volume.

Time is cut into blocks of length ``W``.  A window starting in block ``b``
covers the tail of block ``b`` and the head of block ``b + 1``, so

* the windows holding at least one slot follow from the last slot of each
  block and the first slot of the next (``spine_ranges``);
* a window aggregate is a suffix aggregate of one block combined with a
  prefix aggregate of the next, both running aggregates over one block
  (``window_values``), which works for min and max as well as sums;
* exact distinct counts add up, per block, the members whose window ranges
  cover a window (``member_window_counts``);
* counts per group are constant over ranges of windows, which are found
  without listing the windows (``counted_ranges``).

Every partition is one (key, block), so a hot key is spread over its blocks,
and a window of one day sliding by a minute costs the same per slot as a
window of one minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRID = ["_W", "_L"]


def floor_div(a: Column, b: Column) -> Column:
    return F.floor(a / b).cast("bigint")


def ceil_div(a: Column, b: Column) -> Column:
    return F.ceil(a / b).cast("bigint")


def block_of(u: Column, w: Column) -> Column:
    return floor_div(u, w)


def spine_ranges(slots: DataFrame, keys: list[str], bounds: tuple[str, str] | None = None) -> DataFrame:
    """Ranges ``[_lo, _hi]`` of window indexes whose windows hold at least one slot.

    ``slots`` has ``keys``, ``_u``, ``_W`` and ``_L``; at most two disjoint ranges come
    out per (key, block).  ``bounds`` names columns limiting ``k`` to a finite grid.
    """
    carry = keys + GRID + (list(bounds) if bounds else [])
    per_block = slots.groupBy(*carry, block_of(F.col("_u"), F.col("_W")).alias("_b")).agg(
        F.max("_u").alias("_last"), F.min("_u").alias("_first"))
    # A block's last slot bounds windows starting in the block; its first slot, windows starting in the block before.
    marks = F.array(
        F.struct(F.col("_b").alias("_blk"), F.col("_last").alias("A"), F.lit(None).cast("bigint").alias("B")),
        F.struct((F.col("_b") - 1).alias("_blk"), F.lit(None).cast("bigint").alias("A"), F.col("_first").alias("B")))
    merged = per_block.select(*carry, F.inline(marks)).groupBy(*carry, "_blk").agg(
        F.max("A").alias("A"), F.min("B").alias("B"))
    w, l_, b = F.col("_W"), F.col("_L"), F.col("_blk")
    k_first = ceil_div(b * w, l_)
    k_last = ceil_div((b + 1) * w, l_) - 1
    lo1, hi1 = k_first, floor_div(F.col("A"), l_)
    lo2_raw, hi2 = floor_div(F.col("B") - w, l_) + 1, k_last
    has1 = F.col("A").isNotNull() & (hi1 >= lo1)
    has2 = F.col("B").isNotNull()
    joined = has1 & has2 & (lo2_raw <= hi1 + 1)
    r1 = F.struct(lo1.alias("lo"), F.when(joined, hi2).otherwise(hi1).alias("hi"))
    r2 = F.struct(F.when(has1, F.greatest(lo2_raw, hi1 + 1)).otherwise(lo2_raw).alias("lo"), hi2.alias("hi"))
    ranges = F.array(F.when(has1, r1), F.when(has2 & ~joined, r2))
    out = merged.select(*carry, "_blk", F.inline(F.filter(ranges, lambda x: x.isNotNull())))
    out = out.select(*carry, "_blk", F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))
    if bounds:
        kmin, kmax = bounds
        out = out.withColumn("_lo", F.greatest("_lo", kmin)).withColumn("_hi", F.least("_hi", kmax))
    return out.where(F.col("_hi") >= F.col("_lo"))


def explode_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """One row per window index ``_k`` of each range."""
    return ranges.select(*keys, *GRID, F.explode(F.sequence("_lo", "_hi")).alias("_k"))


_AGGS = {"sum": F.sum, "min": F.min, "max": F.max}


def placed(slots: DataFrame, queries: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Slots and queries placed in the partitions (key, block of window start) that need them.

    A slot of block ``b`` is listed twice: in its own block (``own_*`` columns, position ``u``)
    and in block ``b - 1`` (``next_*`` columns, position ``u - W``).  For a window starting at
    ``s`` in block ``b``, own slots at or after ``s`` and next slots before ``s`` (that is, before
    the window end in their own time) are exactly the window's slots.  Each query is one row.

    When slots carry an arrival position ``_a`` (later than ``_u`` for late events, which count
    only in windows ending after their arrival), the next-block copy is placed by arrival, and
    the own-block copy is kept only when the arrival lies within the block; the rest are
    ``crossing`` slots (see ``crossing_windows``).
    """
    blk = block_of(F.col("_u"), F.col("_W"))
    arrival = F.col("_a") if "_a" in slots.columns else F.col("_u")
    nulls = {n: F.lit(None).cast(slots.schema[n].dataType) for n in names}
    own = F.struct(blk.alias("_blk"), F.col("_u").alias("_p"),
                   *[F.col(n).alias(f"own_{n}") for n in names], *[nulls[n].alias(f"next_{n}") for n in names])
    nxt = F.struct((blk - 1).alias("_blk"), (arrival - F.col("_W")).alias("_p"),
                   *[nulls[n].alias(f"own_{n}") for n in names], *[F.col(n).alias(f"next_{n}") for n in names])
    places = F.array(own, nxt) if "_a" not in slots.columns else F.filter(
        F.array(F.when(arrival < (blk + 1) * F.col("_W"), own), nxt), lambda x: x.isNotNull())
    data = slots.select(*keys, "_W", F.inline(places)).select(
        *keys, "_W", F.lit(None).cast("bigint").alias("_L"), "_blk", "_p", F.lit(0).alias("_q"),
        F.lit(None).cast("bigint").alias("_k"), *[f"own_{n}" for n in names], *[f"next_{n}" for n in names])
    start = F.col("_k") * F.col("_L")
    asks = queries.select(*keys, "_W", "_L", block_of(start, F.col("_W")).alias("_blk"), start.alias("_p"),
                          F.lit(1).alias("_q"), "_k",
                          *[nulls[n].alias(f"own_{n}") for n in names], *[nulls[n].alias(f"next_{n}") for n in names])
    return data.unionByName(asks)


def crossing_windows(slots: DataFrame, slides: DataFrame, keys: list[str], values: dict[str, str]) -> DataFrame:
    """Late slots whose arrival falls in a later block than their own, listed per window they count in.

    Such a slot counts in windows starting after ``_a - W`` and at or before ``_u``, all inside
    its own block.  These windows are cut into stretches of 1, 2, 4, ... windows that begin at a multiple of their
    length.  Slots are aggregated per stretch (``values``: 'sum', 'min' or 'max' of each column) before its windows are
    listed, so the rows depend on the time covered, not on the number of late slots.
    """
    blk = block_of(F.col("_u"), F.col("_W"))
    rows = slots.where(F.col("_a") >= (blk + 1) * F.col("_W"))
    if "_L" not in rows.columns:
        rows = rows.join(F.broadcast(slides), keys[:1])
    k_lo = floor_div(F.col("_a") - F.col("_W"), F.col("_L")) + 1
    k_end = floor_div(F.col("_u"), F.col("_L")) + 1
    levels = F.sequence(F.lit(0), F.floor(F.log2(k_end - k_lo)).cast("int"))
    rows = rows.where(k_end > k_lo).select(*keys, *GRID, *values, k_lo.alias("_lo"), k_end.alias("_end"), F.explode(levels).alias("_level"))
    length = F.expr("shiftleft(1L, _level)")
    lo, end = ceil_div(F.col("_lo"), length), floor_div(F.col("_end"), length)
    odd = lambda n: F.pmod(n, F.lit(2)) == 1
    firsts = F.array(F.when((lo < end) & odd(lo), lo * length), F.when((lo < end) & odd(end), (end - 1) * length))
    stretches = rows.select(*keys, *GRID, *values, "_level", F.explode(firsts).alias("_first")).where(
        F.col("_first").isNotNull()).groupBy(*keys, *GRID, "_level", "_first").agg(*[_AGGS[how](n).alias(n) for n, how in values.items()])
    return stretches.select(*keys, *GRID, F.explode(F.sequence(F.col("_first"), F.col("_first") + length - 1)).alias("_k"), *values)


def slot_ranges(slots: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Ranges ``[_lo, _hi]`` of the windows that each slot counts in, cut where a block begins.

    A slot counts in windows that start at or before it and end after its arrival ``_a``, by default after itself.
    """
    w, l_ = F.col("_W"), F.col("_L")
    arrival = F.col("_a") if "_a" in slots.columns else F.col("_u")
    rows = slots.select(*keys, *GRID, *names, (floor_div(arrival - w, l_) + 1).alias("_from"), floor_div(F.col("_u"), l_).alias("_to"))
    last = block_of(F.col("_to") * l_, w)
    cut = ceil_div(last * w, l_)
    parts = F.array(
        F.struct((last - 1).alias("_blk"), F.col("_from").alias("_lo"), F.least(F.col("_to"), cut - 1).alias("_hi")),
        F.struct(last.alias("_blk"), F.greatest(F.col("_from"), cut).alias("_lo"), F.col("_to").alias("_hi")))
    return rows.select(*keys, *GRID, *names, F.inline(parts)).where(F.col("_hi") >= F.col("_lo"))


def counted_ranges(slots: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Ranges of windows with the same integer sum of a slot column; windows without a slot are left out.

    The sum changes only where a slot's windows begin or end.  So each slot is a few rows, however many windows it is in.
    The ranges are spread over all shuffle partitions, as listing their windows makes many rows of a few.
    """
    spread = int(slots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = F.array(F.struct(F.col("_lo").alias("_k"), F.col(name).alias("_d")),
                   F.struct((F.col("_hi") + 1).alias("_k"), (-F.col(name)).alias("_d")))
    marks = slot_ranges(slots, keys, [name]).select(*keys, *GRID, "_blk", F.inline(ends)).repartition(
        spread, *keys, *GRID, "_blk").groupBy(*keys, *GRID, "_blk", "_k").agg(F.sum("_d").alias("_d"))
    ordered = Window.partitionBy(*keys, *GRID, "_blk").orderBy("_k")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marks.select(*keys, *GRID, F.col("_k").alias("_lo"), (F.lead("_k").over(ordered) - 1).alias("_hi"),
                        F.sum("_d").over(upto).alias(name)).where(F.col(name) > 0)


def disjoint_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """The windows of ranges that may overlap, each window in one range only."""
    earlier = Window.partitionBy(*keys, *GRID, "_blk").orderBy("_lo", "_hi").rowsBetween(Window.unboundedPreceding, -1)
    return ranges.withColumn("_lo", F.greatest(F.col("_lo"), F.max("_hi").over(earlier) + 1)).where(F.col("_hi") >= F.col("_lo"))


def window_values(slots: DataFrame, queries: DataFrame, keys: list[str], values: dict[str, str]) -> DataFrame:
    """Aggregate slot values over the windows named by ``queries``.

    ``slots``: ``keys``, ``_u``, ``_W`` and the value columns; ``queries``: ``keys``,
    ``_k``, ``_W``, ``_L``.  ``values`` maps each value column to 'sum', 'min' or 'max'.
    Returns one row per query with the aggregates (null when no slot is covered).
    Own slots are aggregated from the window start onwards and next slots up to the
    window start, each with a running aggregate, so no value is ever subtracted.
    """
    names = list(values)
    rows = placed(slots, queries, keys, names)
    part = keys + ["_W", "_blk"]
    # Own slots at or after the start: descending, data before a query at the same position.
    tail = Window.partitionBy(*part).orderBy(F.col("_p").desc(), F.col("_q").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # Next slots before the start: ascending, a query before data at the same position.
    head = Window.partitionBy(*part).orderBy(F.col("_p").asc(), F.col("_q").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = []
    for n in names:
        agg = _AGGS[values[n]]
        own, nxt = agg(f"own_{n}").over(tail), agg(f"next_{n}").over(head)
        if values[n] == "sum":
            both = F.when(own.isNull(), nxt).when(nxt.isNull(), own).otherwise(own + nxt)
        elif values[n] == "min":
            both = F.least(own, nxt)
        else:
            both = F.greatest(own, nxt)
        out.append(both.alias(n))
    return rows.select(*keys, "_W", "_L", "_k", "_q", *out).where(F.col("_q") == 1).drop("_q")


def window_counts(slots: DataFrame, queries: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Integer sums of slot columns over queried windows, with a single sort per (key, block).

    A window's count is the own-block total, minus own slots before its start, plus next-block
    slots before its start; counts are integers, so the subtraction is exact.  0 where empty.
    """
    arrival = ["_a"] if "_a" in slots.columns else []
    rows = placed(slots.select(*keys, "_W", "_u", *arrival, *[F.col(n).cast("bigint").alias(n) for n in names]),
                  queries, keys, names)
    part = keys + ["_W", "_blk"]
    order = [F.col("_p").asc(), F.col("_q").desc()]
    before = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                  Window.unboundedFollowing)
    out = []
    for n in names:
        total = F.coalesce(F.sum(f"own_{n}").over(whole), F.lit(0))
        own_before = F.coalesce(F.sum(f"own_{n}").over(before), F.lit(0))
        next_before = F.coalesce(F.sum(f"next_{n}").over(before), F.lit(0))
        out.append((total - own_before + next_before).alias(n))
    return rows.select(*keys, "_W", "_L", "_k", "_q", *out).where(F.col("_q") == 1).drop("_q")


def member_window_counts(member_ranges: DataFrame, queries: DataFrame, keys: list[str]) -> DataFrame:
    """Exact number of members whose window ranges cover each queried window.

    ``member_ranges`` holds disjoint ranges per (key, member) from ``spine_ranges``;
    each range lies inside one block, so a running sum of +1/-1 marks per (key, block)
    counts the members covering a window.
    """
    ends = F.array(F.struct(F.col("_lo").alias("_k"), F.lit(1).alias("_d")),
                   F.struct((F.col("_hi") + 1).alias("_k"), F.lit(-1).alias("_d")))
    marks = member_ranges.select(*keys, *GRID, "_blk", F.inline(ends))
    marks = marks.groupBy(*keys, *GRID, "_blk", "_k").agg(F.sum("_d").alias("_d")).withColumn("_q", F.lit(0))
    asks = queries.select(*keys, *GRID, block_of(F.col("_k") * F.col("_L"), F.col("_W")).alias("_blk"), "_k",
                          F.lit(None).cast("bigint").alias("_d"), F.lit(1).alias("_q"))
    rows = marks.unionByName(asks)
    running = Window.partitionBy(*keys, "_W", "_blk").orderBy("_k", "_q").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = rows.select(*keys, *GRID, "_k", "_q", F.sum("_d").over(running).alias("_n"))
    return counted.where(F.col("_q") == 1).select(*keys, *GRID, "_k", F.coalesce("_n", F.lit(0)).cast("bigint")
                                                  .alias("distinct"))


def window_bounds(k: str = "_k", offset: Column | None = None) -> list[Column]:
    """window_start and window_end timestamps of window index ``k``."""
    start = F.col(k) * F.col("_L") + (offset if offset is not None else F.lit(0))
    return [F.timestamp_millis(start).alias("window_start"), F.timestamp_millis(start + F.col("_W")).alias("window_end")]
