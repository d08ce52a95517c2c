"""Window statistics for all rules from one aggregation of the tagged events.

The events are tagged with every matching rule (and with one spine tag per
slot width), then aggregated once into slot partials keyed by
(rule, group, member, slot): a count, the number, sum, minimum
and maximum of the measures, and the value-count matches.  Everything else
(the spine, sliding statistics, group counts and exact distinct counts) is
derived from these partials by the window engine, so the events are scanned
once whatever the number of rules.  Partials of different events add up, so they can
also be stored and evaluated later (``stats_of_partials``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .tagging import tag_events, window_geometry
from ..sources.rules import MEASURED_STATS
from .windows import (
    counted_ranges,
    crossing_windows,
    disjoint_ranges,
    explode_ranges,
    member_window_counts,
    slot_ranges,
    spine_ranges,
    window_bounds,
    window_counts,
    window_values,
)

PARTIAL_VALUES = {"cnt": "sum", "n": "sum", "total": "sum", "lo": "min", "hi": "max", "matches": "sum"}
COUNT_VALUES = {"cnt": "sum", "n": "sum", "matches": "sum"}
MEASURE_VALUES = {"n": "sum", "total": "sum", "lo": "min", "hi": "max"}


def rule_grids(spark: SparkSession, rules: list[dict], slide_ms: int | None = None):
    """Small local tables of each rule's window geometry and of the distinct window classes.

    Both are bounded by the number of rules in the rule file.
    """
    classes: list[tuple[int, int, int]] = []
    rows = []
    for r in rules:
        geo = window_geometry(r["range_seconds"] * 1000, slide_ms)
        if geo not in classes:
            classes.append(geo)
        rows.append((r["rule_id"], classes.index(geo), geo[0], geo[1], geo[2]))
    grid = spark.createDataFrame(rows, "rule_id bigint, spine_class int, _W bigint, _L bigint, _g bigint")
    class_grid = spark.createDataFrame([(i, w, l_, g) for i, (w, l_, g) in enumerate(classes)],
                                       "spine_class int, _W bigint, _L bigint, _g bigint")
    return grid, class_grid, classes


def _partial_aggs():
    return [
        F.count(F.lit(1)).alias("cnt"),
        F.count("measure").alias("n"),
        F.sum("measure").alias("total"),
        F.min("measure").alias("lo"),
        F.max("measure").alias("hi"),
        F.sum(F.col("matched").cast("int")).alias("matches"),
    ]


def _tagged(events: DataFrame, rules: list[dict], classes, slide_ms: int | None) -> DataFrame:
    slots = {r["rule_id"]: window_geometry(r["range_seconds"] * 1000, slide_ms)[2] for r in rules}
    keep = ("event_ts", "ingest_ts") if "ingest_ts" in events.columns else ("event_ts",)
    return tag_events(events, rules, keep=keep, spine_slots=sorted({c[2] for c in classes}), slot_ms=slots)


def slot_partials(events: DataFrame, rules: list[dict], classes: list[tuple[int, int, int]],
                  slide_ms: int | None = None, lateness_ms: int | None = None) -> DataFrame:
    """One aggregation of all tagged events into per-slot partials (map-side combined).

    ``_aslot`` is the slot of the event's arrival: with a lateness bound, an event arriving
    after ``event_ts + lateness`` counts only in windows ending after ``ingest_ts - lateness``;
    otherwise (and for spine tags, made of every decoded event) it equals ``_slot``.
    """
    tagged = _tagged(events, rules, classes, slide_ms)
    ms = F.unix_millis("event_ts")
    slot = F.floor(ms / F.col("slot_ms")).cast("bigint") * F.col("slot_ms")
    if lateness_ms is None:
        arrival = slot
    else:
        a = F.greatest(ms, F.coalesce(F.unix_millis("ingest_ts") - F.lit(lateness_ms), ms))
        arrival = F.when(F.col("rule_id").isNull(), slot).otherwise(
            F.floor(a / F.col("slot_ms")).cast("bigint") * F.col("slot_ms"))
    return tagged.groupBy("rule_id", "slot_ms", "group_key", "member", slot.alias("_slot"),
                          arrival.alias("_aslot")).agg(*_partial_aggs())


@dataclass
class WindowStats:
    """Lazily defined window statistics of a rule set over a table of events."""

    rules: list[dict]
    grid: DataFrame
    partials: DataFrame
    spine: DataFrame      # rule_id, _W, _L, _k: windows holding any decoded event
    values: DataFrame     # spine windows of every rule with cnt, n, matches
    measures: DataFrame   # spine windows of measured rules with n, total, lo, hi
    groups: DataFrame     # rule_id, group_key, _W, _L, _k, cnt
    distincts: DataFrame  # rule_id, _W, _L, _k, distinct (spine windows, zero-filled)

    def rule_ids(self, *types: str) -> list[int]:
        return [r["rule_id"] for r in self.rules if r["stats_type"] in types]


def _merge_in(values: DataFrame, extra: DataFrame, keys: list[str], aggs: dict[str, str]) -> DataFrame:
    cols = keys + ["_W", "_L", "_k"] + list(aggs)
    both = values.select(*cols).unionByName(extra.select(*cols))
    return both.groupBy(*keys, "_W", "_L", "_k").agg(*[getattr(F, how)(n).alias(n) for n, how in aggs.items()])


def window_stats(spark: SparkSession, events: DataFrame, rules: list[dict], slide_ms: int | None = None,
                 lateness_ms: int | None = None) -> WindowStats:
    """Window statistics of ``rules`` over ``events``.

    With ``lateness_ms``, an event counts in a window only if it arrived (``ingest_ts``)
    before the window's end plus the lateness, as a live evaluation would have seen it.
    """
    # Every statistic reads the slot partials: compute them once into the checkpoint folder, so
    # events are decoded, tagged and aggregated once whatever the number of branches.
    classes = rule_grids(spark, rules, slide_ms)[2]
    partials = materialize(slot_partials(events, rules, classes, slide_ms, lateness_ms))
    return stats_of_partials(spark, partials, rules, slide_ms, late=lateness_ms is not None)


def stats_of_partials(spark: SparkSession, partials: DataFrame, rules: list[dict], slide_ms: int | None = None,
                      late: bool = False, restrict: Callable[[DataFrame], DataFrame] | None = None) -> WindowStats:
    """Window statistics of ``rules`` from their slot partials, of which a slot may have several.

    ``late`` says that partials carry an arrival slot that may lie after their own.  ``restrict`` keeps the
    windows to evaluate, of rows with ``_W``, ``_L`` and ``_k``; all others are left out.
    """
    restrict = restrict or (lambda windows: windows)
    grid, class_grid, classes = rule_grids(spark, rules, slide_ms)
    rule_grid = F.broadcast(grid.select("rule_id", "_W", "_L"))

    spine_slots = (partials.where(F.col("rule_id").isNull())
                   .select(F.col("slot_ms").alias("_g"), F.col("_slot").alias("_u")).distinct()
                   .join(F.broadcast(class_grid), "_g"))
    class_spine = restrict(explode_ranges(spine_ranges(spine_slots, ["spine_class"]), ["spine_class"]))
    spine = class_spine.join(F.broadcast(grid.select("rule_id", "spine_class")), "spine_class").select(
        "rule_id", "_W", "_L", "_k")

    # Late events (arrival slot after event slot) keep their arrival; see windows.placed.
    slides = grid.select("rule_id", "_L")
    rule_rows = partials.where(F.col("rule_id").isNotNull())
    arrival = [F.col("_aslot").alias("_a")] if late else []
    rule_slots = rule_rows.groupBy("rule_id", F.col("_slot").alias("_u"), *arrival).agg(
        *[getattr(F, how)(name).alias(name) for name, how in PARTIAL_VALUES.items()]
    ).join(rule_grid, "rule_id")
    values = window_counts(rule_slots, spine, ["rule_id"], list(COUNT_VALUES))
    measured_ids = [r["rule_id"] for r in rules if r["stats_type"] in MEASURED_STATS]
    measured_slots = rule_slots.where(F.col("rule_id").isin(measured_ids))
    measures = window_values(measured_slots, spine.where(F.col("rule_id").isin(measured_ids)), ["rule_id"],
                             MEASURE_VALUES)
    if late:
        values = _merge_in(values, crossing_windows(rule_slots, slides, ["rule_id"], COUNT_VALUES),
                           ["rule_id"], COUNT_VALUES)
        measures = _merge_in(measures, crossing_windows(measured_slots, slides, ["rule_id"], MEASURE_VALUES),
                             ["rule_id"], MEASURE_VALUES)

    group_ids = [r["rule_id"] for r in rules if r["stats_type"] == "group_count"]
    group_slots = (rule_rows.where(F.col("rule_id").isin(group_ids))
                   .select("rule_id", "group_key", F.col("_slot").alias("_u"), *arrival, "cnt")
                   .join(rule_grid, "rule_id"))
    group_ranges = counted_ranges(group_slots, ["rule_id", "group_key"], "cnt")
    groups = restrict(explode_ranges(group_ranges, ["rule_id", "group_key", "cnt"]))

    distinct_ids = [r["rule_id"] for r in rules if r["stats_type"] == "distinct"]
    member_slots = (rule_rows.where(F.col("rule_id").isin(distinct_ids) & F.col("member").isNotNull()
                                    & (F.col("_aslot") == F.col("_slot")))
                    .select("rule_id", "member", F.col("_slot").alias("_u")).join(rule_grid, "rule_id"))
    member_ranges = spine_ranges(member_slots, ["rule_id", "member"])
    if late and distinct_ids:  # a late member counts in windows that end after its arrival
        late_slots = (rule_rows.where(F.col("rule_id").isin(distinct_ids) & F.col("member").isNotNull()
                                      & (F.col("_aslot") > F.col("_slot")))
                      .select("rule_id", "member", F.col("_slot").alias("_u"), *arrival).join(rule_grid, "rule_id"))
        member_ranges = disjoint_ranges(member_ranges.unionByName(slot_ranges(late_slots, ["rule_id", "member"], [])),
                                        ["rule_id", "member"])
    distincts = member_window_counts(member_ranges, spine.where(F.col("rule_id").isin(distinct_ids)), ["rule_id"])
    if late:  # late slots were listed in all of their windows
        values, measures = restrict(values), restrict(measures)
    return WindowStats(rules, grid, partials, spine, values, measures, groups, distincts)


def _final(ws: WindowStats, stats_type: str) -> DataFrame:
    ids = ws.rule_ids(stats_type)
    v = (ws.values if stats_type in ("count", "value_count") else ws.measures).where(F.col("rule_id").isin(ids))
    if stats_type == "count":
        return v.select("rule_id", *window_bounds(), F.coalesce("cnt", F.lit(0)).cast("double").alias("final_value"))
    if stats_type == "value_count":
        return v.select("rule_id", *window_bounds(), F.coalesce("matches", F.lit(0)).cast("double").alias("final_value"))
    measured = v.where(F.col("n") > 0)
    value = {
        "sum": F.col("total"),
        "avg": F.col("total") / F.col("n"),
        "baseline": F.col("total") / F.col("n"),
        "min": F.col("lo"),
        "max": F.col("hi"),
    }[stats_type]
    return measured.select("rule_id", *window_bounds(), value.cast("double").alias("final_value"))


def statistic(ws: WindowStats, stats_type: str) -> DataFrame:
    """Rows (rule_id, window_start, window_end, final_value) of one statistic; group rules add group_key."""
    if stats_type == "group_count":
        return ws.groups.select("rule_id", *window_bounds(), "group_key", F.col("cnt").cast("double")
                                .alias("final_value"))
    if stats_type == "distinct":
        return ws.distincts.select("rule_id", *window_bounds(), F.col("distinct").cast("double").alias("final_value"))
    return _final(ws, stats_type)


THRESHOLD_STATS = ["count", "sum", "avg", "min", "max", "distinct", "value_count", "group_count"]
SCALAR_STATS = ["count", "value_count", "sum", "avg", "min", "max", "baseline"]


def scalar_statistics(ws: WindowStats, types: list[str]) -> DataFrame:
    """Every scalar statistic of the given types, in one pass over the counts and one over the measures.

    The statistic is chosen per row by the rule's type, so the window values are
    computed once for all rules instead of once per type.
    """
    kinds = {r["rule_id"]: r["stats_type"] for r in ws.rules if r["stats_type"] in types}
    kind = F.create_map(*[x for k, v in kinds.items() for x in (F.lit(k), F.lit(v))])[F.col("rule_id")]
    frames = []
    counted = [k for k, v in kinds.items() if v in ("count", "value_count")]
    if counted:
        c = ws.values.where(F.col("rule_id").isin(counted)).withColumn("_kind", kind)
        value = F.when(F.col("_kind") == "count", F.col("cnt")).otherwise(F.col("matches"))
        frames.append(c.select("rule_id", *window_bounds(), F.lit("[]").alias("group_key"),
                               F.coalesce(value, F.lit(0)).cast("double").alias("final_value")))
    measured = [k for k, v in kinds.items() if v in MEASURED_STATS]
    if measured:
        m = ws.measures.where(F.col("rule_id").isin(measured) & (F.col("n") > 0)).withColumn("_kind", kind)
        value = (F.when(F.col("_kind") == "sum", F.col("total"))
                 .when(F.col("_kind").isin("avg", "baseline"), F.col("total") / F.col("n"))
                 .when(F.col("_kind") == "min", F.col("lo"))
                 .when(F.col("_kind") == "max", F.col("hi")))
        frames.append(m.select("rule_id", *window_bounds(), F.lit("[]").alias("group_key"),
                               value.cast("double").alias("final_value")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def all_statistics(ws: WindowStats, types: list[str] | None = None) -> DataFrame:
    """Every statistic of the given types, with ``group_key`` '[]' for ungrouped rules."""
    types = types or THRESHOLD_STATS
    frames = []
    scalar = [t for t in types if t in SCALAR_STATS]
    if scalar:
        frames.append(scalar_statistics(ws, scalar))
    if "group_count" in types:
        frames.append(statistic(ws, "group_count").select("rule_id", "window_start", "window_end", "group_key",
                                                         "final_value"))
    if "distinct" in types:
        frames.append(statistic(ws, "distinct").withColumn("group_key", F.lit("[]")).select(
            "rule_id", "window_start", "window_end", "group_key", "final_value"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sliding_windows(ws: WindowStats) -> DataFrame:
    """Windows of every rule holding at least one event that passes the rule's filter."""
    return ws.values.where(F.col("cnt") > 0).select("rule_id", *window_bounds(), F.col("cnt").cast("bigint")
                                                     .alias("events"))


def tumbling_windows(events: DataFrame, rules: list[dict]) -> DataFrame:
    """Back-to-back windows of each rule's range from the epoch, with their matching event counts."""
    sizes = {r["rule_id"]: r["range_seconds"] * 1000 for r in rules}
    tagged = tag_events(events, rules, keep=("event_ts",), slot_ms=sizes)
    start = F.floor(F.unix_millis("event_ts") / F.col("slot_ms")).cast("bigint") * F.col("slot_ms")
    counted = tagged.groupBy("rule_id", "slot_ms", start.alias("_s")).agg(F.count(F.lit(1)).alias("events"))
    return counted.select("rule_id", F.timestamp_millis("_s").alias("window_start"),
                          F.timestamp_millis(F.col("_s") + F.col("slot_ms")).alias("window_end"), "events")
