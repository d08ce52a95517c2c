"""Rule evaluation over a table of events: filters, windows, statistics, baselines and alerts.

``alert_replay`` is the batch form of the live job: it scans the events once for
all rules, computes every statistic over every window of the spine, compares it
with the rule's threshold or baseline band, keeps rules in force and shapes
the JSON payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.predicates import has_boolean_connective, has_like, is_simple_comparison
from ..functions.periods import previous_period
from ..operators.alerts import active_only, band_hits, band_section, compare, threshold_hits, with_payload
from ..operators.baselines import baseline_history as history_of
from ..operators.baselines import pair_with_history
from ..operators.stats import (
    THRESHOLD_STATS,
    WindowStats,
    all_statistics,
    sliding_windows,
    statistic,
    tumbling_windows,
    window_stats,
)
from ..operators.store import current_cells
from ..operators.tagging import matching_pairs, tag_events
from ..operators.windows import window_bounds, window_counts
from ..sources.rules import MEASURED_STATS
from .inputs import Inputs

AS_OF = "2024-01-17 10:30:20"


def _stats(inp: Inputs, types: tuple[str, ...] | None = None) -> WindowStats:
    rules = inp.rules.of_type(*types) if types else inp.rules.rows
    return window_stats(inp.spark, inp.events, rules)


# ---- rules and events -------------------------------------------------------------------------

def rule_table(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rules, one per id, with normalized and typed fields."""
    return Inputs(spark, folder).rules.table


def rule_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-file lines that are not used, with the reason."""
    return Inputs(spark, folder).rules.rejects


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events of the decodable stream records."""
    return Inputs(spark, folder).events


def decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Stream records that cannot become events, with the reason."""
    return Inputs(spark, folder).rejects


def flatten_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (record, row image, field) of the change-capture images, for audits of order activity.

    Deletes carry no image and give no rows; a record with two images gives both, numbered from 1.
    """
    ev = Inputs(spark, folder).events.where(F.col("topic") == "order-cdc")
    images = F.from_json(F.col("images"), "array<map<string,string>>")
    per_image = ev.select("msg_id", "event_ts", "tableName", "operationType",
                          F.posexplode(images).alias("image_no", "image"))
    return per_image.select("msg_id", "event_ts", "tableName", "operationType",
                            (F.col("image_no") + 1).alias("image_no"),
                            F.explode(F.col("image")).alias("field", "value"))


def extract_measure(spark: SparkSession, folder: str) -> DataFrame:
    """(rule, event, measure) for measured rules, where the event passes the filter and has a number."""
    inp = Inputs(spark, folder)
    tagged = tag_events(inp.events, inp.rules_of(*MEASURED_STATS), keep=("msg_id", "event_ts"))
    return tagged.where(F.col("measure").isNotNull()).select("rule_id", "msg_id", "event_ts", "measure")


def filter_recent(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """(rule, event) pairs young enough for the rule's range at ``as_of`` (inclusive bound)."""
    inp = Inputs(spark, folder)
    as_of_s = F.unix_seconds(F.lit(as_of).cast("timestamp"))
    # One pass: each event lists the rules whose cutoff it meets, as the rule tags do.
    tags = F.array(*[
        F.when(F.col("event_ts") >= F.timestamp_seconds(as_of_s - F.lit(r["range_seconds"])),
               F.lit(r["rule_id"]).cast("bigint"))
        for r in inp.rules.rows])
    return inp.events.select(F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("rule_id"),
                             "msg_id", "event_ts")


def _filter_pairs(inp: Inputs, keep) -> DataFrame:
    return matching_pairs(inp.events, [r for r in inp.rules.rows if keep(r["filter_info"])])


def filter_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs kept by rules whose filter is a single comparison (or keeps everything)."""
    return _filter_pairs(Inputs(spark, folder), is_simple_comparison)


def filter_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs kept by rules whose filter combines conditions with AND / OR."""
    return _filter_pairs(Inputs(spark, folder), has_boolean_connective)


def filter_like(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs kept by rules whose filter uses LIKE patterns."""
    return _filter_pairs(Inputs(spark, folder), has_like)


# ---- windows and statistics -------------------------------------------------------------------

def window_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return tumbling_windows(inp.events, inp.rules.rows)


def window_sliding(spark: SparkSession, folder: str) -> DataFrame:
    return sliding_windows(_stats(Inputs(spark, folder)))


def active_rules(spark: SparkSession, folder: str) -> DataFrame:
    """(rule, window) pairs, over tumbling and sliding windows, in which the rule is in force."""
    inp = Inputs(spark, folder)
    windows = window_tumbling(spark, folder).select("rule_id", "window_start", "window_end").unionByName(
        window_sliding(spark, folder).select("rule_id", "window_start", "window_end")).distinct()
    return active_only(windows, inp.rules.table, "window_end")


def _statistic(stats_type: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        ws = _stats(Inputs(spark, folder), (stats_type,))
        return statistic(ws, stats_type)
    run.__name__ = f"stat_{stats_type}"
    run.__doc__ = f"The {stats_type} statistic of every {stats_type} rule over its sliding windows."
    return run


stat_count = _statistic("count")
stat_sum = _statistic("sum")
stat_avg = _statistic("avg")
stat_min = _statistic("min")
stat_max = _statistic("max")
stat_distinct = _statistic("distinct")
stat_value_count = _statistic("value_count")
stat_group_count = _statistic("group_count")


def threshold_check(spark: SparkSession, folder: str) -> DataFrame:
    """Window statistics meeting their rule's fixed threshold (status not applied)."""
    inp = Inputs(spark, folder)
    stats = all_statistics(_stats(inp, tuple(THRESHOLD_STATS)))
    return threshold_hits(stats, inp.rules.table).select(
        "rule_id", "window_start", "window_end", "group_key", "final_value")


# ---- baselines --------------------------------------------------------------------------------

def baseline_history(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return history_of(current_cells(inp.table("rollup_cells")), inp.rules.table)


def _live_pairs(inp: Inputs, ws: WindowStats) -> DataFrame:
    avgs = ws.measures.where(F.col("rule_id").isin(ws.rule_ids("baseline")) & (F.col("n") > 0)).select(
        "rule_id", *window_bounds(), (F.col("total") / F.col("n")).alias("final_value"))
    history = history_of(current_cells(inp.table("rollup_cells")), inp.rules.table)
    return pair_with_history(avgs, history, inp.rules.table, "window_start")


def baseline_live(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    pairs = _live_pairs(inp, _stats(inp, ("baseline",)))
    return pairs.select("rule_id", "window_start", "window_end", "final_value", "baseline_value")


def baseline_band(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    pairs = _live_pairs(inp, _stats(inp, ("baseline",)))
    return band_hits(pairs, inp.rules.table).select(
        "rule_id", "window_start", "window_end", "final_value", "baseline_value", "section")


def judged(inp: Inputs, ws: WindowStats, stored: DataFrame | None = None) -> DataFrame:
    """Every (rule, window, group) and whether it fires: thresholds for statistics, bands for baselines, in one pass.

    All statistics come out of one union; baseline rows find their history with one join
    (the history holds a row per rule and period, so adaptive execution broadcasts it).  ``stored``: the part of the
    store with the periods in use, by default all of it.
    """
    rules = inp.rules.table
    types = [t for t in THRESHOLD_STATS + ["baseline"] if ws.rule_ids(t)]
    stats = all_statistics(ws, types)
    r = F.broadcast(rules.select("rule_id", "stats_type", "compare_type", "threshold", "baseline_range",
                                 "baseline_min", "baseline_max", "baseline_section"))
    joined = stats.join(r, "rule_id")
    if ws.rule_ids("baseline"):
        stored = inp.table("rollup_cells") if stored is None else stored
        history = history_of(current_cells(stored), rules).select(
            "rule_id", F.col("period_start").alias("_prev"), "baseline_value")
        prev_start, _ = previous_period(F.col("window_start"), F.col("baseline_range"))
        joined = joined.withColumn("_prev", F.when(F.col("stats_type") == "baseline", prev_start)).join(
            history, ["rule_id", "_prev"], "left")
    else:
        joined = joined.withColumn("baseline_value", F.lit(None).cast("double"))
    band = band_section(F.col("final_value"), F.col("baseline_value"), F.col("baseline_min"), F.col("baseline_max"))
    fires = F.when(F.col("stats_type") == "baseline", band == F.col("baseline_section")).otherwise(
        compare(F.col("final_value"), F.col("compare_type"), F.col("threshold")))
    return joined.select("rule_id", "window_start", "window_end", "group_key", "final_value", "baseline_value",
                         F.coalesce(fires, F.lit(False)).alias("fired"))


def _fired(inp: Inputs, ws: WindowStats, stored: DataFrame | None = None) -> DataFrame:
    return judged(inp, ws, stored).where("fired").drop("fired")


def alert_payload(spark: SparkSession, folder: str) -> DataFrame:
    """JSON messages of every threshold and band hit."""
    inp = Inputs(spark, folder)
    fired = _fired(inp, _stats(inp))
    return with_payload(fired, inp.rules.table, "window_end").select(
        "rule_id", "window_start", "window_end", "group_key", "payload")


def replay(inp: Inputs, ws: WindowStats | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Alerts of rules in force, with their payload."""
    fired = active_only(_fired(inp, ws or _stats(inp), stored), inp.rules.table, "window_end")
    return with_payload(fired, inp.rules.table, "window_end").select(
        "rule_id", "window_start", "window_end", "group_key", "final_value", "baseline_value", "alert_type",
        "payload")


def alert_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert that would have fired over the stored events, all rules evaluated in one scan."""
    return replay(Inputs(spark, folder))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule and spine window: events, those passing the filter, those measured, and alerts fired."""
    inp = Inputs(spark, folder)
    ws = _stats(inp)
    grid = F.broadcast(ws.grid.select("rule_id", "_g", "_W"))
    measured_ids = ws.rule_ids(*MEASURED_STATS)
    # Decoded events per spine window, from the spine tags of the same aggregation.
    spine_slots = ws.partials.where(F.col("rule_id").isNull()).select(
        F.col("slot_ms").alias("_g"), F.col("_slot").alias("_u"), F.col("cnt").alias("events"))
    all_events = window_counts(spine_slots.join(grid, "_g"), ws.spine, ["rule_id"], ["events"])
    counts = all_events.join(ws.values.select("rule_id", "_k", "cnt", "n"), ["rule_id", "_k"], "left").select(
        "rule_id", *window_bounds(), F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("cnt", F.lit(0)).alias("passed_filter"),
        F.when(F.col("rule_id").isin(measured_ids), F.coalesce("n", F.lit(0))).otherwise(
            F.coalesce("cnt", F.lit(0))).alias("measured"))
    alerts = replay(inp, ws).groupBy("rule_id", "window_start").agg(F.count(F.lit(1)).alias("alerts"))
    return counts.join(alerts, ["rule_id", "window_start"], "left").select(
        "rule_id", "window_start", "window_end", F.col("events").cast("bigint"),
        F.col("passed_filter").cast("bigint"), F.col("measured").cast("bigint"),
        F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"))
