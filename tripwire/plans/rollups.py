"""Jobs that build, check, backfill and compact the rollup store.

Writers use Spark's partition overwrite: a day partition is replaced as a whole
by writing it again, so running a job twice leaves the store unchanged.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.rollups import (
    CELL_OUT,
    CELL_STATS,
    daily_cells,
    group_cells,
    member_rows,
    minute_cells,
    minute_partials,
    store_rules,
)
from ..operators.store import CELL_COLUMNS, current_cells, gathered, in_range
from ..operators.tagging import tag_events
from ..sources.tables import read_table
from .inputs import Inputs

BACKFILL_DAYS = ("2024-01-15", "2024-01-21")
COMPACTION_END = "2024-04-01"
RETENTION_DAYS = 62


def _partials(inp: Inputs, types) -> tuple[DataFrame, list[dict]]:
    rules = store_rules(inp.rules.rows, *types)
    return minute_partials(inp.events, rules), rules


def rollup_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute cells of every ungrouped count, value-count and measured rule, filters applied."""
    p, rules = _partials(Inputs(spark, folder), CELL_STATS)
    return minute_cells(p, rules).select(*CELL_OUT)


def _count_sum(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    inp = Inputs(spark, folder)
    rules = inp.rules_of(kind)
    p = minute_partials(inp.events, rules)
    return p.where(F.col("n") > 0).select("rule_id", "bucket", F.col("n").cast("bigint"), "total",
                                          F.to_date("bucket").alias("day"))


def rollup_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Average rules stored per minute as a count of measures and their sum."""
    return _count_sum(spark, folder, "avg")


def rollup_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline rules' per-minute count and sum of measures: the history bands are compared with."""
    return _count_sum(spark, folder, "baseline")


def rollup_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct value seen per distinct rule and minute, with that minute's distinct count."""
    inp = Inputs(spark, folder)
    rules = inp.rules_of("distinct")
    return member_rows(minute_partials(inp.events, rules), rules)


def rollup_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute counts of each group of group-count rules."""
    inp = Inputs(spark, folder)
    rules = inp.rules_of("group_count")
    return group_cells(minute_partials(inp.events, rules), rules, any_unit=True).select(*CELL_OUT)


def rollup_daily(spark: SparkSession, folder: str, end_day: str = COMPACTION_END,
                 retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Current cells compacted to days within the retention, with daily averages."""
    inp = Inputs(spark, folder)
    first = (date.fromisoformat(end_day) - timedelta(days=retention_days)).isoformat()
    return daily_cells(current_cells(in_range(inp.table("rollup_cells"), first, end_day)), first, end_day)


def rollup_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics over tumbling windows from raw events beside the same statistics merged from minute cells."""
    inp = Inputs(spark, folder)
    rules = store_rules(inp.rules.rows, "count", "value_count", "sum", "avg", "min", "max")
    sizes = {r["rule_id"]: r["range_seconds"] * 1000 for r in rules}
    kind = F.create_map(*[x for r in rules for x in (F.lit(r["rule_id"]), F.lit(r["stats_type"]))])

    tagged = tag_events(inp.events, rules, keep=("event_ts",), slot_ms=sizes)
    start = F.floor(F.unix_millis("event_ts") / F.col("slot_ms")).cast("bigint") * F.col("slot_ms")
    raw = tagged.groupBy("rule_id", start.alias("_s")).agg(
        F.count(F.lit(1)).alias("cnt"), F.count("measure").alias("m"), F.sum("measure").alias("total"),
        F.min("measure").alias("lo"), F.max("measure").alias("hi"),
        F.sum(F.col("matched").cast("int")).alias("matches"))
    k = kind[F.col("rule_id")]
    raw_value = (F.when(k == "count", F.col("cnt")).when(k == "value_count", F.col("matches"))
                 .when(F.col("m") == 0, F.lit(None))
                 .when(k == "sum", F.col("total")).when(k == "avg", F.col("total") / F.col("m"))
                 .when(k == "min", F.col("lo")).when(k == "max", F.col("hi"))).cast("double")

    cells = minute_cells(minute_partials(inp.events, rules), rules)
    size = F.create_map(*[x for r, s in sizes.items() for x in (F.lit(r), F.lit(s))])[F.col("rule_id")]
    cstart = F.floor(F.unix_millis("bucket") / size).cast("bigint") * size
    merged = cells.groupBy("rule_id", cstart.alias("_s")).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"),
        F.sum(F.when(F.col("total").isNotNull(), F.col("n"))).alias("n_total"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    merged_value = (F.when(k.isin("count", "value_count"), F.col("n"))
                    .when(k == "sum", F.col("total"))
                    .when(k == "avg", F.when(F.col("n_total") > 0, F.col("total") / F.col("n_total")))
                    .when(k == "min", F.col("lo")).when(k == "max", F.col("hi"))).cast("double")
    both = raw.select("rule_id", "_s", raw_value.alias("raw_value")).join(
        merged.select("rule_id", "_s", merged_value.alias("merged_value")), ["rule_id", "_s"], "left")
    tolerance = F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs("raw_value"))
    equal = (F.col("raw_value").isNull() & F.col("merged_value").isNull()) | (
        F.abs(F.col("raw_value") - F.col("merged_value")) <= tolerance)
    return both.select("rule_id", F.timestamp_millis("_s").alias("window_start"), "raw_value", "merged_value",
                       F.coalesce(equal, F.lit(False)).alias("equal"))


def _day_range(first: str, last: str) -> list[str]:
    a, b = date.fromisoformat(first), date.fromisoformat(last)
    return [(a + timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def recomputed_cells(inp: Inputs, first: str, last: str) -> tuple[DataFrame, DataFrame]:
    """Cells and members of whole days recomputed from every decoded event (no lateness)."""
    rules = store_rules(inp.rules.rows, *CELL_STATS, "group_count", "distinct")
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    in_days = (F.to_date("event_ts") >= lo) & (F.to_date("event_ts") <= hi)
    p = minute_partials(inp.events.where(in_days), rules)
    cells = minute_cells(p, rules).unionByName(group_cells(p, rules))
    members = member_rows(p, rules).select("rule_id", "bucket", "member", "day")
    return cells, members


def rollup_backfill(spark: SparkSession, folder: str, first: str = BACKFILL_DAYS[0],
                    last: str = BACKFILL_DAYS[1]) -> DataFrame:
    """The store's current cells after replacing whole days with cells recomputed from raw messages."""
    inp = Inputs(spark, folder)
    cells, _ = recomputed_cells(inp, first, last)
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    kept = current_cells(inp.table("rollup_cells")).where(~F.col("day").between(lo, hi)).select(*CELL_OUT)
    return kept.unionByName(cells.select(*CELL_OUT))


def write_days(df: DataFrame, store: str, days: list[str]) -> None:
    """Replace whole day partitions ``day=<d>`` of a store with ``df``'s rows of those days.

    Each day directory is rewritten by Spark's overwrite mode, also when the day has no rows,
    so cells of any rule that disappeared from the day are gone too.
    """
    for d in days:
        part = df.where(F.col("day") == F.lit(d).cast("date")).drop("day")
        part.write.mode("overwrite").partitionBy("rule_id").parquet(f"{store.rstrip('/')}/day={d}")


def backfill_store(spark: SparkSession, folder: str, cells_store: str, members_store: str,
                   first: str = BACKFILL_DAYS[0], last: str = BACKFILL_DAYS[1]) -> None:
    """Recompute whole days from the archived raw messages and replace them in both store tables."""
    cells, members = recomputed_cells(Inputs(spark, folder), first, last)
    now = F.current_timestamp()
    days = _day_range(first, last)
    write_days(cells.withColumn("written_at", now), cells_store, days)
    write_days(members.withColumn("written_at", now), members_store, days)


def longest_store_range(rules: list[dict]) -> int:
    store = [r["range_seconds"] for r in rules if r["time_unit"] in ("min", "hour", "day")]
    return max(store) if store else 0


def rollup_compaction(spark: SparkSession, folder: str, end: str = COMPACTION_END,
                      retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Minute cells that stay at minute grain: those within the longest rule range before ``end``."""
    inp = Inputs(spark, folder)
    keep_from = F.timestamp_seconds(F.unix_seconds(F.lit(end).cast("timestamp"))
                                    - F.lit(longest_store_range(inp.rules.rows)))
    return current_cells(inp.table("rollup_cells")).where(F.col("bucket") >= keep_from).select(*CELL_OUT)


def compact_store(spark: SparkSession, folder: str, minute_store: str, daily_store: str,
                  end: str = COMPACTION_END, retention_days: int = RETENTION_DAYS) -> None:
    """Write the store's days to the daily table, and those that rules still read by the minute to the minute store.

    Both outputs are folders the caller names.  Only days of which the store holds minute cells are replaced in
    the daily table, and a day is kept by the minute whole or not at all; so compacting a compacted store again
    keeps its older days as they are.
    """
    rollup_daily(spark, folder, end, retention_days).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(daily_store)
    longest = longest_store_range(Inputs(spark, folder).rules.rows)
    first = F.to_date(F.timestamp_seconds(F.unix_seconds(F.lit(end).cast("timestamp")) - F.lit(longest)))
    recent = current_cells(read_table(spark, folder, "rollup_cells").where(F.col("day") >= first))
    gathered(recent.select(*CELL_COLUMNS)).write.mode("overwrite").partitionBy("day", "rule_id").parquet(minute_store)
