"""Long spans from a compacted store: cells and distinct members by day, kept for a retention period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.merges import Grid, merge_cells
from ..operators.store import current_cells, current_members, in_range
from ..streaming.sources import folder_table
from ..streaming.state import job_folder
from .inputs import Inputs
from .long_range import STORE_UNITS, statistics
from .rollups import COMPACTION_END, RETENTION_DAYS

DAY_CELLS = "rule_id bigint, group_key string, n bigint, measured bigint, total double, lo double, hi double, day date"
DAY_MEMBERS = "rule_id bigint, member string, day date"
SPANS = (1, 7, 30)


def purge_days(spark: SparkSession, store: str, schema: str, first: date) -> None:
    """Empty the days before ``first`` in a table partitioned by day; purging again changes nothing."""
    stored = folder_table(spark, store, schema)
    empty = spark.createDataFrame([], schema).drop("day").coalesce(1)
    for (day,) in stored.where(F.col("day") < F.lit(first)).select("day").distinct().collect():
        empty.write.mode("overwrite").parquet(f"{store}/day={day}")


def compact_days(inp: Inputs, cells_store: str, members_store: str, end_day: str, retention_days: int) -> None:
    """Write the stored minutes of the retained days as daily cells and members, and purge what is older.

    Only days of which the store still holds minutes are replaced, so days compacted earlier stay as they are.
    """
    first = date.fromisoformat(end_day) - timedelta(days=retention_days)
    kept = lambda name: in_range(inp.table(name), first.isoformat(), end_day)
    has_total = F.col("total").isNotNull()
    cells = current_cells(kept("rollup_cells")).groupBy("rule_id", "group_key", "day").agg(
        F.sum("n").alias("n"), F.sum(F.when(has_total, F.col("n"))).alias("measured"), F.sum("total").alias("total"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    members = current_members(kept("rollup_members")).select("rule_id", "member", "day").distinct()
    for rows, store, schema in ((cells, cells_store, DAY_CELLS), (members, members_store, DAY_MEMBERS)):
        rows.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store)
        purge_days(inp.spark, store, schema, first)


def day_cells(stored: DataFrame) -> DataFrame:
    """Daily totals in the form of minute cells that lie at the start of their day; ``n`` fits the total where there is one."""
    return stored.select("rule_id", F.col("day").cast("timestamp").alias("bucket"), "group_key",
                         F.when(F.col("total").isNotNull(), F.col("measured")).otherwise(F.col("n")).alias("n"), "total", "lo", "hi", "day")


def span_statistics(inp: Inputs, cells: DataFrame, members: DataFrame, first_day: date, days: int, spans: Sequence[int]) -> DataFrame:
    """(rule_id, last_day, span_days, group_key, final_value) of every rule over all spans of whole days.

    ``cells`` and ``members`` are store tables of any grain up to a day.
    """
    rules = [r for r in inp.rules.rows if r["time_unit"] in STORE_UNITS]
    found = None
    for span in (s for s in spans if s <= days):
        # A lookback ends with the minute of its point in time: here the last minute of the span.
        last = f"{first_day + timedelta(days=span - 1)} 23:59:00"
        own = [r | {"range_seconds": span * 86_400 - 60} for r in rules]
        merged = merge_cells(inp.spark, cells, members, own, Grid(last, 86_400, days - span + 1))
        part = statistics(merged, own).select(
            "rule_id", F.to_date("as_of").alias("last_day"), F.lit(span).alias("span_days"), "group_key", "final_value")
        found = part if found is None else found.unionByName(part)
    return found


def compacted_trends(spark: SparkSession, folder: str, end_day: str = COMPACTION_END, retention_days: int = RETENTION_DAYS,
                     spans: Sequence[int] = SPANS, store: str | None = None) -> DataFrame:
    """Compact the store to days, purge what is too old, and report every rule over spans of days from what remains.

    ``store`` is the folder of the daily tables ``cells`` and ``members``, by default a new one.
    """
    inp = Inputs(spark, folder)
    store = store or job_folder(spark, "compacted_trends")
    compact_days(inp, f"{store}/cells", f"{store}/members", end_day, retention_days)
    cells = day_cells(folder_table(spark, f"{store}/cells", DAY_CELLS))
    members = folder_table(spark, f"{store}/members", DAY_MEMBERS).select("rule_id", "member", F.col("day").cast("timestamp").alias("bucket"))
    first = date.fromisoformat(end_day) - timedelta(days=retention_days)
    return span_statistics(inp, cells, members, first, retention_days, spans)
