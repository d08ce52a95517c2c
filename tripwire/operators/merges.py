"""Merge stored minute partials over each rule's lookback range at many points in time.

Points in time form a grid ``as_of = start + k * step`` (k = 0..K).  A rule's
lookback at ``as_of`` is ``[minute(as_of) - R, minute(as_of) + 1 minute)``, a
window of size ``R + 1 minute`` whose start moves by ``step``; shifting bucket
times by ``minute(start) - R`` turns the grid into the window engine's
``[k * L, k * L + W)``.  One pass over the store serves every point in time, and
no cell is copied once per point.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .windows import explode_ranges, member_window_counts, spine_ranges, window_values

MINUTE_MS = 60_000
CELL_VALUES = {"n": "sum", "n_total": "sum", "c_total": "sum", "total": "sum", "lo": "min", "n_lo": "sum", "hi": "max",
               "n_hi": "sum"}


@dataclass
class Grid:
    """Points in time ``start + k * step_seconds`` for k = 0..count-1."""

    start: str
    step_seconds: int
    count: int

    def start_ms(self, spark: SparkSession) -> int:
        row = spark.range(1).select(F.unix_millis(F.date_trunc("minute", F.lit(self.start).cast("timestamp")))
                                    .alias("m"), F.unix_millis(F.lit(self.start).cast("timestamp")).alias("t")).first()
        return row["m"], row["t"]


def hourly_grid(first: str, last: str) -> Grid:
    """Every whole hour from ``first`` to ``last`` inclusive (both whole hours, UTC)."""
    from datetime import datetime
    a = datetime.fromisoformat(first)
    b = datetime.fromisoformat(last)
    return Grid(first, 3600, int((b - a).total_seconds() // 3600) + 1)


def grid_table(spark: SparkSession, rules: list[dict], grid: Grid) -> DataFrame:
    """Per rule: window size, step, offset and last index of the grid (small, one row per rule)."""
    minute_ms, first_ms = grid.start_ms(spark)
    rows = [(r["rule_id"], r["range_seconds"] * 1000 + MINUTE_MS, grid.step_seconds * 1000,
             minute_ms - r["range_seconds"] * 1000, first_ms, 0, grid.count - 1) for r in rules]
    return spark.createDataFrame(rows, "rule_id bigint, _W bigint, _L bigint, _off bigint, _t0 bigint, "
                                       "_kmin bigint, _kmax bigint")


def as_of_column():
    return F.timestamp_millis(F.col("_t0") + F.col("_k") * F.col("_L")).alias("as_of")


@dataclass
class Merged:
    grid: DataFrame
    values: DataFrame     # rule_id, _k, as_of, n, n_total, c_total, total, lo, n_lo, hi, n_hi (every grid point)
    groups: DataFrame     # rule_id, group_key, _k, as_of, n (points whose range holds a cell of the group)
    distincts: DataFrame  # rule_id, _k, as_of, distinct (every grid point)


def _queries(grid: DataFrame) -> DataFrame:
    return grid.select("rule_id", "_W", "_L", F.explode(F.sequence("_kmin", "_kmax")).alias("_k"))


def merge_cells(spark: SparkSession, cells: DataFrame, members: DataFrame | None, rules: list[dict],
                grid: Grid) -> Merged:
    """Merge current cells (and members) of ``rules`` for every point of ``grid``."""
    g = grid_table(spark, rules, grid)
    gb = F.broadcast(g)
    ids = [r["rule_id"] for r in rules]
    shifted = cells.where(F.col("rule_id").isin(ids)).join(gb, "rule_id").withColumn(
        "_u", F.unix_millis("bucket") - F.col("_off"))
    slots = shifted.select(
        "rule_id", "_W", "_u", F.col("n").alias("n"),
        F.when(F.col("total").isNotNull(), F.col("n")).alias("n_total"),
        F.when(F.col("total").isNotNull(), 1).alias("c_total"), "total",
        "lo", F.when(F.col("lo").isNotNull(), 1).alias("n_lo"),
        "hi", F.when(F.col("hi").isNotNull(), 1).alias("n_hi"))
    slots = slots.groupBy("rule_id", "_W", "_u").agg(
        *[getattr(F, how)(name).alias(name) for name, how in CELL_VALUES.items()])
    queries = _queries(g)
    times = gb.select("rule_id", "_t0")
    values = window_values(slots, queries, ["rule_id"], CELL_VALUES).join(times, "rule_id") \
        .withColumn("as_of", as_of_column())

    grouped = shifted.select("rule_id", "group_key", "_W", "_L", "_kmin", "_kmax", "_u", "n")
    group_windows = explode_ranges(spine_ranges(grouped, ["rule_id", "group_key"], ("_kmin", "_kmax")),
                                   ["rule_id", "group_key"])
    groups = window_values(grouped.select("rule_id", "group_key", "_W", "_u", "n"), group_windows,
                           ["rule_id", "group_key"], {"n": "sum"}).join(times, "rule_id") \
        .withColumn("as_of", as_of_column())

    distincts = None
    if members is not None:
        m = members.where(F.col("rule_id").isin(ids)).join(gb, "rule_id").select(
            "rule_id", "member", "_W", "_L", "_kmin", "_kmax", (F.unix_millis("bucket") - F.col("_off")).alias("_u"))
        ranges = spine_ranges(m, ["rule_id", "member"], ("_kmin", "_kmax"))
        distincts = member_window_counts(ranges, queries, ["rule_id"]).join(times, "rule_id") \
            .withColumn("as_of", as_of_column())
    return Merged(g, values, groups, distincts)
