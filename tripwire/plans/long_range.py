"""Long-range evaluation from the rollup store: current values, periods, merges and alerts.

Nothing here reads raw events.  The store's repeated writes are resolved to
current cells once, then every rule's statistic is merged over its lookback
range, for one point in time or a whole grid of them in the same job.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import period_start, previous_period
from ..operators.alerts import band_section, compare, is_active, payload_column
from ..operators.baselines import baseline_history
from ..operators.merges import Grid, Merged, hourly_grid, merge_cells
from ..operators.store import CELL_COLUMNS, MEMBER_COLUMNS, current_cells, current_members, in_range, read_store, scan_cells, \
    write_store
from ..session import materialize
from ..sources.rules import STATS_TYPES
from .inputs import Inputs

STORE_UNITS = ("min", "hour", "day")
LOOKBACK_POINTS = ["2024-01-17 10:30:20", "2024-01-21 12:00:00", "2024-01-01 00:00:00", "2024-02-01 00:00:00",
                   "2024-03-01 00:00:00"]
MERGE_GRID = ("2023-12-01 01:00:00", "2024-03-31 23:00:00")
SERIES_GRID = ("2024-01-01 01:00:00", "2024-03-31 23:00:00")
BASELINE_GRID = ("2024-01-01 00:00:00", "2024-03-31 23:00:00")
#: The longest period that a baseline looks back to is the previous month, which starts at most 62 days before.
BASELINE_SECONDS = 62 * 86_400
LONG_RANGE_AS_OF = "2024-03-15 10:30:20"


def _cells(inp: Inputs) -> DataFrame:
    return current_cells(inp.table("rollup_cells"))


def _members(inp: Inputs) -> DataFrame:
    return current_members(inp.table("rollup_members"))


def _store_rules(inp: Inputs, *types: str) -> list[dict]:
    return [r for r in inp.rules.of_type(*types) if r["time_unit"] in STORE_UNITS]


# ---- the store ---------------------------------------------------------------------------------

def rollup_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current value of every stored minute cell: its latest write."""
    return _cells(Inputs(spark, folder)).select(*CELL_COLUMNS)


def store_current(spark: SparkSession, folder: str, cells_store: str, members_store: str) -> tuple[DataFrame, DataFrame]:
    """Write the current cells and members as tables partitioned by day and rule, and read them back."""
    inp = Inputs(spark, folder)
    write_store(_cells(inp), cells_store)
    write_store(_members(inp), members_store)
    return read_store(spark, cells_store, CELL_COLUMNS), read_store(spark, members_store, MEMBER_COLUMNS)


def members_current(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored (rule, minute, member)."""
    return _members(Inputs(spark, folder))


def rollup_scan(spark: SparkSession, folder: str, rule_id: int = 1, start: str = "2024-01-15 00:00:00",
                stop: str = "2024-01-16 00:00:00") -> DataFrame:
    """One rule's current cells in ``[start, stop)``."""
    return scan_cells(Inputs(spark, folder).table("rollup_cells"), rule_id, start, stop)


# ---- periods -----------------------------------------------------------------------------------

def _points(spark: SparkSession, points: list[str]) -> DataFrame:
    return spark.createDataFrame([(p,) for p in points], "p string").select(F.col("p").cast("timestamp").alias("as_of"))


def period_lookback(spark: SparkSession, folder: str, points: list[str] | None = None) -> DataFrame:
    """Each rule's lookback range at each point in time, with the number of stored cells and their n."""
    inp = Inputs(spark, folder)
    rules = _store_rules(inp, *[t for t in ("count", "sum", "avg", "min", "max", "distinct", "value_count",
                                            "group_count", "baseline")])
    minute = F.unix_seconds(F.date_trunc("minute", "as_of"))
    # Points times rules: both small parameter lists, generated rather than joined.
    periods = _points(spark, points or LOOKBACK_POINTS).select(
        "as_of", F.explode(F.array(*[F.struct(F.lit(r["rule_id"]).cast("bigint").alias("rule_id"),
                                              F.lit(r["range_seconds"]).cast("bigint").alias("r")) for r in rules]))
        .alias("x")).select("as_of", "x.rule_id", "x.r")
    periods = periods.select("as_of", "rule_id", F.timestamp_seconds(minute - F.col("r")).alias("period_start"),
                             F.timestamp_seconds(minute + 60).alias("period_end"))
    needed = _read_range(points or LOOKBACK_POINTS, max([r["range_seconds"] for r in rules] or [0]))
    cells = current_cells(in_range(inp.table("rollup_cells"), *needed)).select("rule_id", "bucket", "n")
    hit = cells.join(F.broadcast(periods), "rule_id").where(
        (F.col("bucket") >= F.col("period_start")) & (F.col("bucket") < F.col("period_end")))
    counted = hit.groupBy("as_of", "rule_id").agg(F.count(F.lit(1)).alias("cells"), F.sum("n").alias("n"))
    return periods.join(counted, ["as_of", "rule_id"], "left").select(
        "as_of", "rule_id", "period_start", "period_end", F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def _calendar_period(spark: SparkSession, folder: str, kind: str, points: list[str] | None) -> DataFrame:
    inp = Inputs(spark, folder)
    cells = _cells(inp)
    start, end = previous_period(F.col("as_of"), kind)
    periods = _points(spark, points or LOOKBACK_POINTS).select("as_of", start.alias("period_start"),
                                                                end.alias("period_end"))
    # Each cell lies in exactly one period of this kind: an equi-join on the period start.
    per = cells.groupBy("rule_id", period_start(F.col("bucket"), kind).alias("period_start")).agg(
        F.count(F.lit(1)).alias("cells"), F.sum("n").alias("n"))
    # Every stored rule id at every point: the points are a short parameter list, generated per id.
    grid = cells.select("rule_id").distinct().select(
        "rule_id", F.explode(F.array(*[F.lit(p).cast("timestamp") for p in (points or LOOKBACK_POINTS)]))
        .alias("as_of")).join(F.broadcast(periods), "as_of")
    return grid.join(per, ["rule_id", "period_start"], "left").select(
        "as_of", "rule_id", "period_start", "period_end", F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def period_yesterday(spark: SparkSession, folder: str, points: list[str] | None = None) -> DataFrame:
    return _calendar_period(spark, folder, "yesterday", points)


def period_last_week(spark: SparkSession, folder: str, points: list[str] | None = None) -> DataFrame:
    return _calendar_period(spark, folder, "lastweek", points)


def period_last_month(spark: SparkSession, folder: str, points: list[str] | None = None) -> DataFrame:
    return _calendar_period(spark, folder, "lastmonth", points)


# ---- merges ------------------------------------------------------------------------------------

def _read_range(points: list[str], seconds_before: int) -> tuple[datetime, datetime]:
    """The stretch of the store that evaluations at these points, looking back so far, can read."""
    times = [datetime.fromisoformat(p).replace(tzinfo=timezone.utc) for p in points]
    return min(times) - timedelta(seconds=seconds_before + 60), max(times) + timedelta(seconds=60)


def _grid_range(grid: Grid, seconds_before: int) -> tuple[datetime, datetime]:
    first, after = _read_range([grid.start], seconds_before)
    return first, after + timedelta(seconds=grid.step_seconds * (grid.count - 1))


def _merged(inp: Inputs, types: tuple[str, ...], grid: Grid, members: bool = False) -> Merged:
    rules = _store_rules(inp, *types)
    needed = _grid_range(grid, max([r["range_seconds"] for r in rules] or [0]))
    read = lambda name, current: current(in_range(inp.table(name), *needed))
    return merge_cells(inp.spark, read("rollup_cells", current_cells),
                       read("rollup_members", current_members) if members else None, rules, grid)


def merge_values(m: Merged, stats_type: str) -> DataFrame:
    """(rule_id, as_of, final_value) of one merged statistic; rows follow the statistic's emptiness rule."""
    v = m.values
    if stats_type in ("count", "value_count"):
        return v.select("rule_id", "as_of", F.coalesce("n", F.lit(0)).cast("double").alias("final_value"))
    if stats_type == "sum":
        return v.where(F.col("c_total") > 0).select("rule_id", "as_of", F.col("total").alias("final_value"))
    if stats_type in ("avg", "baseline"):
        return v.where(F.col("n_total") > 0).select(
            "rule_id", "as_of", (F.col("total") / F.col("n_total")).alias("final_value"))
    if stats_type == "min":
        return v.where(F.col("n_lo") > 0).select("rule_id", "as_of", F.col("lo").alias("final_value"))
    if stats_type == "max":
        return v.where(F.col("n_hi") > 0).select("rule_id", "as_of", F.col("hi").alias("final_value"))
    if stats_type == "distinct":
        return m.distincts.select("rule_id", "as_of", F.col("distinct").cast("double").alias("final_value"))
    raise ValueError(stats_type)


def _merge(stats_type: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        inp = Inputs(spark, folder)
        m = _merged(inp, (stats_type,), hourly_grid(*MERGE_GRID), members=stats_type == "distinct")
        if stats_type == "group_count":
            return m.groups.select("rule_id", "as_of", "group_key", F.col("n").cast("double").alias("final_value"))
        return merge_values(m, stats_type)
    run.__name__ = f"merge_{stats_type}"
    run.__doc__ = f"The {stats_type} statistic merged from stored partials over each lookback, every hour."
    return run


merge_count = _merge("count")
merge_sum = _merge("sum")
merge_avg = _merge("avg")
merge_min = _merge("min")
merge_max = _merge("max")
merge_distinct = _merge("distinct")
merge_value_count = _merge("value_count")
merge_group_count = _merge("group_count")


def _baseline_pairs(inp: Inputs, current: DataFrame, cells: DataFrame) -> DataFrame:
    """Recent averages (rule_id, as_of, final_value) beside the average of the period before, from current cells."""
    history = baseline_history(cells, inp.rules.table)
    kinds = F.broadcast(inp.rules.table.where(F.col("stats_type") == "baseline").select("rule_id", "baseline_range"))
    prev_start, _ = previous_period(F.col("as_of"), F.col("baseline_range"))
    return current.join(kinds, "rule_id").withColumn("period_start", prev_start).join(
        history.select("rule_id", "period_start", "baseline_value"), ["rule_id", "period_start"]).select(
        "rule_id", "as_of", "final_value", "baseline_value")


def baseline_from_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Recent and historical averages of baseline rules, both from stored partials, every hour."""
    inp = Inputs(spark, folder)
    grid = hourly_grid(*BASELINE_GRID)
    stored = in_range(inp.table("rollup_cells"), *_grid_range(grid, BASELINE_SECONDS))
    return _baseline_pairs(inp, merge_values(_merged(inp, ("baseline",), grid), "baseline"), current_cells(stored))


def statistics(m: Merged, rules: list[dict]) -> DataFrame:
    """(rule_id, as_of, group_key, final_value) of all rules: each row takes the merged value its rule asks for."""
    of = lambda *types: [r["rule_id"] for r in rules if r["stats_type"] in types]
    value = (F.when(F.col("rule_id").isin(of("count", "value_count")), F.coalesce("n", F.lit(0)).cast("double"))
             .when(F.col("rule_id").isin(of("sum")) & (F.col("c_total") > 0), F.col("total"))
             .when(F.col("rule_id").isin(of("avg", "baseline")) & (F.col("n_total") > 0), F.col("total") / F.col("n_total"))
             .when(F.col("rule_id").isin(of("min")) & (F.col("n_lo") > 0), F.col("lo"))
             .when(F.col("rule_id").isin(of("max")) & (F.col("n_hi") > 0), F.col("hi")))
    plain = m.values.select("rule_id", "as_of", F.lit("[]").alias("group_key"), value.alias("final_value"))
    parts = [plain.where(F.col("final_value").isNotNull()),
             m.groups.where(F.col("rule_id").isin(of("group_count"))).select("rule_id", "as_of", "group_key", F.col("n").cast("double"))]
    if m.distincts is not None:
        parts.append(m.distincts.where(F.col("rule_id").isin(of("distinct"))).select(
            "rule_id", "as_of", F.lit("[]"), F.col("distinct").cast("double")))
    return reduce(DataFrame.union, parts)


def long_range(inp: Inputs, grid: Grid) -> DataFrame:
    """Every store-backed rule's statistic at every grid point, whether it fired, and its payload.

    Each table of the store is read once, and its current values are kept for all statistics.
    """
    chosen = _store_rules(inp, *STATS_TYPES)
    baselines = [r["rule_id"] for r in chosen if r["stats_type"] == "baseline"]
    longest = max([r["range_seconds"] for r in chosen] or [0])
    cells = materialize(current_cells(in_range(inp.table("rollup_cells"), *_grid_range(grid, max(longest, BASELINE_SECONDS if baselines else 0)))))
    members = materialize(current_members(in_range(inp.table("rollup_members"), *_grid_range(grid, longest))))
    stats = materialize(statistics(merge_cells(inp.spark, cells, members, chosen, grid), chosen))
    is_baseline = F.col("rule_id").isin(baselines)
    stats = stats.where(~is_baseline).withColumn("baseline_value", F.lit(None).cast("double")).unionByName(
        _baseline_pairs(inp, stats.where(is_baseline), cells).withColumn("group_key", F.lit("[]")))
    rules = F.broadcast(inp.rules.table)
    joined = stats.join(rules, "rule_id").where(is_active(F.col("status"), F.col("validation_time"), F.col("as_of")))
    fired = F.when(F.col("stats_type") == "baseline",
                   band_section(F.col("final_value"), F.col("baseline_value"), F.col("baseline_min"),
                                F.col("baseline_max")) == F.col("baseline_section")
                   ).otherwise(compare(F.col("final_value"), F.col("compare_type"), F.col("threshold")))
    fired = F.coalesce(fired, F.lit(False))
    return joined.select("rule_id", "as_of", "group_key", "final_value", "baseline_value", fired.alias("fired"),
                         F.when(fired, payload_column(F.col("as_of"))).alias("payload"))


def long_range_alerts(spark: SparkSession, folder: str, as_of: str = LONG_RANGE_AS_OF) -> DataFrame:
    """All store-backed rules evaluated at one point in time: statistics and fired alerts."""
    return long_range(Inputs(spark, folder), Grid(as_of, 3600, 1))


def long_range_series(spark: SparkSession, folder: str) -> DataFrame:
    """The long-range evaluation at every whole hour, in one job, to backtest rules."""
    return long_range(Inputs(spark, folder), hourly_grid(*SERIES_GRID))
