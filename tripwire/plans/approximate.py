"""Approximate distinct counts for high-volume streams and long lookbacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.merges import as_of_column, grid_table, hourly_grid
from ..operators.sketches import LG_K, window_sketches
from ..operators.stats import window_stats
from ..operators.store import current_members
from ..operators.windows import window_bounds
from .inputs import Inputs
from .long_range import MERGE_GRID, STORE_UNITS

def _counted() -> Column:
    """Sketches skip empty text, which is a value like any other here; a constant in front makes it count."""
    return F.concat(F.lit("="), "member")


def stat_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct counts per distinct rule and spine window, estimated from per-slot sketches."""
    inp = Inputs(spark, folder)
    rules = inp.rules_of("distinct")
    ws = window_stats(spark, inp.events, rules)
    grid = F.broadcast(ws.grid.select("rule_id", "_W"))
    slots = ws.partials.where(F.col("rule_id").isNotNull() & F.col("member").isNotNull()).groupBy(
        "rule_id", F.col("_slot").alias("_u")).agg(F.hll_sketch_agg(_counted(), LG_K).alias("sk")).join(grid, "rule_id")
    est = window_sketches(slots, ws.spine, ["rule_id"])
    spine = ws.spine.join(est.select("rule_id", "_k", "estimate"), ["rule_id", "_k"], "left")
    return spine.select("rule_id", *window_bounds(), F.coalesce("estimate", F.lit(0.0)).alias("final_value"))


def merge_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct counts over each lookback, every hour, from per-minute sketches of the stored members."""
    inp = Inputs(spark, folder)
    rules = [r for r in inp.rules_of("distinct") if r["time_unit"] in STORE_UNITS]
    g = F.broadcast(grid_table(spark, rules, hourly_grid(*MERGE_GRID)))
    members = current_members(inp.table("rollup_members")).join(g, "rule_id")
    slots = members.groupBy("rule_id", "_W", (F.unix_millis("bucket") - F.col("_off")).alias("_u")).agg(
        F.hll_sketch_agg(_counted(), LG_K).alias("sk"))
    queries = g.select("rule_id", "_W", "_L", F.explode(F.sequence("_kmin", "_kmax")).alias("_k"))
    est = window_sketches(slots, queries, ["rule_id"])
    out = queries.join(est.select("rule_id", "_k", "estimate"), ["rule_id", "_k"], "left").join(
        g.select("rule_id", "_t0"), "rule_id")
    return out.select("rule_id", as_of_column(), F.coalesce("estimate", F.lit(0.0)).alias("final_value"))
