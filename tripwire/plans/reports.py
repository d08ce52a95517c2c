"""Operational reports: late arrivals, silent rules and stage-by-stage counts."""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.alerts import compare, is_active
from ..operators.merges import hourly_grid
from ..operators.tagging import tag_events
from ..operators.windows import window_values
from .inputs import Inputs

SILENCE_GRID = ("2024-01-01 01:00:00", "2024-03-31 23:00:00")
LATENESS_SECONDS = 60


def late_event_report(spark: SparkSession, folder: str, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Per event hour: events, late arrivals (after their minute closed plus the lateness), future-dated ones."""
    ev = Inputs(spark, folder).events
    closes = F.date_trunc("minute", "event_ts") + F.make_dt_interval(secs=F.lit(60 + lateness_seconds))
    delay = (F.unix_millis("ingest_ts") - F.unix_millis("event_ts")) / 1000.0
    return ev.groupBy(F.date_trunc("hour", "event_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("ingest_ts") >= closes).alias("late_events"),
        F.count_if(F.col("event_ts") > F.col("ingest_ts")).alias("future_events"),
        F.max(delay).cast("double").alias("max_delay_seconds"))


def silence_alerts(spark: SparkSession, folder: str, first: str = SILENCE_GRID[0],
                   last: str = SILENCE_GRID[1]) -> DataFrame:
    """Rules whose statistic is zero over ``[as_of - R, as_of)`` and whose condition holds for zero.

    Check times form an hourly grid, including hours without any event: every
    (rule, check time) is a query of the window engine, not a window found in the data.
    """
    inp = Inputs(spark, folder)
    rules = inp.rules_of("count", "distinct", "value_count")
    grid = hourly_grid(first, last)
    t0 = spark.range(1).select(F.unix_millis(F.lit(first).cast("timestamp")).alias("t")).first()["t"]
    step = grid.step_seconds * 1000
    geo = spark.createDataFrame(
        [(r["rule_id"], r["range_seconds"] * 1000, step, t0 - r["range_seconds"] * 1000, grid.count - 1,
          gcd(r["range_seconds"] * 1000, step)) for r in rules],
        "rule_id bigint, _W bigint, _L bigint, _off bigint, _kmax bigint, _slot bigint")
    # Events are summed up per slot, the longest stretch that divides all windows of a rule.
    gb = F.broadcast(geo)
    tagged = tag_events(inp.events, rules, keep=("event_ts",), slot_ms={r["rule_id"]: 1000 for r in rules})
    # Distinct rules see nothing when no counted value is present; value-count rules when nothing matches.
    kinds = {r["rule_id"]: r["stats_type"] for r in rules}
    kind = F.create_map(*[x for k, v in kinds.items() for x in (F.lit(k), F.lit(v))])[F.col("rule_id")]
    seen = (F.when(kind == "count", F.lit(1))
            .when(kind == "value_count", F.col("matched").cast("int"))
            .otherwise(F.when(F.col("member").isNotNull(), 1).otherwise(0)))
    shifted = tagged.join(gb, "rule_id").select(
        "rule_id", "_W", (F.floor((F.unix_millis("event_ts") - F.col("_off")) / F.col("_slot")) * F.col("_slot")).alias("_u"),
        seen.alias("seen"))
    slots = shifted.groupBy("rule_id", "_W", "_u").agg(F.sum("seen").alias("seen"))
    queries = gb.select("rule_id", "_W", "_L", F.explode(F.sequence(F.lit(0).cast("bigint"), "_kmax")).alias("_k"))
    counted = window_values(slots, queries, ["rule_id"], {"seen": "sum"})
    r = F.broadcast(inp.rules.table.select("rule_id", "compare_type", "threshold", "status", "validation_time"))
    as_of = F.timestamp_millis(F.lit(t0) + F.col("_k") * F.col("_L"))
    quiet = counted.where(F.coalesce("seen", F.lit(0)) == 0).select("rule_id", as_of.alias("as_of")).join(r, "rule_id")
    zero = F.lit(0.0)
    fires = compare(zero, F.col("compare_type"), F.col("threshold")) & is_active(
        F.col("status"), F.col("validation_time"), F.col("as_of"))
    return quiet.where(F.coalesce(fires, F.lit(False))).select("rule_id", "as_of", zero.alias("final_value"))
