"""Baselines: historical averages per calendar period, paired with live window averages.

History is read from the rollup store, never from raw events: each baseline
rule's current cells are summed per day, Monday-based week or month, and the
average is ``sum(total) / sum(n)`` over all measures, not an average of minute
averages.  The history table holds one row per rule and period, so it stays
small whatever the event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import period_start, previous_period, shift_period


def baseline_history(current: DataFrame, rules: DataFrame) -> DataFrame:
    """(rule_id, period_start, period_end, baseline_value) for each baseline rule and period."""
    baseline_rules = rules.where(F.col("stats_type") == "baseline").select("rule_id", "baseline_range")
    cells = current.where(F.col("total").isNotNull()).join(F.broadcast(baseline_rules), "rule_id")
    start = period_start(F.col("bucket"), F.col("baseline_range"))
    per = cells.groupBy("rule_id", "baseline_range", start.alias("period_start")).agg(
        F.sum("n").alias("_n"), F.sum("total").alias("_total"))
    return per.where(F.col("_n") > 0).select(
        "rule_id", "period_start",
        shift_period(F.col("period_start"), F.col("baseline_range"), 1).alias("period_end"),
        (F.col("_total") / F.col("_n")).alias("baseline_value"))


def pair_with_history(averages: DataFrame, history: DataFrame, rules: DataFrame, time_col: str) -> DataFrame:
    """Attach the history of the period before ``time_col``'s period; rows without history drop out."""
    kinds = F.broadcast(rules.where(F.col("stats_type") == "baseline").select("rule_id", "baseline_range"))
    prev_start, _ = previous_period(F.col(time_col), F.col("baseline_range"))
    keyed = averages.join(kinds, "rule_id").withColumn("period_start", prev_start)
    return keyed.join(history.select("rule_id", "period_start", "baseline_value"), ["rule_id", "period_start"]) \
        .drop("period_start", "baseline_range")
