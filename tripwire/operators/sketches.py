"""Approximate distinct counts from small mergeable sketches (HyperLogLog, Apache DataSketches).

Each (rule, slot) keeps one sketch of its members; windows union the sketches
of their slots with the same block decomposition as the exact path, so a
window costs a few sketch unions instead of a member list.  Sketch unions are
insensitive to how members spread over slots and to repeated writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .windows import placed

LG_K = 14  # about 0.8% relative standard error


def window_sketches(slots: DataFrame, queries: DataFrame, keys: list[str]) -> DataFrame:
    """Union of slot sketches (column ``sk``) over each queried window; ``estimate`` is 0 when empty."""
    rows = placed(slots.select(*keys, "_W", "_u", "sk"), queries, keys, ["sk"])
    part = keys + ["_W", "_blk"]
    tail = Window.partitionBy(*part).orderBy(F.col("_p").desc(), F.col("_q").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    head = Window.partitionBy(*part).orderBy(F.col("_p").asc(), F.col("_q").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    own, nxt = F.hll_union_agg("own_sk", True).over(tail), F.hll_union_agg("next_sk", True).over(head)
    both = F.when(own.isNull(), nxt).when(nxt.isNull(), own).otherwise(F.hll_union(own, nxt, True))
    answered = rows.select(*keys, "_W", "_L", "_k", "_q", both.alias("sk")).where(F.col("_q") == 1).drop("_q")
    return answered.withColumn("estimate", F.coalesce(F.hll_sketch_estimate("sk"), F.lit(0)).cast("double"))
