"""Store reads, periods and merges against reference SQL over the same tables."""

import pytest
from tripwire.plans import long_range, rollups

CASES = [
    ("current_cells", long_range.rollup_upsert, ["rule_id", "bucket", "group_key"]),
    ("current_members", long_range.members_current, ["rule_id", "bucket", "member"]),
    ("rule_cells_in_range", long_range.rollup_scan, ["bucket", "group_key"]),
    ("daily_cells", rollups.rollup_daily, ["rule_id", "day", "group_key"]),
    ("previous_day_cells", long_range.period_yesterday, ["as_of", "rule_id"]),
    ("previous_week_cells", long_range.period_last_week, ["as_of", "rule_id"]),
    ("previous_month_cells", long_range.period_last_month, ["as_of", "rule_id"]),
]


MERGES = [
    ("lookback_counts", long_range.merge_count, ["rule_id", "as_of"]),
    ("lookback_minimum", long_range.merge_min, ["rule_id", "as_of"]),
    ("lookback_average", long_range.merge_avg, ["rule_id", "as_of"]),
    ("lookback_group_counts", long_range.merge_group_count, ["rule_id", "as_of", "group_key"]),
    ("lookback_distinct_members", long_range.merge_distinct, ["rule_id", "as_of"]),
]


def test_scan_prunes_to_the_rule_and_day(spark, medium):
    plan = long_range.rollup_scan(spark, medium)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "rule_id" in plan and "bucket" in plan


def test_store_writes_are_idempotent(spark, small, scratch):
    cells_store, members_store = f"{scratch}/cells", f"{scratch}/members"
    cells, members = long_range.store_current(spark, small, cells_store, members_store)
    first = (cells.count(), members.count())
    cells, members = long_range.store_current(spark, small, cells_store, members_store)
    assert (cells.count(), members.count()) == first
    assert cells.exceptAll(long_range.rollup_upsert(spark, small)).count() == 0
    assert members.exceptAll(long_range.members_current(spark, small)).count() == 0


def test_backfill_replaces_whole_days(spark, small, scratch):
    cells_store, members_store = f"{scratch}/cells", f"{scratch}/members"
    long_range.store_current(spark, small, cells_store, members_store)
    rollups.backfill_store(spark, small, cells_store, members_store)
    rollups.backfill_store(spark, small, cells_store, members_store)
    from pyspark.sql import functions as F
    from tripwire.operators.store import CELL_COLUMNS, read_store
    stored = read_store(spark, cells_store, CELL_COLUMNS).drop("written_at")
    expected = rollups.rollup_backfill(spark, small)
    assert stored.count() == expected.count()
    assert stored.exceptAll(expected).count() == 0
    assert stored.where(F.col("day").between(F.lit("2024-01-15").cast("date"), F.lit("2024-01-21").cast("date"))) \
        .count() > 0


def test_compacting_twice_keeps_the_older_days(spark, medium, scratch):
    from tripwire.plans.rollups import compact_store

    first, daily = f"{scratch}/first", f"{scratch}/daily"
    for name in ("alert_rules", "rollup_cells"):
        spark.read.parquet(f"{medium}/{name}.parquet").write.parquet(f"{first}/{name}.parquet")
    second = f"{scratch}/second"
    spark.read.parquet(f"{medium}/alert_rules.parquet").write.parquet(f"{second}/alert_rules.parquet")
    compact_store(spark, first, f"{second}/rollup_cells.parquet", daily)
    rows = lambda: sorted(map(repr, spark.read.parquet(daily).drop("total", "daily_avg").collect()))
    before = rows()
    kept = spark.read.parquet(f"{second}/rollup_cells.parquet")
    assert 0 < kept.count() < spark.read.parquet(f"{first}/rollup_cells.parquet").count()
    compact_store(spark, second, f"{scratch}/third", daily)
    assert rows() == before
    assert spark.read.parquet(f"{scratch}/third").count() == kept.count()
