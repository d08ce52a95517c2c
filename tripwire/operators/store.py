"""The rollup store: minute cells and distinct members, written repeatedly, read as current values.

Writes are appended with a ``written_at`` time; the latest write of a cell is
its value.  Readers resolve this with one aggregation (``max_by``), which
combines map-side, so a cell rewritten many times costs no more than its writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["rule_id", "bucket", "group_key"]
CELL_COLUMNS = ["rule_id", "bucket", "group_key", "n", "total", "lo", "hi", "day", "written_at"]
MEMBER_COLUMNS = ["rule_id", "bucket", "member", "day"]


def current_cells(cells: DataFrame) -> DataFrame:
    """One row per (rule_id, bucket, group_key): the columns of its latest write."""
    latest = cells.groupBy(*CELL_KEY).agg(
        F.max_by(F.struct("n", "total", "lo", "hi", "day", "written_at"), "written_at").alias("_c"))
    return latest.select(*CELL_KEY, "_c.n", "_c.total", "_c.lo", "_c.hi", "_c.day", "_c.written_at")


def current_members(members: DataFrame) -> DataFrame:
    """One row per (rule_id, bucket, member); repeated writes collapse."""
    return members.select(*MEMBER_COLUMNS).dropDuplicates(["rule_id", "bucket", "member"])


def in_range(table: DataFrame, start, stop) -> DataFrame:
    """Stored rows with ``start <= bucket < stop``, before their latest write is resolved.

    The ``day`` predicate lets a store partitioned by day skip whole partitions, and both
    predicates reach the Parquet scan.
    """
    start_ts, stop_ts = F.lit(start).cast("timestamp"), F.lit(stop).cast("timestamp")
    return table.where((F.col("day") >= F.to_date(start_ts)) & (F.col("day") <= F.to_date(stop_ts))
                       & (F.col("bucket") >= start_ts) & (F.col("bucket") < stop_ts))


def scan_cells(cells: DataFrame, rule_id: int, start, stop) -> DataFrame:
    """One rule's current cells with ``start <= bucket < stop``."""
    return current_cells(in_range(cells, start, stop).where(F.col("rule_id") == rule_id)).select(*CELL_COLUMNS)


def gathered(df: DataFrame) -> DataFrame:
    """Rows of a (day, rule) partition brought together, so each gets few files; Spark splits the large ones."""
    return df.hint("rebalance", F.col("day"), F.col("rule_id"))


def write_store(df: DataFrame, path: str) -> None:
    """Write cells or members partitioned by day and rule, replacing the (day, rule) partitions written.

    Dynamic partition overwrite makes the write idempotent: writing the same rows twice
    leaves one copy, and partitions not present in ``df`` are untouched.
    """
    (gathered(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "rule_id").parquet(path))


def read_store(spark, path: str, columns: list[str]) -> DataFrame:
    """Read a store written by ``write_store``; partition columns come back with their stored types."""
    df = spark.read.parquet(path)
    return df.withColumn("rule_id", F.col("rule_id").cast("bigint")).withColumn("day", F.col("day").cast("date")) \
        .select(*columns)
