"""A register of landed files: what each contributed, and which lines are missing, repeated or undecodable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.events import clean_line, parse_payload
from .jobs import Paths, run
from .sources import landed_stream

ENTRIES = "file_name string, line_no int, digest string, blank boolean, reason string, event_ts timestamp, rejected string"


def register_entries(lines: DataFrame) -> DataFrame:
    """One narrow row per landed line; only a line that is no event keeps its text, as ``rejected``."""
    kept = lines.select("file_name", "line_no", F.sha2("line", 256).alias("digest"), clean_line(F.col("line")).alias("line"))
    blank = ~F.coalesce(F.col("line").rlike(r"\S"), F.lit(False))
    reason = F.when(~blank, F.col("_reason"))
    return parse_payload(kept, "line").select(
        "file_name", "line_no", "digest", blank.alias("blank"), reason.alias("reason"),
        F.when(F.col("_reason").isNull(), F.timestamp_millis("_ct_ms")).alias("event_ts"),
        F.when(reason.isNotNull(), F.col("line")).alias("rejected"))


def file_register(entries: DataFrame) -> DataFrame:
    """One row per file.  Copies of a line count as repeated, and once in all other columns.

    Lines are combined by content, then by number, then by file, so a file with most of all lines is spread over tasks.
    """
    count = lambda condition: F.sum(F.when(condition, 1).otherwise(0))
    alike = entries.groupBy("file_name", "line_no", "digest").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("blank", "reason", "event_ts")])
    numbered = alike.groupBy("file_name", "line_no").agg(
        count(~F.col("blank")).alias("lines"), count(F.col("blank")).alias("blank_lines"), F.sum(F.col("copies") - 1).alias("repeated_lines"),
        count(F.col("event_ts").isNotNull()).alias("events"), count(F.col("reason").isNotNull()).alias("rejects"),
        F.min("event_ts").alias("first_event"), F.max("event_ts").alias("last_event"))
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("lines", "blank_lines", "repeated_lines", "events", "rejects")]
    files = numbered.groupBy("file_name").agg(
        *sums, F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"),
        (F.greatest(F.coalesce(F.max("line_no"), F.lit(0)), F.lit(0)) - count(F.col("line_no") >= 1)).cast("bigint").alias("missing_lines"))
    return files.select("file_name", "lines", "blank_lines", "repeated_lines", "missing_lines", "events", "rejects", "first_event", "last_event")


def landed_file_register(spark: SparkSession, folder: str, paths: Paths | None = None, max_files: int | None = None) -> DataFrame:
    """Keep a register of landed files, to notice incomplete, repeated and undecodable ones.

    The stream appends an entry for each line to a table and keeps no state but the files it has read.
    """
    paths = paths or Paths.fresh(spark, "landed_file_register")
    run(register_entries(landed_stream(spark, folder, max_files)).writeStream.format("parquet").option("path", paths.output), paths.checkpoint)
    return file_register(spark.read.schema(ENTRIES).parquet(paths.output))


def quarantined_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """The lines of registered files that are no events, each once, with file, line number and reason."""
    entries = spark.read.schema(ENTRIES).parquet(paths.output).where(F.col("reason").isNotNull())
    return entries.select("file_name", "line_no", "reason", F.col("rejected").alias("line")).distinct()
