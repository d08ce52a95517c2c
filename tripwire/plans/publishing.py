"""Publishing alerts as keyed JSON messages, de-duplicating at-least-once feeds, and reloading rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.alerts import alert_key
from .inputs import Inputs
from .long_range import long_range_alerts


def keyed_batch_alerts(long_range: DataFrame) -> DataFrame:
    """(alert_key, value) of the fired rows of a long-range evaluation; equal keys for equal alerts."""
    fired = long_range.where(F.col("fired"))
    return fired.select(alert_key("rule_id", "as_of", "group_key").alias("alert_key"), F.col("payload").alias("value"))


def alert_sink_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The fired alerts of a batch evaluation as keyed JSON messages."""
    return keyed_batch_alerts(long_range_alerts(spark, folder))


def publish(messages: DataFrame, target: str, kafka_servers: str | None = None, topic: str | None = None) -> None:
    """Write (alert_key, value) messages to a Kafka topic, or else as JSON lines into ``target``."""
    if kafka_servers and topic:
        messages.select(F.col("alert_key").alias("key"), "value").write.format("kafka") \
            .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save()
    else:
        messages.write.mode("append").json(target)


def dedupe_alerts(feed: DataFrame) -> DataFrame:
    """One message per alert key from a feed that may repeat messages (at-least-once delivery)."""
    return feed.groupBy("alert_key").agg(F.min("value").alias("value"))


def rule_fingerprint() -> F.Column:
    cols = ["filter_info", "time_num", "time_unit", "stats_type", "stats_fields", "field_value", "compare_type",
            "threshold", "baseline_range", "baseline_min", "baseline_max", "baseline_section", "status",
            "validation_time", "alert_type", "name"]
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def rule_reload(spark: SparkSession, folder: str) -> DataFrame:
    """What a restart with the edited rule file does per rule id: keep its state, or reset it.

    The first valid line of an id is the version the running job loaded, the last valid
    line the edit it reloads.  A rule whose statistic-defining fields changed gets its
    history reset (a new id or a backfill); unchanged rules keep their state.
    """
    from ..sources.rules import normalized_lines

    inp = Inputs(spark, folder)
    lines = normalized_lines(inp.table("alert_rules")).where(F.col("error").isNull())
    versions = lines.withColumn("fp", rule_fingerprint()).groupBy("rule_id").agg(
        F.min_by(F.struct("rule_line", "fp"), "rule_line").alias("old"),
        F.max_by(F.struct("rule_line", "fp"), "rule_line").alias("new"))
    valid = inp.rules.table.select("rule_id")
    return versions.join(valid, "rule_id").select(
        "rule_id", F.col("old.rule_line").alias("loaded_line"), F.col("new.rule_line").alias("reloaded_line"),
        (F.col("old.fp") != F.col("new.fp")).alias("changed"),
        F.when(F.col("old.fp") != F.col("new.fp"), F.lit("reset_state")).otherwise(F.lit("keep_state"))
        .alias("action"))
