"""Conditions and payloads: fixed thresholds, baseline bands, activity and the JSON alert message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import number_text

# Comparator names and the symbols alert payloads show for them.
SYMBOLS = {"eq": "==", "ne": "!=", "gt": ">", "ge": ">=", "lt": "<", "le": "<="}


def alert_key(*cols: str) -> Column:
    """Stable key of an alert, equal for equal identifying columns."""
    return F.sha2(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("\\u0000")) for c in cols]), 256)


def compare(value: Column, op: Column, threshold: Column) -> Column:
    return (F.when(op == "eq", value == threshold)
            .when(op == "ne", value != threshold)
            .when(op == "gt", value > threshold)
            .when(op == "ge", value >= threshold)
            .when(op == "lt", value < threshold)
            .when(op == "le", value <= threshold))


def band_section(value: Column, baseline: Column, lo_mult: Column, hi_mult: Column) -> Column:
    """Section of the band a value falls in; multipliers are factors, applied literally."""
    lo, hi = lo_mult * baseline, hi_mult * baseline
    return (F.when(value < lo, F.lit("left"))
            .when((value >= lo) & (value <= hi), F.lit("middle"))
            .when(value > hi, F.lit("right")))


def with_rules(stats: DataFrame, rules: DataFrame) -> DataFrame:
    return stats.join(F.broadcast(rules), "rule_id")


def threshold_hits(stats: DataFrame, rules: DataFrame) -> DataFrame:
    """Statistic rows whose value meets their rule's threshold."""
    r = rules.select("rule_id", "compare_type", "threshold")
    return with_rules(stats, r).where(compare(F.col("final_value"), F.col("compare_type"), F.col("threshold"))) \
        .drop("compare_type", "threshold")


def band_hits(pairs: DataFrame, rules: DataFrame) -> DataFrame:
    """Baseline pairs whose value lies in the rule's chosen section of the band."""
    r = rules.select("rule_id", "baseline_min", "baseline_max", "baseline_section")
    section = band_section(F.col("final_value"), F.col("baseline_value"), F.col("baseline_min"),
                           F.col("baseline_max"))
    return with_rules(pairs, r).withColumn("section", section).where(
        F.col("section") == F.col("baseline_section")).drop("baseline_min", "baseline_max", "baseline_section")


def is_active(status: Column, validation_time: Column, at: Column) -> Column:
    """A rule is in force unless disabled, from its validation time on (none means always)."""
    return (F.coalesce(status, F.lit("ENABLE")) != "DISABLE") & (validation_time.isNull() | (validation_time <= at))


def active_only(stats: DataFrame, rules: DataFrame, at_col: str) -> DataFrame:
    r = F.broadcast(rules.select("rule_id", "status", "validation_time"))
    return stats.join(r, "rule_id").where(is_active(F.col("status"), F.col("validation_time"), F.col(at_col))) \
        .drop("status", "validation_time")


def _fmt_time(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")


def rule_texts() -> Column:
    """What all alert messages of a rule have in common, from the rule's columns."""
    t = F.col("alert_type")
    fields = F.array_join(F.from_json(F.col("stats_fields"), "array<string>"), ",")
    sym = F.create_map(*[x for k, v in SYMBOLS.items() for x in (F.lit(k), F.lit(v))])[F.col("compare_type")]
    is_base = t == "BaselineStatsAlert"
    return F.struct(
        F.col("name").alias("name"),
        _fmt_time(F.col("validation_time")).alias("validationTime"),
        F.concat(F.col("time_num").cast("string"), F.col("time_unit")).alias("timeLimit"),
        F.when(~is_base, F.concat(sym, number_text(F.col("threshold")))).alias("threshold"),
        F.when(t.isin("ColumnStatsAlert", "ContinuousStatsAlert", "GroupStatsAlert", "BaselineStatsAlert"), fields)
        .alias("statsField"),
        F.when(t == "ColumnStatsAlert", F.col("stats_type")).alias("statsType"),
        F.when(t == "ContinuousStatsAlert", F.col("field_value")).alias("fieldValue"),
        F.when(is_base, F.col("baseline_range")).alias("baselineTimeRange"),
        F.when(is_base, number_text(F.col("baseline_min"))).alias("baselineMin"),
        F.when(is_base, number_text(F.col("baseline_max"))).alias("baselineMax"),
        F.when(is_base, F.col("baseline_section")).alias("baselineSection"),
    )


def payload_column(alert_time: Column, texts: Column | None = None) -> Column:
    """JSON message of an alert; expects alert_type, final_value, baseline_value and group_key.

    ``texts``: the rule's ``rule_texts``, by default made from the rule's columns, which then stand beside.
    ``to_json`` leaves out null fields, so keys without a value are omitted.
    """
    texts = rule_texts() if texts is None else texts
    t = F.col("alert_type")
    groups = F.array_join(F.from_json(F.col("group_key"), "array<string>"), ",", "null")
    own = {"alertTime": _fmt_time(alert_time), "finalValue": number_text(F.col("final_value")),
           "groupField": F.when(t == "GroupStatsAlert", groups),
           "baselineValue": F.when(t == "BaselineStatsAlert", number_text(F.col("baseline_value")))}
    names = ["name", "alertTime", "validationTime", "timeLimit", "finalValue", "threshold", "statsField", "statsType", "fieldValue",
             "groupField", "baselineValue", "baselineTimeRange", "baselineMin", "baselineMax", "baselineSection"]
    return F.to_json(F.struct(*[(own[n] if n in own else texts[n]).alias(n) for n in names]))


def with_payload(alerts: DataFrame, rules: DataFrame, time_col: str) -> DataFrame:
    """Add ``alert_type`` and ``payload`` to alert rows (which need final_value, group_key, baseline_value)."""
    r = F.broadcast(rules.select("rule_id", "alert_type", rule_texts().alias("_texts")))
    cols = alerts.columns
    if "baseline_value" not in cols:
        alerts = alerts.withColumn("baseline_value", F.lit(None).cast("double"))
    if "group_key" not in cols:
        alerts = alerts.withColumn("group_key", F.lit("[]"))
    joined = alerts.join(r, "rule_id")
    return joined.select(*alerts.columns, "alert_type", payload_column(F.col(time_col), F.col("_texts")).alias("payload"))
