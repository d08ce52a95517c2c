"""The rule file: one JSON object per line, every field read as text, then normalized.

Rules are configuration, bounded by the size of the rule file, so the valid
rules are also brought to the driver (``RuleSet.rows``) to build one tagging
expression for all rules.  Nothing else about the events goes through the driver.

Normalization accepts the aliases found in rule files ('range' for baseline,
'prevweek' for lastweek, 'among' for middle, symbolic comparators) and rejects
a line, with a reason, instead of failing the job.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.predicates import has_boolean_connective, is_blank, mask_literals, prepare_predicate
from ..functions.text import DECIMAL_TEXT, INTEGER_TEXT
from .events import EVENT_SCHEMA

# Field names of a rule line, as they appear in the rule file.
RULE_FIELDS = [
    "id", "name", "description", "sourceEntity", "status", "validationTime", "alertType", "alertTypeId",
    "filterInfo", "timeNum", "timeUnit", "statsType", "statsField", "fieldValue", "compareType", "threshold",
    "baselineTimeRange", "baselineMin", "baselineMax", "baselineSection",
]
RULE_FILE_SCHEMA = StructType([StructField(f, StringType()) for f in RULE_FIELDS])

# Accepted statistics, units, comparators, baseline periods and band sections, with their aliases.
STATS_TYPES = ["count", "sum", "avg", "min", "max", "distinct", "value_count", "group_count", "baseline"]
STATS_ALIASES = {"range": "baseline"}
TIME_UNITS = {"sec": 1, "min": 60, "hour": 3600, "day": 86400}
COMPARATORS = {
    "eq": "eq", "=": "eq", "==": "eq",
    "ne": "ne", "!=": "ne", "<>": "ne",
    "gt": "gt", ">": "gt",
    "ge": "ge", ">=": "ge",
    "lt": "lt", "<": "lt",
    "le": "le", "<=": "le",
}
BASELINE_RANGES = {"yesterday": "yesterday", "lastweek": "lastweek", "prevweek": "lastweek", "lastmonth": "lastmonth"}
BASELINE_SECTIONS = {"left": "left", "middle": "middle", "among": "middle", "right": "right"}
# Payload shape used when a rule names none, by statistic.
DEFAULT_ALERT_TYPES = {
    "count": "EventCountAlert",
    "value_count": "ContinuousStatsAlert",
    "group_count": "GroupStatsAlert",
    "baseline": "BaselineStatsAlert",
}
OTHER_ALERT_TYPE = "ColumnStatsAlert"
VALIDATION_TIME_PATTERN = "yyyy-MM-dd HH[:mm[:ss]]"

MEASURED_STATS = ("sum", "avg", "min", "max", "baseline")

RULE_COLUMNS = [
    "rule_id", "rule_line", "name", "status", "validation_time", "alert_type", "filter_info", "time_num",
    "time_unit", "stats_type", "stats_fields", "field_value", "compare_type", "threshold", "baseline_range",
    "baseline_min", "baseline_max", "baseline_section",
]


def _map(c: Column, mapping: dict[str, str]) -> Column:
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])[c]


def _norm(c: Column) -> Column:
    return F.lower(F.trim(c))


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def _number(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def normalized_lines(raw: DataFrame) -> DataFrame:
    """Every rule line with typed, normalized fields and the first failed check (``error``), filter aside."""
    stats_raw = _norm(F.col("statsType"))
    stats = F.coalesce(_map(stats_raw, STATS_ALIASES), stats_raw)
    stats_ok = stats.isin(STATS_TYPES)
    is_baseline = stats == "baseline"
    unit = _norm(F.col("timeUnit"))
    cmp = _map(_norm(F.col("compareType")), COMPARATORS)
    brange = _map(_norm(F.col("baselineTimeRange")), BASELINE_RANGES)
    bsection = _map(_norm(F.col("baselineSection")), BASELINE_SECTIONS)
    id_text = F.trim(F.col("id"))
    rule_id = F.when(id_text.rlike(r"^[+-]?[0-9]+$"), id_text.try_cast("bigint"))
    tn_text = F.trim(F.col("timeNum"))
    time_num = F.when(tn_text.rlike(INTEGER_TEXT), tn_text.try_cast("int"))
    threshold = _number(F.col("threshold"))
    bmin = _number(F.col("baselineMin"))
    bmax = _number(F.col("baselineMax"))
    fields = F.filter(F.transform(F.split(F.coalesce(F.col("statsField"), F.lit("")), ","), lambda x: F.trim(x)),
                      lambda x: x != "")
    vt_blank = _blank(F.col("validationTime"))
    vtime = F.try_to_timestamp(F.trim(F.col("validationTime")), F.lit(VALIDATION_TIME_PATTERN))
    status = F.when(_blank(F.col("status")), F.lit("ENABLE")).otherwise(F.upper(F.trim(F.col("status"))))
    alert_type = F.when(_blank(F.col("alertType")),
                        F.coalesce(_map(stats, DEFAULT_ALERT_TYPES), F.lit(OTHER_ALERT_TYPE))
                        ).otherwise(F.trim(F.col("alertType")))
    error = (
        F.when(rule_id.isNull(), F.lit("id is not an integer"))
        .when(time_num.isNull() | (time_num <= 0), F.lit("timeNum is not a positive integer"))
        .when(~unit.isin(list(TIME_UNITS)) | unit.isNull(), F.lit("unknown timeUnit"))
        .when(~stats_ok | stats.isNull(), F.lit("unknown or blank statsType"))
        .when(~is_baseline & cmp.isNull(), F.lit("unknown compareType"))
        .when(~is_baseline & threshold.isNull(), F.lit("threshold is not a number"))
        .when(is_baseline & brange.isNull(), F.lit("unknown baselineTimeRange"))
        .when(is_baseline & bsection.isNull(), F.lit("unknown baselineSection"))
        .when(is_baseline & (bmin.isNull() | bmax.isNull()), F.lit("band multipliers are not numbers"))
        .when((stats != "count") & (F.size(fields) == 0), F.lit("statsField is empty"))
        .when((stats == "value_count") & F.col("fieldValue").isNull(), F.lit("fieldValue is missing"))
        .when(~vt_blank & vtime.isNull(), F.lit("validationTime cannot be parsed"))
    )
    return raw.select(
        F.col("rule_line").cast("bigint").alias("rule_line"),
        F.col("id").alias("id_text"),
        rule_id.alias("rule_id"),
        F.col("name"),
        status.alias("status"),
        vtime.alias("validation_time"),
        alert_type.alias("alert_type"),
        F.when(_blank(F.col("filterInfo")), F.lit("1=1")).otherwise(F.col("filterInfo")).alias("filter_info"),
        time_num.alias("time_num"),
        unit.alias("time_unit"),
        stats.alias("stats_type"),
        F.when(stats != "count", F.to_json(fields)).alias("stats_fields"),
        F.when(stats == "value_count", F.col("fieldValue")).alias("field_value"),
        F.when(~is_baseline, cmp).alias("compare_type"),
        F.when(~is_baseline, threshold).alias("threshold"),
        F.when(is_baseline, brange).alias("baseline_range"),
        F.when(is_baseline, bmin).alias("baseline_min"),
        F.when(is_baseline, bmax).alias("baseline_max"),
        F.when(is_baseline, bsection).alias("baseline_section"),
        error.alias("error"),
    )


def filter_error(spark: SparkSession, text: str | None, probe: DataFrame | None = None) -> str | None:
    """Why a filter cannot be used (None when Spark analyzes it as a boolean predicate)."""
    if is_blank(text):
        return None
    probe = probe if probe is not None else spark.createDataFrame([], EVENT_SCHEMA)
    try:
        probe.where(F.expr(prepare_predicate(text, EVENT_SCHEMA))).schema
    except Exception as exc:  # any analysis failure rejects the rule, never the job
        return f"filter is not a valid predicate: {str(exc).strip() or type(exc).__name__}"
    return None


def _conditions(text: str) -> list[list[str]]:
    """The conditions that AND, OR and NOT combine; a row may skip some when the whole filter is evaluated.

    Each comes in several forms, with fewer and fewer of the closing parentheses that may belong to the whole.
    """
    found, start = [], 0
    for m in [*re.finditer(r"(?i)\b(?:AND|OR|NOT)\b", mask_literals(text)), None]:
        forms = [text[start:m.start() if m else len(text)].strip().lstrip("( ")]
        while forms[-1].endswith(")"):
            forms.append(forms[-1][:-1].rstrip())
        found.append(forms)
        start = m.end() if m else start
    return found


def run_error(spark: SparkSession, texts: list[str]) -> dict[str, str]:
    """Filters that Spark accepts but that fail when a row meets them, with the reason.

    They are tried on a row with a value in every field: all together, and one by one only if that fails.
    """
    when = datetime(2024, 1, 1, tzinfo=timezone.utc)
    values = {"string": "1", "double": 1.0, "bigint": 1, "timestamp": when}
    row = spark.createDataFrame([tuple(values[f.dataType.simpleString()] for f in EVENT_SCHEMA.fields)], EVENT_SCHEMA)

    def analyzed(forms: list[str]) -> list[Column]:
        for text in forms:
            condition = F.expr(prepare_predicate(text, EVENT_SCHEMA))
            try:
                row.select(condition).schema
            except Exception:  # no condition by itself, such as half of a BETWEEN
                continue
            return [condition]
        return []

    parts = {text: [c for forms in [[text], *(_conditions(text) if has_boolean_connective(text) else [])] for c in analyzed(forms)]
             for text in texts if not is_blank(text)}

    def error(conditions: list[Column]) -> str | None:
        try:
            row.select([c.alias(f"c{k}") for k, c in enumerate(conditions)]).collect()
        except Exception as exc:  # whatever a filter raises rejects its rule, never the job
            return f"filter fails: {str(exc).strip().splitlines()[0]}"
        return None

    if error([c for own in parts.values() for c in own]) is None:
        return {}
    return {text: found for text, own in parts.items() if (found := error(own))}


@dataclass
class RuleSet:
    """Valid rules as a DataFrame plus, since the rule file is small, as driver-side rows."""

    table: DataFrame
    rejects: DataFrame
    rows: list[dict]

    def of_type(self, *types: str) -> list[dict]:
        return [r for r in self.rows if r["stats_type"] in types]


def load_rules(spark: SparkSession, raw: DataFrame) -> RuleSet:
    """Normalize, validate and de-duplicate the rule lines (the latest valid line of an id wins)."""
    lines = normalized_lines(raw)
    candidates = [r.asDict() for r in lines.where(F.col("error").isNull()).select("rule_line", "filter_info").collect()]
    probe = spark.createDataFrame([], EVENT_SCHEMA)
    errors = {text: filter_error(spark, text, probe) for text in {r["filter_info"] for r in candidates}}
    errors |= run_error(spark, [text for text, found in errors.items() if not found])
    bad = [(r["rule_line"], errors[r["filter_info"]]) for r in candidates if errors[r["filter_info"]]]
    bad_df = spark.createDataFrame(bad, "rule_line bigint, filter_error string")
    checked = (
        lines.join(bad_df, "rule_line", "left")
        .withColumn("error", F.coalesce("error", "filter_error"))
        .drop("filter_error")
    )
    valid = checked.where(F.col("error").isNull())
    latest = valid.groupBy("rule_id").agg(F.max("rule_line").alias("_winner"))
    ranked = checked.join(latest, "rule_id", "left")
    table = ranked.where(F.col("error").isNull() & (F.col("rule_line") == F.col("_winner"))).select(*RULE_COLUMNS)
    rejects = ranked.where(F.col("error").isNotNull() | (F.col("rule_line") != F.col("_winner"))).select(
        "rule_line",
        F.col("id_text").alias("id"),
        "name",
        F.when(F.col("error").isNull(), F.lit("duplicate_id")).otherwise(F.lit("invalid")).alias("reason"),
        F.coalesce(F.col("error"), F.concat(F.lit("id is redefined on line "), F.col("_winner").cast("string")))
        .alias("error"),
    )
    # The rules are configuration; keep them as a local table so later plans do not re-run validation.
    collected = table.collect()
    local = spark.createDataFrame(collected, table.schema)
    rows = []
    for r in collected:
        row = r.asDict()
        row["range_seconds"] = row["time_num"] * TIME_UNITS[row["time_unit"]]
        row["fields"] = json.loads(row["stats_fields"]) if row["stats_fields"] else []
        rows.append(row)
    return RuleSet(table=local, rejects=rejects, rows=sorted(rows, key=lambda r: r["rule_id"]))


def rule_table(spark: SparkSession, raw: DataFrame) -> DataFrame:
    return load_rules(spark, raw).table


def rule_rejects(spark: SparkSession, raw: DataFrame) -> DataFrame:
    return load_rules(spark, raw).rejects
