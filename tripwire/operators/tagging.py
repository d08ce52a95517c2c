"""Tag events with every rule they match, in one pass over the events.

Each valid rule becomes a ``when(filter, struct(...))`` element of one array;
``inline`` of the non-null elements yields one row per (rule, event).  All
filters are compiled by Spark into the same generated code, so the number of
scans does not grow with the number of rules.  Each tag also carries the
rule-specific projections a statistic needs: the measure, the text form of
the counted field and the group key.

Besides rule tags, *spine tags* (one per slot width, without rule or filter)
mark every decoded event, so the windows that hold any event can be derived
from the same aggregation as the statistics.
"""

from __future__ import annotations

from functools import reduce
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.predicates import prepare_predicate
from ..functions.text import json_text_array, measure_of, text_form
from ..sources.rules import MEASURED_STATS

MINUTE_MS = 60_000


def find_field(schema: StructType, name: str):
    """The event column named ``name``, ignoring case, or None when the events lack it."""
    for f in schema.fields:
        if f.name.lower() == name.lower():
            return f
    return None


def measure_column(schema: StructType, rule: dict) -> Column:
    if rule["stats_type"] not in MEASURED_STATS or not rule["fields"]:
        return F.lit(None).cast("double")
    f = find_field(schema, rule["fields"][0])
    return measure_of(F.col(f.name), f.dataType) if f else F.lit(None).cast("double")


def member_column(schema: StructType, rule: dict) -> Column:
    """Text form of the counted field, for distinct and value-count rules."""
    if rule["stats_type"] not in ("distinct", "value_count") or not rule["fields"]:
        return F.lit(None).cast("string")
    f = find_field(schema, rule["fields"][0])
    return text_form(F.col(f.name), f.dataType) if f else F.lit(None).cast("string")


def group_column(schema: StructType, rule: dict) -> Column:
    if rule["stats_type"] != "group_count":
        return F.lit("[]")
    parts = []
    for name in rule["fields"]:
        f = find_field(schema, name)
        parts.append(text_form(F.col(f.name), f.dataType) if f else F.lit(None).cast("string"))
    return json_text_array(parts)


#: Rules whose filters are evaluated in one pass over the events.
RULES_AT_ONCE = 250


def window_geometry(range_ms: int, slide_ms: int | None = None) -> tuple[int, int, int]:
    """(size, slide, slot) of a rule's windows: the slide is one minute, or the range when shorter."""
    slide = slide_ms if slide_ms is not None else (MINUTE_MS if range_ms >= MINUTE_MS else range_ms)
    return range_ms, slide, gcd(range_ms, slide)


def rule_predicate(schema: StructType, rule: dict) -> Column:
    return F.coalesce(F.expr(prepare_predicate(rule["filter_info"], schema)), F.lit(False))


def _tag(rule_id, slot_ms, member, matched, measure, group_key) -> Column:
    return F.struct(
        F.lit(rule_id).cast("bigint").alias("rule_id"),
        F.lit(slot_ms).cast("bigint").alias("slot_ms"),
        member.alias("member"),
        matched.alias("matched"),
        measure.alias("measure"),
        group_key.alias("group_key"),
    )


def tag_column(schema: StructType, rules: list[dict], spine_slots: list[int] | None = None,
               slot_ms: dict | None = None) -> Column:
    """Array with a tag for each rule, null where its filter drops the event, and one per slot width of the spine."""
    elements = []
    for r in rules:
        member = member_column(schema, r)
        matched = (member == F.lit(r["field_value"])) if r["stats_type"] == "value_count" else F.lit(None)
        slot = (slot_ms or {}).get(r["rule_id"]) or window_geometry(r["range_seconds"] * 1000)[2]
        kept_member = member if r["stats_type"] == "distinct" else F.lit(None).cast("string")
        elements.append(F.when(rule_predicate(schema, r), _tag(
            r["rule_id"], slot, kept_member, F.coalesce(matched.cast("boolean"), F.lit(False)),
            measure_column(schema, r), group_column(schema, r))))
    for slot in spine_slots or []:
        elements.append(_tag(None, slot, F.lit(None).cast("string"), F.lit(False),
                             F.lit(None).cast("double"), F.lit("[]")))
    if not elements:
        return F.array().cast("array<struct<rule_id:bigint,slot_ms:bigint,member:string,"
                              "matched:boolean,measure:double,group_key:string>>")
    return F.array(*elements)


def tag_events(events: DataFrame, rules: list[dict], keep: tuple[str, ...] = ("msg_id", "event_ts"),
               spine_slots: list[int] | None = None, slot_ms: dict | None = None) -> DataFrame:
    """One row per (tag, event): the event's kept columns plus the tag's fields.

    Rules are compiled a chunk at a time, so a rule file of any length keeps the generated code small.
    """
    chunks = [rules[k:k + RULES_AT_ONCE] for k in range(0, len(rules), RULES_AT_ONCE)] or [[]]
    tagged = [events.select(*keep, F.inline(tag_column(events.schema, own, None if k else spine_slots, slot_ms)))
              for k, own in enumerate(chunks)]
    return reduce(DataFrame.union, tagged).where(F.col("slot_ms").isNotNull())


def matching_pairs(events: DataFrame, rules: list[dict]) -> DataFrame:
    """(rule_id, msg_id) for every event a rule's filter keeps."""
    return tag_events(events, rules, keep=("msg_id",)).select("rule_id", "msg_id")
