"""Builders of small inputs for tests: rule lines, raw records and decoded events."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tripwire.sources.events import EVENT_SCHEMA, RECORD_SCHEMA
from tripwire.sources.rules import RULE_FIELDS

BASE_RULE = {
    "status": "ENABLE", "validationTime": "2023-11-01 00:00:00", "alertType": None, "filterInfo": "1=1",
    "timeNum": "5", "timeUnit": "min", "statsType": "count", "statsField": None, "fieldValue": None,
    "compareType": "ge", "threshold": "1",
}


def rule_lines(spark: SparkSession, rules: list[dict]) -> DataFrame:
    rows = []
    for i, r in enumerate(rules, start=1):
        full = dict(BASE_RULE, id=str(i), name=f"rule {i}")
        full.update(r)
        rows.append(tuple([i] + [None if full.get(f) is None else str(full.get(f)) for f in RULE_FIELDS]))
    schema = "rule_line bigint, " + ", ".join(f"{f} string" for f in RULE_FIELDS)
    return spark.createDataFrame(rows, schema)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def millis(text: str) -> int:
    return int(ts(text).timestamp() * 1000)


def records(spark: SparkSession, payloads: list, ingest: list[str] | None = None) -> DataFrame:
    """Raw stream records with the given payloads (dicts are serialized, text kept as is)."""
    rows = []
    for i, p in enumerate(payloads):
        text = json.dumps(p, ensure_ascii=False) if isinstance(p, (dict, list)) else p
        when = ts(ingest[i]) if ingest else ts("2024-01-17 10:00:00")
        rows.append((i, "order-cdc", 0, i, None, text, when))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Decoded events; missing columns are null, ``event_ts``/``ingest_ts`` given as text."""
    out = []
    for i, r in enumerate(rows):
        full = {f.name: None for f in EVENT_SCHEMA.fields}
        full.update(r)
        full["msg_id"] = full["msg_id"] if full["msg_id"] is not None else i
        for k in ("event_ts", "ingest_ts", "opTs", "loaderTime"):
            if isinstance(full[k], str):
                full[k] = ts(full[k])
        if full["ingest_ts"] is None:
            full["ingest_ts"] = full["event_ts"]
        full["images"] = full["images"] or "[]"
        out.append(tuple(full[f.name] for f in EVENT_SCHEMA.fields))
    return spark.createDataFrame(out, EVENT_SCHEMA)
