"""Decode raw stream records into typed events, and set aside what cannot be decoded.

A record's payload is one JSON object.  It is read once with a declared schema
(every leaf as text), and the event fields are typed from it by name
(case-sensitively), so no record ever fails the job: records that are not a JSON object, or whose
``createdTime`` is not an integer as text, come back as rejects with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    MapType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ..functions.text import INTEGER_TEXT, decimal_text_to_double, finite_or_null

# Record schema of the message stream.
RECORD_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("msg_key", StringType()),
        StructField("payload", StringType()),
        StructField("ingest_ts", TimestampType()),
    ]
)

# Declared payload fields read as text: change-capture envelopes and terminal log-ins.
TEXT_FIELDS = ["owner", "tableName", "operationType", "rowid", "name", "IP", "MAC", "sex"]

# Decoded event schema, the view rule filters and statistics run against.
EVENT_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("event_ts", TimestampType()),
        StructField("ingest_ts", TimestampType()),
        StructField("topic", StringType()),
        StructField("owner", StringType()),
        StructField("tableName", StringType()),
        StructField("operationType", StringType()),
        StructField("rowid", StringType()),
        StructField("columnNum", DoubleType()),
        StructField("scn", LongType()),
        StructField("seqid", LongType()),
        StructField("tranid", LongType()),
        StructField("opTs", TimestampType()),
        StructField("loaderTime", TimestampType()),
        StructField("name", StringType()),
        StructField("IP", StringType()),
        StructField("MAC", StringType()),
        StructField("sex", StringType()),
        StructField("images", StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

DATETIME_TEXT = "yyyy-MM-dd HH:mm:ss"


# Declared payload schema: every leaf is read as text (a JSON number keeps its digits).
PAYLOAD_SCHEMA = StructType(
    [StructField(n, StringType()) for n in
     ["createdTime", "owner", "tableName", "operationType", "rowid", "columnNum", "scn", "seqid", "tranid", "opTs",
      "loaderTime", "name", "IP", "MAC", "sex"]]
    + [StructField("afterColumnList", StringType()), StructField("_corrupt", StringType())]
)
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}
IMAGES_SCHEMA = ArrayType(MapType(StringType(), StringType()))
# Event times from year 1 to year 9999, in epoch milliseconds.
EARLIEST_MS, LATEST_MS = -62_135_596_800_000, 253_402_300_799_999


def _integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def _images(text: Column) -> Column:
    """Row images with sorted fields; only queries that use them parse the long list of fields."""
    sorted_maps = F.transform(F.from_json(text, IMAGES_SCHEMA), lambda m: F.map_from_entries(F.array_sort(F.map_entries(m))))
    return F.coalesce(F.to_json(sorted_maps), F.lit("[]"))


def parse_payload(records: DataFrame, text_col: str = "payload") -> DataFrame:
    """Add ``_j`` (the payload read with the declared schema), ``_ct_ms`` and ``_reason`` (null when decodable).

    The payload is parsed once: later columns refer to ``_j`` through a generator, so
    filters on ``_reason`` are not rewritten into a second parse.
    """
    text = F.col(text_col)
    parsed = records.withColumn("_j", F.from_json(text, PAYLOAD_SCHEMA, _JSON_OPTIONS))
    parsed = parsed.select(*records.columns, F.inline(F.array(F.struct(F.col("_j").alias("_j")))))
    ct_ms = _integer(F.col("_j.createdTime"))
    # Followed by a zero in an array, one object gives two elements; text after it breaks the array.
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, F.lit(False))
    is_object = text.isNotNull() & F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & F.col("_j").isNotNull() \
        & F.col("_j._corrupt").isNull() & alone
    in_time = F.coalesce(ct_ms.between(EARLIEST_MS, LATEST_MS), F.lit(False))
    reason = F.when(~is_object, F.lit("bad_json")).when(~in_time, F.lit("bad_time"))
    return parsed.withColumn("_ct_ms", ct_ms).withColumn("_reason", reason)


def event_columns(j: Column, ct_ms: Column) -> list[Column]:
    """Typed event columns read from a parsed payload (everything but the record's own ids)."""
    return [*_own_columns(j, ct_ms), _images(j["afterColumnList"]).alias("images")]


def _own_columns(j: Column, ct_ms: Column) -> list[Column]:
    cols = [F.timestamp_millis(ct_ms).alias("event_ts")]
    for name in ["owner", "tableName", "operationType", "rowid"]:
        cols.append(j[name].alias(name))
    cols.append(finite_or_null(decimal_text_to_double(j["columnNum"])).alias("columnNum"))
    for name in ["scn", "seqid", "tranid"]:
        cols.append(_integer(j[name]).alias(name))
    for name in ["opTs", "loaderTime"]:
        cols.append(F.try_to_timestamp(j[name], F.lit(DATETIME_TEXT)).alias(name))
    for name in ["name", "IP", "MAC", "sex"]:
        cols.append(j[name].alias(name))
    return cols


def decode_events(records: DataFrame) -> DataFrame:
    """Typed events, one per decodable record; redelivered records stay (no deduplication)."""
    parsed = parse_payload(records).where(F.col("_reason").isNull())
    typed = event_columns(F.col("_j"), F.col("_ct_ms"))
    return parsed.select("msg_id", typed[0], "ingest_ts", "topic", *typed[1:])


def stored_form(records: DataFrame) -> DataFrame:
    """Decoded events to be stored: as ``decode_events`` gives them, but with row images as received (see ``stored_events``)."""
    parsed = parse_payload(records).where(F.col("_reason").isNull())
    typed = _own_columns(F.col("_j"), F.col("_ct_ms"))
    return parsed.select("msg_id", typed[0], "ingest_ts", "topic", *typed[1:], F.col("_j.afterColumnList").alias("images"))


def stored_events(stored: DataFrame) -> DataFrame:
    """Typed events from their stored form; the long row images are read only by queries that use them."""
    return stored.withColumn("images", _images(F.col("images")))


def decode_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot become events, with the reason ('bad_json' or 'bad_time')."""
    parsed = parse_payload(records).where(F.col("_reason").isNotNull())
    return parsed.select("msg_id", F.col("_reason").alias("reason"), "payload", "ingest_ts")


def clean_line(line: Column) -> Column:
    """Remove a leading byte-order mark and a trailing carriage return, nothing else."""
    no_bom = F.regexp_replace(line, "^\\x{FEFF}", "")
    return F.regexp_replace(no_bom, "\\r\\z", "")
