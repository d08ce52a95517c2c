import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import rule_lines
from tripwire.functions.periods import lookback_end, lookback_start, previous_period
from tripwire.functions.text import number_text
from tripwire.operators.alerts import band_section, compare, is_active, payload_column, rule_texts, with_payload
from tripwire.sources.rules import load_rules


def test_band_sections(spark):
    rows = [(8.333333333333334, 10.0), (5.0, 10.0), (15.0, 10.0), (4.99, 10.0), (15.01, 10.0),
            (-5.0, -10.0), (0.0, 0.0), (-1.0, 0.0), (1.0, 0.0)]
    df = spark.createDataFrame(rows, "v double, b double")
    got = [r[0] for r in df.select(band_section(F.col("v"), F.col("b"), F.lit(0.5), F.lit(1.5))).collect()]
    assert got == ["middle", "middle", "middle", "left", "right", "right", "middle", "left", "right"]


def test_comparators(spark):
    df = spark.createDataFrame([(10.0,)], "v double")
    ops = {"eq": True, "ne": False, "gt": False, "ge": True, "lt": False, "le": True}
    for op, want in ops.items():
        assert df.select(compare(F.col("v"), F.lit(op), F.lit(10.0))).first()[0] is want


def test_activity(spark):
    rows = [("DISABLE", None, "2024-01-01 00:00:00"), ("WAITING", "2024-02-15 00:00:00", "2024-02-14 23:00:00"),
            ("WAITING", "2024-02-15 00:00:00", "2024-02-15 00:00:00"), (None, None, "2024-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "s string, v string, t string").select(
        is_active(F.col("s"), F.col("v").cast("timestamp"), F.col("t").cast("timestamp")))
    assert [r[0] for r in df.collect()] == [False, False, True, True]


def test_number_text(spark):
    df = spark.createDataFrame([(78.0,), (33.75,), (-3.0,), (0.5,), (None,)], "v double")
    assert [r[0] for r in df.select(number_text(F.col("v"))).collect()] == ["78", "33.75", "-3", "0.5", None]


def test_payload_shapes(spark):
    rs = load_rules(spark, rule_lines(spark, [
        {"statsType": "count", "compareType": "gt", "threshold": "10"},
        {"statsType": "avg", "statsField": "columnNum", "compareType": "ge", "threshold": "33.75", "timeNum": "1",
         "timeUnit": "hour"},
        {"statsType": "value_count", "statsField": "operationType", "fieldValue": "D", "timeNum": "30",
         "timeUnit": "sec", "validationTime": None},
        {"statsType": "group_count", "statsField": "owner,sex", "compareType": "ge", "threshold": "5"},
        {"statsType": "baseline", "statsField": "columnNum", "baselineTimeRange": "yesterday", "baselineMin": "0.5",
         "baselineMax": "1.5", "baselineSection": "left", "compareType": None, "threshold": None},
    ]))
    rows = [(1, "[]", 78.0, None), (2, "[]", 40.5, None), (3, "[]", 3.0, None), (4, '["a,b",null]', 7.0, None),
            (5, "[]", 2.0, 10.0)]
    alerts = spark.createDataFrame(rows, "rule_id bigint, group_key string, final_value double, baseline_value double") \
        .withColumn("window_end", F.lit("2024-01-17 10:31:00").cast("timestamp"))
    got = {r["rule_id"]: json.loads(r["payload"]) for r in with_payload(alerts, rs.table, "window_end").collect()}
    base = {"alertTime": "2024-01-17 10:31:00", "validationTime": "2023-11-01 00:00:00"}
    assert got[1] == dict(base, name="rule 1", timeLimit="5min", finalValue="78", threshold=">10")
    assert got[2] == dict(base, name="rule 2", timeLimit="1hour", finalValue="40.5", threshold=">=33.75",
                          statsField="columnNum", statsType="avg")
    assert got[3] == {"name": "rule 3", "alertTime": "2024-01-17 10:31:00", "timeLimit": "30sec", "finalValue": "3",
                      "threshold": ">=1", "statsField": "operationType", "fieldValue": "D"}
    assert got[4] == dict(base, name="rule 4", timeLimit="5min", finalValue="7", threshold=">=5",
                          statsField="owner,sex", groupField="a,b,null")
    assert got[5] == dict(base, name="rule 5", timeLimit="5min", finalValue="2", statsField="columnNum",
                          baselineValue="10", baselineTimeRange="yesterday", baselineMin="0.5", baselineMax="1.5",
                          baselineSection="left")


@pytest.mark.parametrize("as_of, kind, start, end", [
    ("2024-01-17 10:30:20", "yesterday", "2024-01-16 00:00:00", "2024-01-17 00:00:00"),
    ("2024-01-01 00:00:00", "yesterday", "2023-12-31 00:00:00", "2024-01-01 00:00:00"),
    ("2024-01-17 10:30:20", "lastweek", "2024-01-08 00:00:00", "2024-01-15 00:00:00"),
    ("2024-01-21 12:00:00", "lastweek", "2024-01-08 00:00:00", "2024-01-15 00:00:00"),
    ("2024-01-01 00:00:00", "lastweek", "2023-12-25 00:00:00", "2024-01-01 00:00:00"),
    ("2024-02-01 00:00:00", "lastmonth", "2024-01-01 00:00:00", "2024-02-01 00:00:00"),
    ("2024-01-17 10:30:20", "lastmonth", "2023-12-01 00:00:00", "2024-01-01 00:00:00"),
    ("2024-03-01 00:00:00", "lastmonth", "2024-02-01 00:00:00", "2024-03-01 00:00:00"),
])
def test_previous_periods(spark, as_of, kind, start, end):
    s, e = previous_period(F.lit(as_of).cast("timestamp"), kind)
    row = spark.range(1).select(s.cast("string"), e.cast("string")).first()
    assert (row[0], row[1]) == (start, end)


def test_lookback_spans_current_minute(spark):
    t = F.lit("2024-01-17 10:30:20").cast("timestamp")
    row = spark.range(1).select(lookback_start(t, F.lit(300)).cast("string"), lookback_end(t).cast("string")).first()
    assert (row[0], row[1]) == ("2024-01-17 10:25:00", "2024-01-17 10:31:00")


def test_texts_of_a_rule_are_made_once_for_all_its_messages(spark):
    table = load_rules(spark, rule_lines(spark, [{"threshold": "10"}, {"statsType": "avg", "statsField": "columnNum"}])).table
    alerts = spark.createDataFrame([(1, "[]", 78.0, None), (2, "[]", 1.5, None)],
                                   "rule_id bigint, group_key string, final_value double, baseline_value double")
    at = F.lit("2024-01-17 10:31:00").cast("timestamp")
    own = table.select("rule_id", "alert_type", rule_texts().alias("texts"))
    once = alerts.join(own, "rule_id").select("rule_id", payload_column(at, F.col("texts")).alias("payload"))
    each = alerts.join(table, "rule_id").select("rule_id", payload_column(at).alias("payload"))
    assert sorted(once.collect()) == sorted(each.collect())
