from pyspark.sql import functions as F

from tests.helpers import rule_lines
from tripwire.plans.evaluation import rule_rejects, rule_table
from tripwire.sources.rules import load_rules


def test_aliases_and_defaults(spark):
    lines = rule_lines(spark, [
        {"statsType": " Range ", "baselineTimeRange": "prevweek", "baselineSection": "among", "baselineMin": "0.5",
         "baselineMax": "1.5", "statsField": "columnNum", "compareType": None, "threshold": None},
        {"compareType": ">=", "timeUnit": "HOUR", "status": None, "validationTime": None},
        {"compareType": "<>", "statsType": "value_count", "statsField": " owner , ", "fieldValue": "OMS"},
        {"validationTime": "2024-01-20 08", "status": "waiting", "filterInfo": "  "},
    ])
    rows = {r["rule_id"]: r.asDict() for r in load_rules(spark, lines).table.collect()}
    assert rows[1]["stats_type"] == "baseline" and rows[1]["baseline_range"] == "lastweek"
    assert rows[1]["baseline_section"] == "middle" and rows[1]["alert_type"] == "BaselineStatsAlert"
    assert rows[1]["threshold"] is None and rows[1]["compare_type"] is None
    assert rows[2]["compare_type"] == "ge" and rows[2]["time_unit"] == "hour" and rows[2]["status"] == "ENABLE"
    assert rows[2]["validation_time"] is None and rows[2]["stats_fields"] is None
    assert rows[3]["compare_type"] == "ne" and rows[3]["stats_fields"] == '["owner"]'
    assert rows[3]["alert_type"] == "ContinuousStatsAlert" and rows[3]["field_value"] == "OMS"
    assert rows[4]["status"] == "WAITING" and str(rows[4]["validation_time"]) == "2024-01-20 08:00:00"
    assert rows[4]["filter_info"] == "1=1"


def test_invalid_lines_are_rejected_not_fatal(spark):
    lines = rule_lines(spark, [
        {"statsType": ""}, {"timeUnit": "1"}, {"filterInfo": "mac"}, {"filterInfo": "IP = 10.0.0.1"},
        {"statsType": "median"}, {"compareType": "between"}, {"threshold": "ten"}, {"timeNum": "0"},
        {"statsType": "baseline", "baselineTimeRange": "lastyear", "baselineMin": "1", "baselineMax": "2",
         "baselineSection": "left", "statsField": "columnNum"},
        {"statsType": "value_count", "statsField": "owner"}, {"statsType": "group_count", "statsField": ""},
        {"id": "r52"}, {"validationTime": "yesterday"}, {"filterInfo": "owner = 'OMS'"},
    ])
    rs = load_rules(spark, lines)
    assert [r["rule_id"] for r in rs.rows] == [14]
    rejects = {r["rule_line"]: r["reason"] for r in rs.rejects.collect()}
    assert set(rejects) == set(range(1, 14)) and set(rejects.values()) == {"invalid"}


def test_latest_valid_line_of_an_id_wins(spark):
    lines = rule_lines(spark, [{"id": "7", "threshold": "500"}, {"id": "7", "threshold": "50"},
                               {"id": "7", "threshold": "bad"}])
    rs = load_rules(spark, lines)
    assert [(r["rule_id"], r["rule_line"], r["threshold"]) for r in rs.rows] == [(7, 2, 50.0)]
    rejects = {r["rule_line"]: r["reason"] for r in rs.rejects.collect()}
    assert rejects == {1: "duplicate_id", 3: "invalid"}


def test_rule_file_lines_are_covered_once(spark, medium):
    table = rule_table(spark, medium).select("rule_line")
    rejects = rule_rejects(spark, medium).select("rule_line")
    raw = spark.read.parquet(f"{medium}/alert_rules.parquet").select(F.col("rule_line").cast("bigint"))
    assert table.unionByName(rejects).count() == raw.count()
    assert table.unionByName(rejects).distinct().count() == raw.count()
    assert table.count() == table.select("rule_line").distinct().count()


def test_filters_that_fail_on_a_row_are_rejected(spark):
    filters = ["owner RLIKE '('", "owner = 'OMS' AND (name = 'a' OR owner RLIKE '[')", "columnNum BETWEEN 1 AND 3 AND owner RLIKE '^O(M|X)'",
               "NOT (owner LIKE '%(%' OR IP = '(')", "regexp_count(owner, '*') > 1", "raise_error(owner) IS NULL"]
    rules = load_rules(spark, rule_lines(spark, [{"filterInfo": text} for text in filters]))
    assert [r["rule_id"] for r in rules.rows] == [3, 4]
    assert all(r.error.startswith("filter ") for r in rules.rejects.collect())
