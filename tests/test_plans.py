"""Physical plan properties: JVM-side expressions only, one scan for any number of rules, pushed-down reads."""

from tripwire.operators.stats import slot_partials, rule_grids
from tripwire.plans import evaluation, long_range
from tripwire.plans.inputs import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_alert_plan_has_no_python(spark, small):
    plan = _plan(evaluation.alert_replay(spark, small))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_one_scan_whatever_the_number_of_rules(spark, small):
    inp = Inputs(spark, small)
    for rules in (inp.rules.rows[:3], inp.rules.rows):
        _, _, classes = rule_grids(spark, rules)
        plan = _plan(slot_partials(inp.events, rules, classes))
        assert plan.count("FileScan parquet") == 1


def test_store_reads_push_filters_and_prune_columns(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(long_range.rollup_scan(spark, small))
    pushed = plan[plan.index("PushedFilters: ["):]
    pushed = pushed[:pushed.index("]")]
    for f in ("EqualTo(rule_id,1)", "GreaterThanOrEqual(day,", "GreaterThanOrEqual(bucket,", "LessThan(bucket,"):
        assert f in pushed
    merged = _plan(long_range.merge_count(spark, small))
    assert "ReadSchema: struct<rule_id:bigint,bucket:timestamp,group_key:string,n:bigint" in merged
    assert "payload" not in _plan(long_range.merge_count(spark, small))
