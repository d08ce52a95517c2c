"""Laws and accuracy bounds of reports, reconciliation and approximate counts."""

from collections import defaultdict

from pyspark.sql import functions as F

from tripwire.plans import approximate, evaluation, long_range, reports, rollups
from tripwire.plans.inputs import Inputs
from tripwire.operators.tagging import tag_events


def test_reconcile_law_holds(spark, small):
    rec = rollups.rollup_reconcile(spark, small)
    assert rec.count() > 0
    assert rec.where(~F.col("equal")).count() == 0


def test_stage_counts_are_ordered(spark, small):
    sc = evaluation.stage_counts(spark, small)
    assert sc.where((F.col("passed_filter") > F.col("events")) | (F.col("measured") > F.col("passed_filter"))).count() == 0
    alerts = evaluation.alert_replay(spark, small).groupBy("rule_id").count().collect()
    counted = {r["rule_id"]: r["a"] for r in sc.groupBy("rule_id").agg(F.sum("alerts").alias("a")).collect()}
    for r in alerts:
        assert counted[r["rule_id"]] == r["count"]


def test_silence_matches_brute_force(spark, small):
    inp = Inputs(spark, small)
    rules = inp.rules_of("count", "distinct", "value_count")
    tagged = tag_events(inp.events, rules, keep=("event_ts",)).select(
        "rule_id", F.unix_millis("event_ts").alias("t"), "member", "matched").collect()
    seen = defaultdict(list)
    kinds = {r["rule_id"]: r for r in rules}
    for row in tagged:
        k = kinds[row["rule_id"]]["stats_type"]
        if k == "count" or (k == "value_count" and row["matched"]) or (k == "distinct" and row["member"] is not None):
            seen[row["rule_id"]].append(row["t"])
    got = {(r["rule_id"], int(r["as_of"].timestamp() * 1000)) for r in reports.silence_alerts(spark, small).collect()}
    start = spark.range(1).select(F.unix_millis(F.lit("2024-01-01 01:00:00").cast("timestamp"))).first()[0]
    ops = {"eq": lambda a, b: a == b, "ne": lambda a, b: a != b, "gt": lambda a, b: a > b, "ge": lambda a, b: a >= b,
           "lt": lambda a, b: a < b, "le": lambda a, b: a <= b}
    want = set()
    for rid, r in kinds.items():
        if not ops[r["compare_type"]](0.0, r["threshold"]) or r["status"] == "DISABLE":
            continue
        vt = r["validation_time"].timestamp() * 1000 if r["validation_time"] else None
        ts = sorted(seen[rid])
        for i in range(2183):
            a = start + i * 3_600_000
            if vt is not None and vt > a:
                continue
            lo = a - r["range_seconds"] * 1000
            if not any(lo <= t < a for t in ts):
                want.add((rid, a))
    assert got == want


def test_approximate_distinct_is_close(spark, medium):
    exact = {(r["rule_id"], r["window_start"]): r["final_value"]
             for r in evaluation.stat_distinct(spark, medium).collect()}
    approx = {(r["rule_id"], r["window_start"]): r["final_value"]
              for r in approximate.stat_distinct_approx(spark, medium).collect()}
    assert set(exact) == set(approx)
    close = sum(1 for k, e in exact.items() if abs(approx[k] - e) <= 0.05 * e)
    assert close >= 0.99 * len(exact)
    assert all((approx[k] == 0) == (e == 0) for k, e in exact.items())
    m_exact = {(r["rule_id"], r["as_of"]): r["final_value"] for r in long_range.merge_distinct(spark, medium).collect()}
    m_approx = {(r["rule_id"], r["as_of"]): r["final_value"]
                for r in approximate.merge_distinct_approx(spark, medium).collect()}
    assert set(m_exact) == set(m_approx)
    assert sum(1 for k, e in m_exact.items() if abs(m_approx[k] - e) <= 0.05 * e) >= 0.99 * len(m_exact)
    assert all((m_approx[k] == 0) == (e == 0) for k, e in m_exact.items())
