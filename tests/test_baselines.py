"""Baseline history and live pairing against an independent computation."""

from datetime import timedelta

import pandas as pd
from pyspark.sql import functions as F

from tests.sqlcheck import assert_same, run_sql
from tripwire.operators.stats import window_stats
from tripwire.operators.windows import window_bounds
from tripwire.plans import evaluation
from tripwire.plans.inputs import Inputs
from tripwire.plans.sql import reference_sql


def test_history_matches_sql(spark, medium):
    rules = Inputs(spark, medium).rules.table.toPandas()
    want = run_sql(medium, reference_sql("baseline_history"), {"rule_table": rules})
    assert_same(evaluation.baseline_history(spark, medium), want, ["rule_id", "period_start"])


def _previous(start: pd.Timestamp, kind: str) -> pd.Timestamp:
    day = start.normalize()
    if kind == "yesterday":
        return day - timedelta(days=1)
    if kind == "lastweek":
        return day - timedelta(days=day.weekday() + 7)
    first = day.replace(day=1)
    return (first - timedelta(days=1)).replace(day=1)


def test_live_windows_pair_with_the_previous_period(spark, medium):
    inp = Inputs(spark, medium)
    kinds = {r["rule_id"]: r["baseline_range"] for r in inp.rules_of("baseline")}
    history = evaluation.baseline_history(spark, medium).toPandas()
    hist = {(r.rule_id, pd.Timestamp(r.period_start)): r.baseline_value for r in history.itertuples()}
    ws = window_stats(spark, inp.events, inp.rules_of("baseline"))
    avgs = ws.measures.where(F.col("n") > 0).select("rule_id", *window_bounds(),
                                                  (F.col("total") / F.col("n")).alias("v")).toPandas()
    want = {}
    for r in avgs.itertuples():
        key = (r.rule_id, _previous(pd.Timestamp(r.window_start), kinds[r.rule_id]))
        if key in hist:
            want[(r.rule_id, pd.Timestamp(r.window_start))] = (r.v, hist[key])
    got = {(r.rule_id, pd.Timestamp(r.window_start)): (r.final_value, r.baseline_value)
           for r in evaluation.baseline_live(spark, medium).toPandas().itertuples()}
    assert got.keys() == want.keys() and len(got) > 0
    for k, (v, b) in want.items():
        assert abs(got[k][0] - v) <= 1e-9 * max(1, abs(v)) and abs(got[k][1] - b) <= 1e-9 * max(1, abs(b))
