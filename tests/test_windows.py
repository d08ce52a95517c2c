"""The window engine against a brute-force evaluation of every window, on small made-up events."""

import random
from collections import defaultdict

import pytest

from tests.helpers import events, rule_lines
from tripwire.operators.stats import statistic, tumbling_windows, window_stats
from tripwire.operators.windows import counted_ranges, crossing_windows, explode_ranges
from tripwire.sources.rules import load_rules

MIN = 60_000


def brute(evs, rule_range_ms, keep, value, lateness_ms=None, slide=None):
    """Windows [s, s+R) for s a multiple of the slide containing any event; value over kept events."""
    slide = slide or (MIN if rule_range_ms >= MIN else rule_range_ms)
    starts = set()
    for e in evs:
        t = e["t"]
        hi = (t // slide) * slide
        lo = ((t - rule_range_ms) // slide) * slide + slide
        starts.update(range(lo, hi + 1, slide))
    out = {}
    for s in sorted(starts):
        inside = [e for e in evs if s <= e["t"] < s + rule_range_ms and keep(e)
                  and (lateness_ms is None or e["i"] < s + rule_range_ms + lateness_ms)]
        v = value(inside)
        if v is not None:
            out[s] = v
    return out


def made_up_events(seed=7, n=120):
    rnd = random.Random(seed)
    base = 1705449600000  # 2024-01-17 00:00:00 UTC
    rows = []
    for i in range(n):
        t = base + rnd.randrange(0, 6 * 3600 * 1000)
        late = rnd.random() < 0.2
        ingest = t + (rnd.randrange(60_000, 4 * 3600_000) if late else rnd.randrange(0, 5000))
        rows.append({"t": t, "i": ingest, "owner": rnd.choice(["OMS", "CTS", None, "oms"]),
                     "v": rnd.choice([None, 1.5, 7.0, -3.0, 12.0, 400.0]),
                     "m": rnd.choice(["a", "A", " a", "", None, "b_c", "x,y"])})
    return rows


def as_events(spark, rows):
    from datetime import datetime, timezone
    conv = lambda ms: datetime.fromtimestamp(ms / 1000, tz=timezone.utc)
    return events(spark, [{"event_ts": conv(r["t"]), "ingest_ts": conv(r["i"]), "owner": r["owner"],
                           "columnNum": r["v"], "name": r["m"], "sex": r["m"]} for r in rows])


RULES = [
    {"id": "1", "statsType": "count", "timeNum": "20", "timeUnit": "min", "filterInfo": "owner = 'OMS'"},
    {"id": "2", "statsType": "sum", "statsField": "columnNum", "timeNum": "1", "timeUnit": "hour"},
    {"id": "3", "statsType": "min", "statsField": "columnNum", "timeNum": "45", "timeUnit": "min"},
    {"id": "4", "statsType": "max", "statsField": "columnNum", "timeNum": "2", "timeUnit": "hour"},
    {"id": "5", "statsType": "distinct", "statsField": "name", "timeNum": "30", "timeUnit": "min"},
    {"id": "6", "statsType": "value_count", "statsField": "columnNum", "fieldValue": "400", "timeNum": "1",
     "timeUnit": "hour"},
    {"id": "7", "statsType": "group_count", "statsField": "owner,sex", "timeNum": "15", "timeUnit": "min"},
    {"id": "8", "statsType": "count", "timeNum": "30", "timeUnit": "sec"},
    {"id": "9", "statsType": "avg", "statsField": "columnNum", "timeNum": "90", "timeUnit": "sec"},
]


def _collect(df, grouped=False):
    out = {}
    for r in df.collect():
        key = int(r["window_start"].timestamp() * 1000)
        if grouped:
            key = (key, r["group_key"])
        out[key] = r["final_value"]
    return out


def _measured(f):
    return lambda xs: f([x["v"] for x in xs if x["v"] is not None]) if any(x["v"] is not None for x in xs) else None


EXPECT = {
    1: ("count", lambda e: e["owner"] == "OMS", lambda xs: float(len(xs))),
    2: ("sum", lambda e: True, _measured(sum)),
    3: ("min", lambda e: True, _measured(min)),
    4: ("max", lambda e: True, _measured(max)),
    5: ("distinct", lambda e: True, lambda xs: float(len({x["m"] for x in xs if x["m"] is not None}))),
    6: ("value_count", lambda e: True, lambda xs: float(sum(1 for x in xs if x["v"] == 400.0))),
    8: ("count", lambda e: True, lambda xs: float(len(xs))),
    9: ("avg", lambda e: True, _measured(lambda v: sum(v) / len(v))),
}
RANGES = {1: 20 * MIN, 2: 60 * MIN, 3: 45 * MIN, 4: 120 * MIN, 5: 30 * MIN, 6: 60 * MIN, 7: 15 * MIN, 8: 30_000,
          9: 90_000}


@pytest.mark.parametrize("lateness", [None, 60_000])
def test_statistics_equal_brute_force(spark, lateness):
    rows = made_up_events()
    ev = as_events(spark, rows)
    rs = load_rules(spark, rule_lines(spark, RULES))
    ws = window_stats(spark, ev, rs.rows, lateness_ms=lateness)
    for rid, (kind, keep, value) in EXPECT.items():
        got = _collect(statistic(ws, kind).where(f"rule_id = {rid}"))
        want = brute(rows, RANGES[rid], keep, value, lateness)
        if kind in ("count", "distinct", "value_count"):
            spine = brute(rows, RANGES[rid], lambda e: True, lambda xs: 0.0)
            want = {s: want.get(s, 0.0) for s in spine}
        else:
            want = {s: v for s, v in want.items()}
        assert set(got) == set(want), (rid, kind)
        for s in want:
            assert got[s] == pytest.approx(want[s]), (rid, kind, s)

    def groups(xs):
        counts = defaultdict(int)
        for x in xs:
            counts[(x["owner"], x["m"])] += 1
        return counts or None
    want = brute(rows, RANGES[7], lambda e: True, groups, lateness)
    got = _collect(statistic(ws, "group_count").where("rule_id = 7"), grouped=True)
    import json
    flat = {(s, json.dumps([o, m], ensure_ascii=False, separators=(",", ":"))): float(c)
            for s, g in want.items() for (o, m), c in g.items()}
    assert got == flat


def test_tumbling_windows_partition_events(spark):
    rows = made_up_events(seed=3)
    ev = as_events(spark, rows)
    rs = load_rules(spark, rule_lines(spark, RULES[:1] + RULES[7:8]))
    got = {(r["rule_id"], int(r["window_start"].timestamp() * 1000)): r["events"]
           for r in tumbling_windows(ev, rs.rows).collect()}
    want = defaultdict(int)
    for e in rows:
        if e["owner"] == "OMS":
            want[(1, e["t"] // (20 * MIN) * 20 * MIN)] += 1
        want[(8, e["t"] // 30_000 * 30_000)] += 1
    assert got == dict(want)


def test_late_slots_are_combined_before_their_windows_are_listed(spark):
    day = 1440
    rows = [(1, minute * MIN, (day + 10) * MIN, day * MIN, MIN, 1) for minute in range(1000, 1200)]
    slots = spark.createDataFrame(rows, "rule_id bigint, _u bigint, _a bigint, _W bigint, _L bigint, cnt bigint")
    listed = crossing_windows(slots, slots.select("rule_id", "_L"), ["rule_id"], {"cnt": "sum"}).collect()
    assert len(listed) < 12 * day  # not 200 times the windows of each
    found = defaultdict(int)
    for r in listed:
        found[r["_k"]] += r["cnt"]
    assert found == {k: sum(minute >= k for minute in range(1000, 1200)) for k in range(11, 1200)}


def test_group_counts_are_found_by_range(spark):
    day = 1440
    rows = [(1, "a", minute * MIN, day * MIN, MIN, 2) for minute in (1500, 1500, 1700)]
    slots = spark.createDataFrame(rows, "rule_id bigint, group_key string, _u bigint, _W bigint, _L bigint, cnt bigint")
    ranges = counted_ranges(slots, ["rule_id", "group_key"], "cnt")
    assert ranges.count() <= 6
    found = {r["_k"]: r["cnt"] for r in explode_ranges(ranges, ["rule_id", "group_key", "cnt"]).collect()}
    assert found == {k: 4 * (k <= 1500) + 2 * (k > 1700 - day) - 4 * (k <= 1500 - day) for k in range(61, 1701)}
