from pyspark.sql import functions as F

from tests.helpers import events, rule_lines
from tripwire.functions.predicates import has_boolean_connective, has_like, is_simple_comparison, prepare_predicate
from tripwire.operators.tagging import matching_pairs
from tripwire.sources.events import EVENT_SCHEMA, clean_line
from tripwire.sources.rules import load_rules


def _pairs(spark, ev, filters):
    rs = load_rules(spark, rule_lines(spark, [{"filterInfo": f} for f in filters]))
    got = {}
    for r in matching_pairs(ev, rs.rows).collect():
        got.setdefault(r["rule_id"], set()).add(r["msg_id"])
    return {i: got.get(i, set()) for i in range(1, len(filters) + 1)}


def test_filter_semantics(spark):
    ev = events(spark, [
        {"event_ts": "2024-01-17 10:00:00", "owner": "OMS", "tableName": "ORD_FILL", "MAC": "175972904663",
         "columnNum": 120.0, "rowid": "AAAO"},
        {"event_ts": "2024-01-17 10:00:01", "owner": " OMS", "tableName": "ORDXFILL", "MAC": "00bdde80d899",
         "sex": "F", "columnNum": 9.0},
        {"event_ts": "2024-01-17 10:00:02", "owner": "oms", "tableName": "ORD_", "MAC": " 14 ", "columnNum": None},
        {"event_ts": "2024-01-17 10:00:03", "owner": None, "tableName": "CORP OR X", "MAC": None},
    ])
    got = _pairs(spark, ev, [
        "owner = 'OMS'",                                   # exact, case-sensitive text
        "TABLENAME LIKE 'ORD_%'",                          # names ignore case; _ is one character
        "MAC > 100",                                       # text read as a number; hex is unknown
        "MAC > 0 OR sex = 'F'",                            # unknown OR true keeps the event
        "MAC > 0 AND sex = 'F'",
        "tableName = 'CORP OR X'",                         # OR inside a literal is text
        "owner != 'OMS'",                                  # null comparisons drop the event
        "(owner = 'OMS' OR owner = 'oms') AND columnNum > 100",
        "",
        "1=1",
    ])
    assert got[1] == {0}
    assert got[2] == {0, 1, 2}
    assert got[3] == {0}
    assert got[4] == {0, 1, 2}
    assert got[5] == set()
    assert got[6] == {3}
    assert got[7] == {1, 2}
    assert got[8] == {0}
    assert got[9] == got[10] == {0, 1, 2, 3}


def test_filter_classes():
    assert is_simple_comparison("owner = 'A AND B'")
    assert not is_simple_comparison("(owner = 'A')")
    assert has_boolean_connective("a = 1 or b = 2") and not has_boolean_connective("x = 'OR'")
    assert has_like("rowid like '%x'") and not has_like("x = 'LIKE'")
    assert "try_cast(trim(MAC)" in prepare_predicate("MAC > 0", EVENT_SCHEMA)
    assert prepare_predicate("columnNum >= 100", EVENT_SCHEMA) == "columnNum >= 100"
    assert prepare_predicate("owner = '5'", EVENT_SCHEMA) == "owner = '5'"


def test_clean_line(spark):
    # Made-up landed lines with a byte-order mark and carriage returns.
    rows = [("﻿{\"a\":1}\r",), ("{\"a\":2}",), ("  \r",), ("x\r\ry",)]
    got = [r[0] for r in spark.createDataFrame(rows, "line string").select(clean_line(F.col("line"))).collect()]
    assert got == ['{"a":1}', '{"a":2}', "  ", "x\r\ry"]
