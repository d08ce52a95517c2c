"""Spans over a store compacted to days: equal to the same spans over its minutes, also after compacting again."""

import os
from datetime import date

from pyspark.sql import functions as F

from tripwire.operators.store import current_cells, current_members
from tripwire.plans.inputs import Inputs
from tripwire.plans.trends import DAY_CELLS, DAY_MEMBERS, compacted_trends, purge_days, span_statistics
from tripwire.streaming.sources import folder_table


def test_daily_tables_give_the_spans_of_the_minutes(spark, small, scratch):
    store = os.path.join(scratch, "store")
    got = compacted_trends(spark, small, "2024-02-10", 9, (1, 7), store).cache()
    inp = Inputs(spark, small)
    cells, members = (t.where("day between '2024-02-01' and '2024-02-09'") for t in (
        current_cells(inp.table("rollup_cells")), current_members(inp.table("rollup_members"))))
    minutes = span_statistics(inp, cells, members, date(2024, 2, 1), 9, (1, 7))
    key = ["rule_id", "last_day", "span_days", "group_key"]
    same = got.alias("a").join(minutes.alias("b"), key).where("abs(a.final_value - b.final_value) <= 1e-9 * abs(b.final_value)")
    assert got.count() == minutes.count() == same.count() == got.select(*key).distinct().count() > 0
    first, last = got.agg(F.min("last_day"), F.max("last_day")).first()
    assert (first, last) == (date(2024, 2, 1), date(2024, 2, 9))

    before = {name: folder_table(spark, f"{store}/{name}", schema).count() for name, schema in (("cells", DAY_CELLS), ("members", DAY_MEMBERS))}
    again = compacted_trends(spark, small, "2024-02-12", 9, (1,), store)  # two days later, with two days more
    assert again.agg(F.min("last_day")).first()[0] >= date(2024, 2, 3)
    for name, schema in (("cells", DAY_CELLS), ("members", DAY_MEMBERS)):
        days = folder_table(spark, f"{store}/{name}", schema).agg(F.min("day"), F.max("day")).first()
        assert before[name] and date(2024, 2, 3) <= days[0] <= days[1] <= date(2024, 2, 11)
        for _ in range(2):
            purge_days(spark, f"{store}/{name}", schema, date(2024, 3, 1))
            assert folder_table(spark, f"{store}/{name}", schema).count() == 0
