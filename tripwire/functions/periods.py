"""Calendar periods in UTC: lookback ranges, the previous day, week (Monday to Monday) and month.

All ranges are half-open ``[start, end)``.  ``as_of`` is a column, so one job can
evaluate many points in time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_SECONDS = {"sec": 1, "min": 60, "hour": 3600, "day": 86400}


def minute_of(ts: Column) -> Column:
    return F.date_trunc("minute", ts)


def lookback_start(as_of: Column, range_seconds: Column) -> Column:
    """Start of an N-unit lookback: the minute of ``as_of`` minus the range."""
    return F.timestamp_seconds(F.unix_seconds(minute_of(as_of)) - range_seconds)


def lookback_end(as_of: Column) -> Column:
    """End of a lookback: the minute of ``as_of`` plus one minute, so the current minute is included."""
    return F.timestamp_seconds(F.unix_seconds(minute_of(as_of)) + 60)


def period_start(ts: Column, kind: Column | str) -> Column:
    """Start of the day, Monday-based week or month holding ``ts``, by baseline range name."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return (F.when(kind == "yesterday", F.date_trunc("day", ts))
            .when(kind == "lastweek", F.date_trunc("week", ts))
            .when(kind == "lastmonth", F.date_trunc("month", ts)))


def shift_period(start: Column, kind: Column | str, steps: int) -> Column:
    """Move a period start by whole periods (days, weeks or months)."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return (F.when(kind == "yesterday", start + F.make_dt_interval(F.lit(steps)))
            .when(kind == "lastweek", start + F.make_dt_interval(F.lit(7 * steps)))
            .when(kind == "lastmonth", F.to_timestamp(F.add_months(start, steps))))


def previous_period(ts: Column, kind: Column | str) -> tuple[Column, Column]:
    """(start, end) of the period before the one holding ``ts``."""
    current = period_start(ts, kind)
    return shift_period(current, kind, -1), current
