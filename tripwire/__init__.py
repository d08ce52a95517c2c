"""tripwire: rule-driven alerting over change-capture event tables and streams, on Spark.

A rule names a filter, a time range, a statistic and a condition (a fixed
threshold or a band around a historical average).  The library evaluates many
rules together with DataFrame plans, keeps mergeable per-minute rollups so long
ranges need no rescan of raw events, and publishes alerts as typed rows or JSON.
"""

__all__ = ["session"]
