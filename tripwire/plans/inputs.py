"""Shared inputs of the batch jobs: the rule set, the raw records and the decoded events."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..session import configure
from ..sources.events import decode_events, decode_rejects
from ..sources.rules import RuleSet, load_rules
from ..sources.tables import read_table, table_path


_RULE_SETS: dict[tuple, RuleSet] = {}


def _last_written(spark: SparkSession, path: str) -> int:
    """When a file, or anything directly in a folder, was last modified."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return max([fs.getFileStatus(p).getModificationTime(), *[f.getModificationTime() for f in fs.listStatus(p)]])


class Inputs:
    """Lazily read tables of one folder; every plan derives its work from these."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def rules(self) -> RuleSet:
        """The validated rule set; a session validates it again only when the rule file has changed."""
        key = (self.spark.sparkContext.applicationId, self.folder, _last_written(self.spark, table_path(self.folder, "alert_rules")))
        if key not in _RULE_SETS:
            _RULE_SETS[key] = load_rules(self.spark, self.table("alert_rules"))
        return _RULE_SETS[key]

    @cached_property
    def records(self) -> DataFrame:
        return self.table("cdc_messages")

    @cached_property
    def events(self) -> DataFrame:
        return decode_events(self.records)

    @cached_property
    def rejects(self) -> DataFrame:
        return decode_rejects(self.records)

    def rules_of(self, *types: str) -> list[dict]:
        return self.rules.of_type(*types)
