"""Long-range alerts from the rollup store that the stream keeps current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.merges import hourly_grid
from ..streaming.jobs import Paths
from ..streaming.live import RollupJob
from .inputs import Inputs
from .long_range import SERIES_GRID, long_range
from .publishing import keyed_batch_alerts


class StreamedStore(Inputs):
    """Inputs whose stored cells and members are those that a rollup job wrote."""

    def __init__(self, job: RollupJob):
        super().__init__(job.spark, job.folder)
        self.job = job

    def table(self, name: str) -> DataFrame:
        written = {"rollup_cells": self.job.written_cells, "rollup_members": self.job.written_members}
        if name in written:
            return written[name]()
        return super().table(name)


def stored_stream_alerts(spark: SparkSession, folder: str, paths: Paths | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Store the stream's minute rollups, evaluate every rule from them each hour, and publish what fired.

    Below the output folder, ``series`` holds the returned rows and ``messages`` the keyed JSON messages;
    running again from the same checkpoint replaces both with equal rows.
    """
    paths = paths or Paths.fresh(spark, "stored_stream_alerts")
    job = RollupJob(spark, folder, paths)
    job.run(max_files)
    series = f"{paths.output}/series"
    long_range(StreamedStore(job), hourly_grid(*SERIES_GRID)).write.mode("overwrite").parquet(series)
    keyed_batch_alerts(spark.read.parquet(series)).write.mode("overwrite").json(f"{paths.output}/messages")
    return spark.read.parquet(series).drop("payload")
