"""Where streaming jobs keep checkpoints and sinks.

Jobs take explicit folders.  When a caller gives none, a fresh subfolder of
the session's checkpoint folder (``spark.checkpoint.dir``) is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ..session import state_root

__all__ = ["job_folder", "state_root"]


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the state root."""
    return f"{state_root(spark)}/{job}/{uuid.uuid4().hex}"
