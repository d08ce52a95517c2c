"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.session import materialize


def _linked(u: str, v: str) -> list:
    return [F.col(u).alias("u"), F.col(v).alias("v")]


def connected_components(edges: DataFrame) -> DataFrame:
    """(u, v) for each node u that has a smaller node in its component, v being the smallest.

    ``edges`` has long columns ``u`` and ``v``.  Alternates two steps until nothing changes: each node links its
    larger neighbours, then its smaller ones, to the smallest node that it knows.  Both are a minimum per node
    and a join, so a node with very many neighbours is pre-aggregated and its join can be split.
    """
    edges = materialize(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct())
    seen = None
    while True:
        both = edges.union(edges.select(*_linked("v", "u")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        edges = both.where("v > u").join(least, "u").select(*_linked("v", "least")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("least"))
        linked = edges.join(least, "u").select(*_linked("v", "least")).where("u <> v")
        edges = materialize(linked.union(least.select(*_linked("u", "least"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges
        seen = state
