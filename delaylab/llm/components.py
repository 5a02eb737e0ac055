"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.operators.joins import with_lookup
from delaylab.sources.scratch import materialize

_EDGES_PER_TASK = 1_000_000


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable from it.

    ``raw_edges`` has two columns, one per endpoint. Component roots are omitted from the result.
    This is the connect, shortcut and alter algorithm of Liu and Tarjan (2019): the edge count
    never grows and path lengths halve in each iteration, until only star graphs remain. Every
    iteration is materialized, so losing an executor recomputes only part of one iteration.
    """
    edges = materialize(
        _deduplicate_edges(raw_edges.toDF("a", "b").withColumn("moved", F.lit(True)))
    )
    while True:
        n_edges, any_changed = edges.agg(F.count("*"), F.bool_or("moved")).first()
        if not any_changed:
            return edges.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )
        # The graph is usually far smaller than the corpus that the session is tuned for.
        n_partitions = max(
            n_edges // _EDGES_PER_TASK,
            raw_edges.sparkSession.sparkContext.defaultParallelism,
        )
        parents = edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        relinked = _relink_to_parents(
            edges, materialize(parents.coalesce(n_partitions))
        )
        edges = materialize(_deduplicate_edges(relinked).coalesce(n_partitions))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("a") != F.col("b"))
        .groupBy(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .agg(F.max("moved").alias("moved"))
    )


def _relink_to_parents(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Link each node to its grandparent, and replace other edges' endpoints with their parents."""
    high, low = F.col("high"), F.col("low")
    edges = with_lookup(edges, parents, {"node": high}, "above_high", low)
    edges = with_lookup(edges, parents, {"node": low}, "above_low", high)
    src = F.when(F.col("above_high.parent") == low, high).otherwise(
        F.col("above_high.parent")
    )
    dst = F.coalesce("above_low.parent", low)
    return edges.select(
        src.alias("a"), dst.alias("b"), ((src != high) | (dst != low)).alias("moved")
    )
