"""Connected components of a graph held in a DataFrame.

Alternating star contraction: a *large star* points every larger neighbour of a node at
the smallest node around it, a *small star* does the same for a node and its smaller
neighbours. The number of rounds grows with the square of the logarithm of the largest
component, whatever its shape and the order of its ids, so there is no cap on them. Each
node's smallest neighbour is found by an aggregation that combines before the shuffle, and
joined back; no task ever gathers the neighbours of a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxflow.plans.output import fresh_output_dir, write_and_read


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that has an edge to another one.

    ``edges`` has two columns of one type; direction, repeats and loops don't matter, and
    edges with a NULL end are ignored. ``component`` is the smallest node reachable.
    """
    first, second = edges.columns
    root = fresh_output_dir(edges.sparkSession, "components")
    stars = write_and_read(
        edges.where(F.col(first) != F.col(second))
        .select(F.greatest(first, second).alias("node"), F.least(first, second).alias("low")).distinct(), f"{root}/0")
    state, rounds = None, 0
    while (now := _state(stars)) != state:
        state, rounds = now, rounds + 1
        stars = write_and_read(_small_star(_large_star(stars)), f"{root}/{rounds}")
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.withColumnRenamed("low", "component").unionByName(roots)


def _state(stars: DataFrame) -> tuple:
    """A fingerprint of the edges; the contraction has ended when it stays the same."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
    lowest = both.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("lowest"))
    return (both.join(lowest, "node").where(F.col("low") > F.col("node"))
            .select(F.col("low").alias("node"), F.col("lowest").alias("low")).distinct())


def _small_star(stars: DataFrame) -> DataFrame:
    lowest = stars.groupBy("node").agg(F.min("low").alias("lowest"))
    moved = (stars.join(lowest, "node").where(F.col("low") > F.col("lowest"))
             .select(F.col("low").alias("node"), F.col("lowest").alias("low")))
    return moved.unionByName(lowest.withColumnRenamed("lowest", "low")).distinct()
