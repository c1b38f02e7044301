"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.stored import StepStore


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every linked node with the smallest node id it can reach.

    ``edges`` links the ids in ``left`` and ``right`` (in either direction;
    repeats, self-links and nulls are fine).  Returns ``node`` and
    ``component`` for each node that is not itself the smallest of its
    component.  Alternating large-star and small-star steps shrink paths to
    stars in a number of steps that grows with the logarithm of the path length;
    each step is stored, and only a count and a checksum reach the driver.
    """
    store = StepStore(edges.sparkSession, "components")
    links = store.keep(
        edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("to"))
        .where("node <> to").distinct())
    seen = _state(links)
    while seen[0]:
        links = store.keep(_small_star(_large_star(links)))
        state = _state(links)
        if state == seen:
            break
        seen = state
    return links.select("node", F.col("to").alias("component"))


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(links: DataFrame) -> DataFrame:
    """Point each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select(F.col("to"), F.col("node")))
    least = (both.groupBy("node").agg(F.min("to").alias("least"))
             .select("node", F.least("node", "least").alias("least")))
    return (both.join(least, "node").where("to > node")
            .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    moved = (links.join(least, "node").where("to <> least")
             .select(F.col("to").alias("node"), F.col("least").alias("to")))
    return moved.union(least).distinct()
