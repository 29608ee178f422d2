"""Connected components of a graph given by its links, without a single large task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroclima.llm.scratch import written


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Name the smallest node that each linked node can reach.

    ``links`` holds one row per undirected link between the integer columns ``a`` and ``b``;
    repeated links, self-links and nulls are harmless. Returns ``node`` and ``component`` for
    every node linked to a smaller one: nodes that are absent are the smallest of their own
    component. Links are rewired towards the smallest neighbour in alternating directions
    until every node points straight at it, which takes a number of rounds that grows with
    the logarithm of a component's size. Each round's links are a table on shared storage.
    """
    stars = written(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct(),
        "links",
    )
    before = _fingerprint(stars)
    while before[0]:
        stars = written(_to_smallest_below(_to_smallest_above(stars)), "links")
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _to_smallest_above(links: DataFrame) -> DataFrame:
    """Hand every node's larger neighbours to its smallest neighbour (or to itself)."""
    both = links.union(links.select("low", "high"))
    smallest = both.groupBy("high").agg(F.least("high", F.min("low")).alias("smallest"))
    return (
        both.where("low > high")
        .join(smallest, "high")
        .select(F.col("low").alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Hand every node's smaller neighbours, and the node, to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("smallest"))
    moved = (
        links.join(smallest, "high")
        .where("low != smallest")
        .select(F.col("low").alias("high"), F.col("smallest").alias("low"))
    )
    return moved.union(smallest.select("high", "smallest")).distinct()


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    row = links.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("h"),
    ).first()
    return int(row["n"]), int(row["h"] or 0)
