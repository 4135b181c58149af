"""Connected components of a link table, by alternating star contractions."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.session import checkpointed, stored


def merge_rows(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give rows joined by the pairs (a, b) the smallest row number of their group."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(label, flat := label[label]):
            label = flat


def _towards_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node among it and all its neighbours."""
    ends = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).union(edges.select("high", "low"))
    # Written first, so that the join can spread the many edges of one hub over tasks.
    smallest = stored(ends.groupBy("node").agg(F.min("other").alias("least")), "least-neighbours")
    return edges.join(smallest, F.col("low") == F.col("node")).select("high", F.least("low", "least").alias("low"))


def _towards_smallest_parent(edges: DataFrame) -> DataFrame:
    """Hang a node's smaller neighbours, and the node itself, on the smallest of them."""
    smallest = stored(edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")), "least-parents")
    moved = edges.join(smallest, F.col("high") == F.col("node")).where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(smallest.select("node", "least"))


def _state(edges: DataFrame) -> tuple:
    row_hash: Column = F.xxhash64("high", "low")
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))"), F.sum((row_hash % 1_000_003))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Give each linked node the smallest node reachable from it.

    ``links`` has one row per link between the long columns ``a`` and ``b``;
    direction, repeats, self-links and null ends make no difference. Returns
    ``node`` and ``component`` for every node with a link to another node,
    except the smallest node of each component itself.

    Each pass halves distances at least, so the number of passes grows with
    the logarithm of the longest chain. No node's neighbours are gathered in
    one place: a pass is a grouped minimum and a join. Every pass is
    checkpointed, and only a count and two hashes reach the driver.
    """
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = checkpointed(edges.distinct())
    before, now = None, _state(edges)
    while now != before and now[0]:
        edges = checkpointed(_towards_smallest_parent(_towards_smallest_neighbour(edges)).distinct())
        before, now = now, _state(edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
