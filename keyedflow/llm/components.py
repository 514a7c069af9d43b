"""Connected components of a link table, without gathering a component in one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import saved


def _hook(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node in its neighbourhood."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _shorten(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (edges have a > b)."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    below = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return below.union(least.select("a", "m")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (a, b).

    The two steps alternate until every node points at the smallest node that it can
    reach. Each round moves at most as many rows as there are links and is written to
    the checkpoint folder; the number of rounds grows with the logarithm of a component's
    size. A node may have any number of links. Nodes without links do not appear.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct())
    mark = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == mark or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        mark, edges = now, saved(_shorten(_hook(edges)))


def local_roots(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest node that each of the nodes 0 to ``nodes`` - 1 reaches over the links (a, b).

    For the links found inside one task: one edge per node keeps their components.
    """
    root = np.arange(nodes)
    while True:
        new = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new
