"""Connected components of links, within a task and over a whole table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import written


def local_roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For nodes 0 to size-1, the smallest node reachable over left-right links."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        following = root.copy()
        np.minimum.at(following, root[left], low)
        np.minimum.at(following, root[right], low)
        following = following[following]
        if np.array_equal(following, root):
            return root
        root = following


def components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node reachable, for linked nodes.

    ``links`` has two columns of one orderable type.  Nodes that are their own
    root, links from a node to itself and links with NULL give no row.

    Alternates large-star and small-star steps: each node hands its smallest
    neighbour to its larger, then to its smaller neighbours, until every
    component is a star around its smallest node.  Minima combine before the
    shuffle, so a node with very many links costs no more than others.
    """
    a, b = links.columns
    stars = written(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                    .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                    .distinct(), "links")
    mark = None
    while True:
        found = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
                          ).first()
        if tuple(found) == mark:
            return stars
        mark = tuple(found)
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.least("low", "node").alias("root"))
                 .distinct())
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(least, "node").where("root != low")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")))
        stars = written(small.union(least.select("node", "low")).distinct(), "stars")
