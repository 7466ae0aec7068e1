"""Connected components of a graph given as a table of links.

Every round shrinks the graph with joins and minimum aggregates only; neither
links nor components are gathered in one place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import stored


def local_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as ``a``-``b`` do, one for each node but
    the smallest of its group."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        x, y = root[i], root[j]
        open_ = x != y
        if not open_.any():
            break
        i, j, x, y = i[open_], j[open_], x[open_], y[open_]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    more = root != np.arange(len(nodes))
    return nodes[more], nodes[root[more]]


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``, where the
    component is the smallest node that can be reached.

    Links may repeat, point either way or join a node to itself; links with a
    null end do not count.  Nodes without links are not in the result.

    Each round links every node's larger neighbours to its smallest neighbour,
    then every node and its smaller neighbours to the smallest of them.  The
    number of rounds grows with the logarithm of the number of links.
    """
    links = links.where("a is not null and b is not null").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    alone = links.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    links, before = stored(links.where("a <> b").distinct(), "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")).where("a <> b")
        links = stored(smaller.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(links.select("b", "b")).union(alone).groupBy("node").agg(F.min("component").alias("component"))
