"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.llm.storage import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` nodes linked by the pairs ``a[i], b[i]``: the smallest node of each one's component."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            break
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two bigint columns ``a`` and ``b``; the result has ``node`` and
    ``component``. Nodes without a link to another node do not appear. In each
    round every node joins its neighbour of least hash, and the links between the
    merged nodes remain, until none is left. Each step is a join or a
    pre-aggregated minimum, so a node with millions of links is no bottleneck.
    """
    pair = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    left = stored(links.where("a <> b").select(*pair).distinct(), "links")
    rounds = []
    while not left.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(len(rounds))).alias("h"), F.col(c).alias("node"))
        both = left.select("a", "b").union(left.select("b", "a"))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("best"))
        own = F.struct(F.xxhash64("node", F.lit(len(rounds))).alias("h"), F.col("node").alias("node"))
        merged = stored(nearest.select("node", F.least("best", own)["node"].alias("into")), "merged")
        rounds.append(merged)
        moved = (
            left.join(merged.select(F.col("node").alias("a"), F.col("into").alias("to_a")), "a")
            .join(merged.select(F.col("node").alias("b"), F.col("into").alias("to_b")), "b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        )
        left = stored(moved.where("a <> b").select(*pair).distinct(), "links")
    if not rounds:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds[-1]
    for merged in reversed(rounds[:-1]):
        later = found.select(F.col("node").alias("into"), F.col("into").alias("last"))
        found = merged.join(later, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    found = stored(found, "components")
    smallest = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(smallest, "into").select("node", "component")
