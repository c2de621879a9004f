"""Connected components of links between integer ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.tables import stored


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest reachable index for each of ``n`` items that the pairs (a, b) link."""
    label = np.arange(n)
    while True:
        ra, rb = label[a], label[b]
        low = np.minimum(ra, rb)
        np.minimum.at(label, ra, low)
        np.minimum.at(label, rb, low)
        while not np.array_equal(up := label[label], label):
            label = up
        if np.array_equal(label[a], label[b]):
            return label


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: long), root being the smallest node it reaches.

    Alternates the large-star and small-star steps: each is an aggregate and a
    join on a node, so no component ever gathers in one task, and the number of
    rounds grows with the logarithm of the longest path. Nodes without an edge
    to another node are not returned.
    """
    down = stored(_descending(edges.select("a", "b")), "links")
    seen = None
    while seen != (now := _digest(down)):
        seen = now
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = _descending(large)
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.unionByName(low.select("a", F.col("low").alias("b")))
        down = stored(_descending(small), "links")
    roots = down.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(down.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _descending(edges: DataFrame) -> DataFrame:
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
