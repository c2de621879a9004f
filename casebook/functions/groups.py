"""Groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import fresh_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, first): for every node of ``links`` (a, b), the smallest node that it reaches over links.

    Nodes may be of any type that sorts, structs included. Each round takes over
    the smallest node known to the neighbours, then that node's own smallest, so
    long chains shorten quickly. Rounds are stored under the shared folder, and
    the last one is the first that changes nothing.
    """
    spark, path = links.sparkSession, fresh_dir(links.sparkSession, "linked_groups")
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both.distinct().write.parquet(f"{path}/links")
    both = spark.read.parquet(f"{path}/links")
    known = both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("first"))
    n, moving = 0, True
    while moving:
        heard = both.join(known.select(F.col("node").alias("b"), F.col("first").alias("_heard")), "b")
        heard = heard.groupBy(F.col("a").alias("node")).agg(F.min("_heard").alias("_heard"))
        nearer = known.join(heard, "node").select("node", F.col("first").alias("_was"), F.least("first", "_heard").alias("first"))
        own = known.select(F.col("node").alias("first"), F.col("first").alias("_own"))
        nearer.join(own, "first").select("node", "_was", F.least("first", "_own").alias("first")).write.parquet(f"{path}/round-{n}")
        moved = spark.read.parquet(f"{path}/round-{n}")
        moving = not moved.where("first <> _was").isEmpty()
        known, n = moved.select("node", "first"), n + 1
    return known
