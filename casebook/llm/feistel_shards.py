"""Reproducible shuffle of rows into shards by a keyed permutation of row numbers.

Every row gets a global row number from its place in a hash order, without a
global sort. An alternating Feistel network permutes the numbers, and numbers
that leave the range walk on along their cycle until they fall into it. Shard
and slot follow from the permuted number by division, so the place of any row
number can be computed without the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.tables import stored

ROUNDS = 4


def permuted(x: Column, n: int, seed: int = 0) -> Column:
    """The place of row number ``x`` (0 to n-1) in a pseudo-random permutation of 0 to n-1.

    The network works on pairs of digits to the bases ``a`` and ``b`` with a*b
    just above n, so under one in sqrt(n) steps leaves the range. A cycle holds
    at most a*b-n numbers outside it; where that is over 64 steps, so many in a
    row have a probability below 1e-90, and such a row would raise an error.
    """
    a = max(1, math.isqrt(max(0, n - 1)) + 1)
    b = max(1, -(-n // a))
    left, right = F.lit(a).cast("long"), F.lit(b).cast("long")

    def turn(pair: Column, i: Column) -> Column:
        moved = F.pmod(pair["l"] + F.pmod(F.xxhash64(F.lit(seed), i, pair["r"]), left), left)
        return F.struct(moved.alias("l"), F.pmod(pair["r"] + F.pmod(F.xxhash64(i, F.lit(seed), moved), right), right).alias("r"))

    def network(v: Column) -> Column:
        start = F.struct(F.floor(v / right).cast("long").alias("l"), F.pmod(v, right).alias("r"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda p: p["l"] * right + p["r"])

    steps = F.sequence(F.lit(1), F.lit(max(1, min(a * b - n, 64))))
    walked = F.aggregate(steps, network(x.cast("long")), lambda v, _: F.when(v < n, v).otherwise(network(v)))
    return F.when(walked < n, walked).otherwise(F.raise_error(F.lit("row number left its range")).cast("long"))


def numbered(rows: DataFrame, keys: list[str], n: int, bucket_rows: int = 100_000) -> DataFrame:
    """``rows`` with ``row_number`` from 0 to n-1 in an order that only ``keys`` decide.

    Rows are dealt to hash buckets, numbered inside each, and moved up by the
    rows of the buckets before. Only rows equal in all keys can swap numbers.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(max(1, -(-n // bucket_rows)))).alias("_bucket")
    dealt = rows.select(*[c for c in rows.columns if c != "row_number"], bucket)
    counts = dealt.groupBy("_bucket").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = dealt.withColumn("_place", F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys)))
    return inside.join(starts, "_bucket").withColumn("row_number", F.col("_start") + F.col("_place") - 1).drop(
        "_bucket", "_start", "_place"
    )


def sharded(rows: DataFrame, keys: list[str], shards: int = 8, seed: int = 0) -> DataFrame:
    """``rows`` with ``row_number``, ``shard`` (0 to shards-1) and ``slot`` (gapless from 0 in each shard).

    The shards' row counts differ by one at most. Null keys count as a value.
    Reads ``rows`` twice, so pass a stored table where that is dear. Columns of
    ``rows`` named like the new ones are replaced.
    """
    n = rows.count()
    place = permuted(F.col("row_number"), n, seed)
    placed = numbered(rows, keys, n).withColumn("_at", place)
    return placed.withColumns(
        {"shard": F.pmod("_at", F.lit(shards)).cast("int"), "slot": F.floor(F.col("_at") / shards).cast("long")}
    ).drop("_at")


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, with row counts that differ by one at most."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sizes = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    placed = sharded(stored(sizes, "sizes"), ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
