"""Nearest neighbours by inner product through multi-index hashing.

A rotation learned on a sample turns vectors into binary codes. A code is cut
into bytes, and each byte position has its own index from byte value to rows.
By the pigeonhole principle, a code within ``r`` bits of a query is close to it in
at least one byte, so probing the nearby values of each byte finds every such
code. The rows found are ranked by their exact products. The radius is measured:
it covers the wanted share of the true neighbours of a sample of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.tables import stored
from casebook.llm.vector_dedup import usable

NEAR_BYTES = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.to_list(), dtype=np.float64).reshape(len(vectors), -1)


def learn_rotation(sample: np.ndarray, norm: float, rounds: int = 30, seed: int = 0) -> np.ndarray:
    """Projection to at least 8 bits, a multiple of 8, whose signs keep angles well (iterative quantization).

    ``norm`` is the largest vector length. Vectors get one more component that
    makes all their lengths equal, which turns the largest product into the
    smallest angle; queries have 0 there.
    """
    rng = np.random.default_rng(seed)
    x = extended(sample, norm)
    d = x.shape[1]
    bits = max(8, (d - 1) // 8 * 8)
    if bits > d:
        return rng.standard_normal((d, bits))
    _, axes = np.linalg.eigh(x.T @ x)
    axes = axes[:, ::-1][:, :bits]
    v = x @ axes
    turn = np.linalg.qr(rng.standard_normal((bits, bits)))[0]
    for _ in range(rounds):
        u, _, w = np.linalg.svd(np.where(v @ turn >= 0, 1.0, -1.0).T @ v)
        turn = (u @ w).T
    return axes @ turn


def extended(x: np.ndarray, norm: float) -> np.ndarray:
    rest = np.maximum(0.0, 1 - ((x / norm) ** 2).sum(axis=1))
    return np.hstack([x / norm, np.sqrt(rest)[:, None]])


def codes(x: np.ndarray, norm: float, rotation: np.ndarray, query: bool = False) -> np.ndarray:
    """Rows of code bytes."""
    y = np.hstack([x / norm, np.zeros((len(x), 1))]) if query else extended(x, norm)
    return np.packbits(y @ rotation >= 0, axis=1)


def products(x: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Inner products, each row summed in the same order, so that equal rows get equal results."""
    return (x * q).sum(axis=1)


def best(x: np.ndarray, ids: np.ndarray, q: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and products of the k largest products, ties to smaller ids."""
    rough = x @ q
    if len(rough) > k:
        limit = np.partition(rough, -k)[-k]
        some = np.flatnonzero(rough >= limit - 1e-9 * max(1.0, np.abs(rough).max()))
    else:
        some = np.arange(len(rough))
    exact = products(x[some], q)
    order = np.lexsort([ids[some], -exact])[:k]
    return some[order], exact[order]


class ByteIndex:
    """For each byte position and value, the rows whose byte lies within the probed distance."""

    def __init__(self, rows: np.ndarray, radius: int) -> None:
        self.rows, self.radius, n = rows, radius, rows.shape[1]
        # Of n bytes that differ in r bits together, one of the first r % n + 1 has at most r // n, or another fewer.
        self.reach = [radius // n - (j > radius % n) for j in range(n)]
        self.tables: dict[tuple[int, int], np.ndarray] = {}

    def find(self, code: np.ndarray) -> np.ndarray:
        """Rows whose whole code lies within the radius."""
        hit = np.zeros(len(self.rows), bool)
        for j, value in enumerate(code):
            if self.reach[j] >= 0:
                if (j, value) not in self.tables:
                    self.tables[j, value] = (NEAR_BYTES[value] <= self.reach[j])[self.rows[:, j]]
                hit |= self.tables[j, value]
        at = np.flatnonzero(hit)
        return at[np.bitwise_count(self.rows[at] ^ code).sum(axis=1) <= self.radius]


def measured_radius(vectors: DataFrame, queries: DataFrame, k: int, share: float, norm: float, rotation: np.ndarray, most: int) -> int:
    """The code distance that covers ``share`` of the true neighbours of at most ``most`` queries."""
    sample = queries.orderBy(F.xxhash64("id")).limit(most).toPandas()
    q, q_ids = matrix(sample["vec"]), sample["id"].to_numpy()
    q_codes = codes(q, norm, rotation, query=True)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, ids = matrix(batch["vec"]), batch["id"].to_numpy()
            own = codes(x, norm, rotation)
            for i in range(len(q)):
                others = np.flatnonzero(ids != q_ids[i])
                at, score = best(x[others], ids[others], q[i], k)
                bits = np.bitwise_count(own[others[at]] ^ q_codes[i]).sum(axis=1)
                yield pd.DataFrame({"query": i, "score": score, "bits": bits.astype(np.int64)})

    found = vectors.select("id", "vec").mapInPandas(nearest, "query long, score double, bits long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "bits"))
    top = found.withColumn("rank", rank).filter(F.col("rank") <= k)
    return int(top.agg(F.percentile("bits", F.lit(share))).first()[0] or 0) + 1


def search(vectors: DataFrame, queries: DataFrame, k: int, radius: int, norm: float, rotation: np.ndarray, block_rows: int) -> DataFrame:
    """The k best rows of ``vectors`` within the radius of each query, both in blocks that meet pair by pair."""
    blocks = [F.lit(max(1, -(-df.count() // block_rows))) for df in (queries, vectors)]
    block = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    left = queries.select("id", "vec", block(blocks[0]).alias("a")).withColumn("b", every(blocks[1]))
    right = vectors.select("id", "vec", block(blocks[1]).alias("b")).withColumn("a", every(blocks[0]))

    def meet(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(asked) and len(rows):
            x, ids = matrix(rows["vec"]), rows["id"].to_numpy()
            index, q = ByteIndex(codes(x, norm, rotation), radius), matrix(asked["vec"])
            for query_id, own, code in zip(asked["id"], q, codes(q, norm, rotation, query=True)):
                at = index.find(code)
                at = at[ids[at] != query_id]
                near, score = best(x[at], ids[at], own, k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at[near]], "score": score}))
        return pd.concat(out)

    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(meet, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, share: float = 0.97, sample: int = 8192, block_rows: int = 8192
) -> DataFrame:
    """query_id, rank, vec_id, score: the k rows with the largest product for each query row of ``vectors``.

    ``vectors`` has vec_id and embedding. A query's own vec_id is no answer, and a
    repeated query counts once. Vectors that are null, zero or not finite, and
    those of another length than most, take no part, nor do rows without vec_id. A
    query with fewer than k rows within the radius searches all codes instead.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & usable("embedding"))
    rows = rows.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vec"), is_query.alias("asks"))
    length = rows.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = stored(rows.filter(F.size("vec") == length["n"]), "vectors")
    queries = rows.filter("asks").dropDuplicates(["id"])
    squares = F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x)
    norm = float(rows.agg(F.max(F.sqrt(squares))).first()[0])
    rotation = learn_rotation(matrix(rows.orderBy(F.xxhash64("id")).limit(sample).toPandas()["vec"]), norm)
    radius = measured_radius(rows, queries, k, share, norm, rotation, 128)
    found = stored(search(rows, queries, k, radius, norm, rotation, block_rows), "neighbours")
    full = found.groupBy("query_id").count().filter(F.col("count") >= k)
    short = stored(queries.join(full, F.col("id") == F.col("query_id"), "left_anti"), "short-queries")
    if short.isEmpty():
        return found
    whole = search(rows, short, k, rotation.shape[1], norm, rotation, block_rows)
    return found.join(full, "query_id", "left_semi").select(found.columns).unionByName(whole)


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
