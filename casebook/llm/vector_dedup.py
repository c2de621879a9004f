"""Near-duplicate vectors by an exact metric range join.

On unit vectors a cosine limit is a limit r on Euclidean distance. Pivots cut the
vectors of a label into cells, each vector's home being the nearest pivot. A
vector x within r of some member of cell p satisfies d(x, p) <= d(x, home) + 2r,
and lies no further than r beyond the plane halfway between the two pivots; it is
copied to every cell that passes both tests. Every link of a vector is then found
in its home cell alone, and the cells are joined independently. Large cells are
compared block by block in separate tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.links import components, local_components
from casebook.llm.tables import stored


def usable(vector: str) -> Column:
    """True where a vector has a length and all its components are finite."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1, in double precision; scaled first so that squares stay finite."""
    x = np.array(vectors.to_list(), dtype=np.float64)
    x = x.reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def pivots_of(rows: DataFrame, cell_rows: int, most: int) -> dict:
    """Pivots for every label with more than ``cell_rows`` vectors, at most about twice ``most`` in all."""
    cell_rows = max(cell_rows, -(-rows.count() // most))
    sizes = rows.groupBy("label", "size").agg(F.count("*").alias("n")).filter(F.col("n") > cell_rows)
    rank = F.row_number().over(Window.partitionBy("label", "size").orderBy(F.xxhash64("vec")))
    drawn = rows.join(F.broadcast(sizes), ["label", "size"]).withColumn("rank", rank)
    drawn = drawn.filter((F.col("rank") <= F.ceil(F.col("n") / cell_rows)) & (F.col("rank") <= most)).select("label", "size", "vec")
    return {key: unit_rows(part["vec"]) for key, part in drawn.toPandas().groupby(["label", "size"])}


def links(rows: DataFrame, least: float, cell_rows: int = 4096, most_pivots: int = 2048) -> DataFrame:
    """Link counts and a spanning forest of the links among distinct vectors.

    ``rows`` has id (unique), label, size (number of components), vec and copies.
    Returns (id, n, other): rows with n hold the copies linked to id, the rest link
    id to another vector of its component.
    """
    pivots = pivots_of(rows, cell_rows, most_pivots)
    reach = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-9

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, part in batch.groupby(["label", "size"]):
                p = pivots.get(key)
                if p is None:
                    yield part.assign(cell=0, home=True)
                    continue
                x = unit_rows(part["vec"])
                apart = np.sqrt(np.maximum(0, 2 - 2 * x @ p.T))
                home = apart.argmin(axis=1)
                own = apart[np.arange(len(x)), home][:, None]
                between = np.sqrt(np.maximum(1e-12, 2 - 2 * p @ p.T))[home]
                near = (apart <= own + 2 * reach) & (apart**2 - own**2 <= 2 * reach * between + 1e-9)
                near[np.arange(len(x)), home] = True
                row, cell = np.nonzero(near)
                yield part.iloc[row].assign(cell=cell, home=cell == home[row])

    columns = "id long, label long, size int, vec array<float>, copies long, cell int, home boolean"
    dealt = rows.select("id", "label", "size", "vec", "copies").mapInPandas(deal, columns)
    place = ["label", "size", "cell"]
    blocks = dealt.groupBy(place).agg(F.ceil(F.count("*") / (2 * cell_rows)).cast("int").alias("blocks"))
    blocked = dealt.join(blocks, place).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    left = blocked.filter("home").withColumn("a", F.col("block")).withColumn("b", F.explode(all_blocks)).withColumn("side", F.lit(0))
    right = blocked.withColumn("b", F.col("block")).withColumn("a", F.explode(all_blocks)).withColumn("side", F.lit(1))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        mine, all_rows = part[part["side"] == 0], part[part["side"] == 1]
        empty = pd.DataFrame({"id": [], "n": [], "other": []})
        if mine.empty or all_rows.empty:
            return empty
        x, y = unit_rows(mine["vec"]), unit_rows(all_rows["vec"])
        ids, others = mine["id"].to_numpy(), all_rows["id"].to_numpy()
        copies = all_rows["copies"].to_numpy()
        names, at = np.unique(np.concatenate([ids, others]), return_inverse=True)
        n, label = np.zeros(len(ids), np.int64), np.arange(len(names))
        for i in range(0, len(x), 512):
            near = (x[i : i + 512] @ y.T >= least) & (ids[i : i + 512, None] != others)
            n[i : i + 512] = near @ copies
            a, b = np.nonzero(near)
            a, b = np.append(at[i + a], np.arange(len(names))), np.append(at[len(ids) + b], label)
            label = local_components(len(names), a, b)
        linked = np.flatnonzero(label != np.arange(len(names)))
        return pd.concat([
            pd.DataFrame({"id": ids[n > 0], "n": n[n > 0], "other": None}),
            pd.DataFrame({"id": names[linked], "n": None, "other": names[label[linked]]}),
        ]).astype("Int64")

    pairs = left.unionByName(right).groupBy("label", "size", "cell", "a", "b")
    return pairs.applyInPandas(compare, "id long, n long, other long")


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Vectors link within a label if their cosine is at least ``least``. Exact copies
    are joined first and counted as links of each other. Rows without a label and
    unusable vectors link with nothing and are their own component. ``kept`` marks
    the smallest vec_id of each component.
    """
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<float>").alias("vec"))
    rows = rows.withColumn("usable", usable("vec") & F.col("label").isNotNull())
    groups = rows.filter("usable").groupBy("label", "vec").agg(F.min("vec_id").alias("low"), F.count("*").alias("copies"))
    groups = groups.withColumns({"id": F.xxhash64("label", "vec"), "size": F.size("vec")})
    groups = stored(groups, "distinct-vectors")
    found = stored(links(groups, least), "vector-links")
    counts = found.filter("n is not null").groupBy("id").agg(F.sum("n").alias("n"))
    roots = components(found.filter("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    rooted = groups.join(counts, "id", "left").join(roots, F.col("id") == F.col("node"), "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "id"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component"))
    facts = rooted.join(lowest, "root").select("id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("links"), "component")
    keyed = rows.select("vec_id", F.when(F.col("usable"), F.xxhash64("label", "vec")).alias("key"), F.xxhash64("vec_id").alias("spread"))
    joined = keyed.join(facts, (F.coalesce("key", "spread") == F.col("id")) & F.col("key").isNotNull(), "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all vectors with equal labels."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
