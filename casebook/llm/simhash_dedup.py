"""Near-copies of documents by SimHash fingerprints, found by meeting in the middle.

Two fingerprints within ``2r`` bits of each other share at least one value
within ``r`` bits of both. Every fingerprint therefore stands for its whole
ball of radius ``r``, the variants are brought together by value, and equal
variants reveal the pairs. A variant's cell is the parity of interleaved bit
groups, so a flipped bit changes one parity bit: a fingerprint travels once to
each cell its ball touches, and the variants themselves are made inside the
task that compares them. The number of cells follows the number of distinct
fingerprints, so the work of one task stays the same at any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.links import components, local_components
from casebook.llm.tables import stored

BITS = 64
#: Shingles turned into bits at once, which bounds the memory for one long text.
CHUNK = 1 << 16


def simhash(text: str | None, words: int) -> int:
    """The signed 64-bit fingerprint of a text's word shingles; 0 for a text without words."""
    parts = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not parts:
        return 0
    if len(parts) < words:
        shingles, n = iter([b" ".join(parts)]), 1
    else:
        shingles, n = map(b" ".join, zip(*(parts[i:] for i in range(words)))), len(parts) - words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, CHUNK):
        part = hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: str | Column, words: int = 4) -> Column:
    """SimHash of a text column: A-Z in lower case, words split at ASCII white space, repeats counted."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return of(text)


def _balls(radius: int, groups: int) -> dict[int, np.ndarray]:
    """The masks of up to ``radius`` flipped bits, by the parity bits that they change."""
    masks: dict[int, list[int]] = {}
    for n in range(radius + 1):
        for bits in combinations(range(BITS), n):
            moved = 0
            for bit in bits:
                moved ^= 1 << (bit % groups) if groups else 0
            masks.setdefault(moved, []).append(sum(1 << bit for bit in bits))
    return {k: np.array(v, np.uint64) for k, v in masks.items()}


def _cells(prints: np.ndarray, groups: int) -> np.ndarray:
    cells = np.zeros(len(prints), np.int64)
    for g in range(groups):
        own = np.uint64(sum(1 << bit for bit in range(g, BITS, groups)))
        cells |= (np.bitwise_count(prints & own) & 1).astype(np.int64) << g
    return cells


def near_pairs(prints: DataFrame, max_bits: int = 4, cell_variants: int = 2_000_000) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (column ``fp``) within ``max_bits`` bits.

    Each returned pair lies in one component of the links; a dense cell returns a
    spanning forest of its pairs rather than all of them. Odd distances use the
    next larger ball and the check on the pair.
    """
    radius = (max_bits + 1) // 2
    ball = sum(len(v) for v in _balls(radius, 0).values())
    groups = int(np.ceil(np.log2(max(1.0, prints.count() * ball / cell_variants))))
    groups = min(groups, BITS // 2)
    balls = _balls(radius, groups)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fp = batch["fp"].to_numpy(np.int64)
            home = _cells(fp.view(np.uint64), groups)
            for moved in balls:
                yield pd.DataFrame({"cell": home ^ moved, "fp": fp})

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        fp = rows["fp"].to_numpy(np.int64).view(np.uint64)
        moved = _cells(fp, groups) ^ key[0]
        variants, owners = [], []
        for m in np.unique(moved):
            at = np.flatnonzero(moved == m)
            variants.append((fp[at, None] ^ balls[int(m)]).ravel())
            owners.append(np.repeat(at, len(balls[int(m)])))
        variant, owner = np.concatenate(variants), np.concatenate(owners)
        order = np.argsort(variant)
        variant, owner = variant[order], owner[order]
        same = np.flatnonzero(variant[1:] == variant[:-1])
        # Neighbours in a run of equal variants chain the whole run together.
        a, b = owner[same], owner[same + 1]
        near = np.bitwise_count(fp[a] ^ fp[b]) <= max_bits
        if max_bits % 2:
            a, b, near = _all_in_runs(variant, owner, fp, max_bits)
        label = local_components(len(fp), a[near], b[near])
        linked = np.flatnonzero(label != np.arange(len(fp)))
        return pd.DataFrame({"a": fp[linked].view(np.int64), "b": fp[label[linked]].view(np.int64)})

    cells = prints.select("fp").mapInPandas(send, "cell long, fp long")
    return cells.groupBy("cell").applyInPandas(meet, "a long, b long")


def _all_in_runs(variant: np.ndarray, owner: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple:
    """All pairs in each run of equal variants that pass the check, by growing offsets within the runs."""
    a, b, step = [], [], 1
    at = np.flatnonzero(variant[1:] == variant[:-1])
    while len(at):
        x, y = owner[at], owner[at + step]
        near = np.bitwise_count(fp[x] ^ fp[y]) <= max_bits
        a.append(x[near])
        b.append(y[near])
        step += 1
        at = at[at + step < len(variant)]
        at = at[variant[at] == variant[at + step]]
    a, b = np.concatenate(a or [np.zeros(0, int)]), np.concatenate(b or [np.zeros(0, int)])
    return a, b, np.ones(len(a), bool)


def near_copy_groups(rows: DataFrame, id_col: str = "doc_id", fp_col: str = "fp", max_bits: int = 4) -> DataFrame:
    """``rows`` with ``component_id``: the smallest id whose fingerprint the row's own reaches by links.

    Reads ``rows`` several times, so pass a stored table. Rows without an id take
    part like any other; a component of such rows only has a null id. A null
    fingerprint links with nothing and has a null component.
    """
    by_print = rows.filter(F.col(fp_col).isNotNull()).groupBy(F.col(fp_col).alias("fp")).agg(F.min(id_col).alias("low"))
    roots = components(near_pairs(by_print, max_bits)).withColumnRenamed("node", "fp")
    rooted = by_print.join(roots, "fp", "left").select("fp", "low", F.coalesce("root", "fp").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("_component"))
    groups = rooted.join(lowest, "root").select(F.col("fp").alias("_fp"), F.col("root").alias("_root"), "_component")
    joined = rows.join(groups, rows[fp_col] == groups["_fp"], "left")
    kept = [rows[c] for c in rows.columns if c not in ("component_id", "component_print")]
    return joined.select(*kept, F.col("_component").alias("component_id"), F.col("_root").alias("component_print"))


def drop_near_copies(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each group of near-copies, the one with the smallest doc_id, with the columns of ``docs``."""
    marked = stored(docs.withColumn("_print", fingerprint("text", words)), "fingerprints")
    groups = near_copy_groups(marked, fp_col="_print", max_bits=max_bits)
    first = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return first.dropDuplicates(["component_print"]).select(*docs.columns)


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    prints = stored(docs.select("doc_id", fingerprint("text").alias("fp")), "fingerprints")
    return near_copy_groups(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
