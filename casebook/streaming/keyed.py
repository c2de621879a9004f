"""Keyed tables merged in place, for updates that Parquet lacks.

A keyed table holds one row per key. A merge reads the stored rows of the incoming
keys only, combines them with the incoming rows and writes the result beside what is
stored; readers take the newest row of each key. So a merge writes as much as it
brings, however large the table is. Within a folder the rows are cut into buckets by
a hash of the key, and a merge reads no other buckets than its own.

Folders that cover equally many merges are joined once there are ``FAN_IN`` of them,
so a reader meets few folders and a row is written again only as often as the
logarithm of the number of merges. A small snapshot, written last, names the folders
that count. Stored rows are never overwritten, so a merge that stops part-way changes
nothing and can be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.store import nothing_stored

ADAPTIVE = "spark.sql.adaptive.enabled"
BUCKET = "_bucket"
DEFAULT_BUCKETS = 32
#: Folders of one size that are joined to a larger one.
FAN_IN = 8
SNAPSHOT = "n long, key string, n_buckets int, parts array<struct<name: string, level: int>>"


def bucket_of(key: str, n_buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(n_buckets)).cast("int")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Rows stored at ``path`` with ``schema``; an empty frame before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return spark.createDataFrame([], schema)


def _snapshot(spark: SparkSession, path: str) -> Row | None:
    return read_or_empty(spark, f"{path}/snapshots", SNAPSHOT).orderBy(F.desc("n")).first()


def _newest(spark: SparkSession, path: str, schema: T.StructType, key: str, parts: list[str], keys: DataFrame | None = None, buckets: list[int] | None = None) -> DataFrame:
    """The newest row of each key in the folders ``parts``, whose names ascend with their age."""
    full = T.StructType([*schema.fields, T.StructField("_part", T.StringType()), T.StructField(BUCKET, T.IntegerType())])
    rows = spark.read.schema(full).option("basePath", f"{path}/rows").parquet(*[f"{path}/rows/_part={p}" for p in parts])
    if keys is not None:
        # Before the rows of a key are compared, so that the others are not sorted for it.
        rows = rows.where(F.col(BUCKET).isin(buckets)).join(keys.select(key), key, "left_semi")
    if len(parts) > 1:
        rows = rows.groupBy(key).agg(F.max_by(F.struct(*schema.names), "_part").alias("_row")).select("_row.*")
    return rows.select(*schema.names)


def read_keyed(spark: SparkSession, path: str, schema: T.StructType, keys: DataFrame | None = None) -> DataFrame:
    """Stored rows, one per key; an empty frame when nothing is stored yet.

    With ``keys`` (a frame with the key column, which is read twice), only their rows,
    from only their buckets. ``schema`` may leave out columns that are not needed.
    """
    last = _snapshot(spark, path)
    if last is None:
        return spark.createDataFrame([], schema)
    parts = [p.name for p in last.parts]
    if keys is None:
        return _newest(spark, path, schema, last.key, parts)
    buckets = [r[0] for r in keys.select(bucket_of(last.key, last.n_buckets)).distinct().collect()]
    return _newest(spark, path, schema, last.key, parts, keys, buckets)


def put_rows(spark: SparkSession, path: str, rows: DataFrame, key: str, n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Store ``rows``, one per key, in the place of the stored rows of the same keys.

    Until the snapshot is written, readers and reruns see the rows from before. The
    first merge sets the number of buckets of the table.
    """
    last = _snapshot(spark, path)
    n, parts = (last.n + 1, [tuple(p) for p in last.parts]) if last else (1, [])
    n_buckets = last.n_buckets if last else n_buckets

    def write(what: DataFrame, level: int) -> tuple[str, int]:
        name = f"{n:012d}-{level}-{uuid.uuid4().hex}"
        cut = what.withColumn(BUCKET, bucket_of(key, n_buckets)).hint("rebalance", BUCKET)
        cut.write.partitionBy(BUCKET).parquet(f"{path}/rows/_part={name}")
        return name, level

    parts.append(write(rows, 0))
    while len(parts) >= FAN_IN and len({level for _, level in parts[-FAN_IN:]}) == 1:
        joined = _newest(spark, path, rows.schema, key, [name for name, _ in parts[-FAN_IN:]])
        parts[-FAN_IN:] = [write(joined, parts[-1][1] + 1)]
    spark.createDataFrame([(n, key, n_buckets, parts)], SNAPSHOT).coalesce(1).write.mode("append").parquet(f"{path}/snapshots")


def merge_keyed(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    key: str,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    n_buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Merge ``incoming`` rows into the keyed table at ``path``.

    ``combine(stored, incoming)`` returns one row for each incoming key; it sees
    the stored rows of those keys only. Rows without a key are left out.
    """
    # Persisted: the test for rows, the buckets and the merge all read the incoming rows.
    incoming = incoming.where(F.col(key).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not incoming.isEmpty():
            put_rows(spark, path, combine(read_keyed(spark, path, incoming.schema, incoming), incoming), key, n_buckets)
    finally:
        incoming.unpersist()


def each_batch_adaptive(handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a foreachBatch handler so that adaptive execution is on while it runs.

    Spark turns adaptive execution off in the session of a stream, as its state is
    tied to the number of partitions. What a handler does with its batch is free of
    that, and needs it: without, a "rebalance" before a write does nothing, and every
    task writes a file for every folder.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        adaptive = conf.get(ADAPTIVE)
        try:
            conf.set(ADAPTIVE, "true")
            handle(batch, batch_id)
        finally:
            conf.set(ADAPTIVE, adaptive)

    return run


def each_batch_persisted(handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a foreachBatch handler so the micro-batch is computed once, with adaptive execution on.

    A handler that runs several actions on its batch would otherwise re-run the
    micro-batch plan for each one, stateful steps included. The batch is
    released when the handler returns; a lost executor only means a recompute.
    """
    adaptive = each_batch_adaptive(handle)

    def run(batch: DataFrame, batch_id: int) -> None:
        # Persisted before adaptive execution is on: the plan of the batch itself stays as the stream made it.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            adaptive(batch, batch_id)
        finally:
            batch.unpersist()

    return run
