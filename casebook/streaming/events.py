"""Stage-log streams: ingest with quarantine, stage counts and transitions.

The stage log lands as files in arrival order. Rows are validated as in the
batch reports; bad rows go to a quarantine with their first failing reason.
Redelivered events are dropped by Spark's streaming deduplication on
event_id. No watermark bounds that state, because a redelivery or a late event
may come at any time and none may be dropped; the state is keyed by event_id
and spread over the shuffle partitions of the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import month_of, norm_code
from ..operators.stages import reject_reason
from ..sources.extracts import SCHEMAS
from .keyed import BUCKET, DEFAULT_BUCKETS, bucket_of, each_batch_adaptive, each_batch_persisted, read_or_empty

#: The ids of all events ever seen do not fit in memory; RocksDB keeps them on disk, within one bound for each executor.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

EVENT_COLUMNS = [f.name for f in SCHEMAS["case_events"].fields]


def read_event_stream(spark: SparkSession, source: str, max_files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS["case_events"])
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(source)
    )


def unique_clean(stream: DataFrame) -> DataFrame:
    """Clean rows with the stage normalised, each event_id once across batches."""
    return (
        stream.where(reject_reason().isNull())
        .withColumn("stage", norm_code("stage"))
        .dropDuplicates(["event_id"])
        .select(*EVENT_COLUMNS)
    )


def event_ingest(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_batch: int = 1) -> DataFrame:
    """Store clean events once per event_id under ``out/events``, bad rows under ``out/quarantine``.

    One streaming query reads the log once: rows are tagged with their first
    failing reason, redeliveries are dropped by event_id (copies share their
    reason), and each micro-batch writes its clean and bad rows into folders
    named by the batch id, so a replayed batch overwrites its own output.
    """
    tagged = (
        read_event_stream(spark, source, max_files_per_batch)
        .withColumn("reason", reject_reason())
        .withColumn("stage", F.when(F.col("reason").isNull(), norm_code("stage")).otherwise(F.col("stage")))
        .dropDuplicates(["event_id"])
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("reason").isNull()).select(*EVENT_COLUMNS).write.mode("overwrite").parquet(
            f"{out}/events/_batch={batch_id}"
        )
        batch.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            f"{out}/quarantine/_batch={batch_id}"
        )

    run_batches(tagged, checkpoint, handle)
    return read_or_empty(spark, f"{out}/events/_batch=*", SCHEMAS["case_events"])


def run_batches(stream: DataFrame, checkpoint: str, handle, read_once: bool = False) -> None:
    """Pass what is new in ``stream`` to ``handle``, batch by batch, with its state on disk.

    A batch is persisted while it is handled, unless ``handle`` reads it only once.
    """
    conf = stream.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_ON_DISK}
    each_batch = each_batch_adaptive if read_once else each_batch_persisted
    writer = stream.writeStream.foreachBatch(each_batch(handle)).option("checkpointLocation", checkpoint)
    try:
        for name, value in STATE_ON_DISK.items():
            conf.set(name, value)
        q = writer.trigger(availableNow=True).start()  # takes a copy of the settings
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    q.awaitTermination()


def streaming_stage_counts(spark: SparkSession, source: str, store: str, checkpoint: str,
                           max_files_per_batch: int = 1) -> DataFrame:
    """Monthly stage entries and distinct applications, kept current from the stream.

    Each batch of new unique events adds its (month, stage, app_id) counts under
    ``store/app_counts/_batch=<id>/month=<m>`` (a replayed batch overwrites its own folder)
    and then recomputes only the months it touched into ``store/stage_counts``,
    partitioned by month. Late events simply touch an older month.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = (
            batch.groupBy(month_of("ts").alias("month"), "stage", "app_id")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        counts.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(f"{store}/app_counts/_batch={batch_id}")
        months = [r[0] for r in counts.select("month").distinct().collect()]
        if not months:
            return
        # Stored as _batch=<id>/month=<m>: the month filter prunes to the touched months.
        allc = spark.read.parquet(f"{store}/app_counts").withColumn("month", F.col("month").cast("date"))
        summary = (
            allc.where(F.col("month").isin(months))
            .groupBy("month", "stage", "app_id").agg(F.sum("n").alias("n"))
            .groupBy("month", "stage")
            .agg(F.sum("n").cast("long").alias("n_events"), F.count(F.lit(1)).alias("n_cases"))
        )
        (
            summary.repartition("month").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("month")
            .parquet(f"{store}/stage_counts")
        )

    run_batches(unique_clean(read_event_stream(spark, source, max_files_per_batch)), checkpoint, handle)
    out = read_or_empty(spark, f"{store}/stage_counts", STAGE_COUNT_SCHEMA)
    return out.select(F.col("month").cast("date"), "stage", "n_events", "n_cases")


STAGE_COUNT_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()), T.StructField("n_events", T.LongType()),
    T.StructField("n_cases", T.LongType()), T.StructField("month", T.DateType()),
])

#: Stored events of the transitions, by batch and month.
EVENT_SCHEMA = "app_id long, ts timestamp_ntz, event_id long, stage string, _batch long, month date"
EVENT = "struct<ts: timestamp_ntz, event_id: bigint, stage: string>"
DAY_SCHEMA = (
    f"app_id long, day date, head {EVENT}, tail {EVENT}, "
    f"moves array<struct<from_stage: string, to_stage: string, n: bigint, seconds: bigint>>, _batch long, {BUCKET} int"
)
CHANGE_SCHEMA = "month date, from_stage string, to_stage string, n long, seconds long"


def day_moves(events: DataFrame) -> DataFrame:
    """Each application's days: first event, last event, and counts and seconds of the moves between them.

    ``events`` are clean and unique. A day is a few rows of stage pairs, however many events it has.
    """
    event, next_event = F.struct("ts", "event_id", "stage"), F.col("_next")
    by_day = Window.partitionBy("app_id", "day").orderBy("ts", "event_id")
    e = events.withColumn("day", F.to_date("ts")).withColumn("_next", F.lead(event).over(by_day))
    seconds = F.timestamp_diff("SECOND", F.col("ts"), next_event["ts"])
    moves = e.groupBy("app_id", "day", F.col("stage").alias("from_stage"), next_event["stage"].alias("to_stage")).agg(
        F.min(event).alias("head"), F.max(event).alias("tail"), F.count("_next").alias("n"), F.sum(seconds).alias("seconds")
    )
    move = F.when(F.col("to_stage").isNotNull(), F.struct("from_stage", "to_stage", "n", "seconds"))
    return moves.groupBy("app_id", "day").agg(F.min("head").alias("head"), F.max("tail").alias("tail"), F.collect_list(move).alias("moves"))


def month_changes(days: DataFrame) -> DataFrame:
    """(month, from_stage, to_stage, n, seconds) by which the moves of ``after`` differ from those of ``before``.

    ``days`` has app_id, day and both states of it, which are null where a day
    did not exist. Moves from one day to the next count in the month of the later.
    """
    states = F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("d")), F.struct(F.lit(1).alias("sign"), F.col("after").alias("d")))
    d = days.select("app_id", "day", F.explode(states).alias("s")).select("app_id", "day", "s.sign", "s.d.*").where("head IS NOT NULL")
    before = F.lag("tail").over(Window.partitionBy("app_id", "sign").orderBy("day"))
    seconds = F.timestamp_diff("SECOND", F.col("_tail.ts"), F.col("head.ts"))
    first = F.struct(
        F.col("_tail.stage").alias("from_stage"), F.col("head.stage").alias("to_stage"), F.lit(1).cast("long").alias("n"), seconds.alias("seconds")
    )
    moves = F.when(F.col("_tail").isNull(), F.col("moves")).otherwise(F.concat("moves", F.array(first)))
    each = d.withColumn("_tail", before).select("sign", month_of("day").alias("month"), F.explode(moves).alias("m")).select("sign", "month", "m.*")
    sums = each.groupBy("month", "from_stage", "to_stage").agg(
        F.sum(F.col("sign") * F.col("n")).alias("n"), F.sum(F.col("sign") * F.col("seconds")).alias("seconds")
    )
    return sums.where("n <> 0 OR seconds <> 0")


def streaming_stage_transitions(spark: SparkSession, source: str, store: str, checkpoint: str,
                                max_files_per_batch: int = 1, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Stage transitions kept current from the stream, late events included.

    A batch pairs events again only on the days it touches, and only of its own
    applications: ``store/events`` gives the other events of those days, and
    ``store/days`` one row for each day of an application, which link the days.
    ``store/changes`` gets the difference that the batch makes to the monthly
    counts, so that their sums are the result. A late event that falls between
    two stored events thus takes their transition back and adds two. A repeated
    batch reads what was stored before it and replaces its own files.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        months = [r[0] for r in batch.select(month_of("ts")).distinct().collect()]
        apps = batch.select("app_id").distinct()
        buckets = [r[0] for r in apps.select(bucket_of("app_id", n_buckets)).distinct().collect()]
        earlier = F.col("_batch") < batch_id
        fields = ["app_id", "ts", "event_id", "stage"]

        stored = read_or_empty(spark, f"{store}/events", EVENT_SCHEMA).where(earlier & F.col("month").isin(months))
        days = batch.select("app_id", F.to_date("ts").alias("day")).distinct()
        same_day = stored.withColumn("day", F.to_date("ts")).join(days, ["app_id", "day"], "left_semi")
        new = day_moves(batch.select(fields).unionByName(same_day.select(fields))).withColumn(BUCKET, bucket_of("app_id", n_buckets))
        new.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{store}/days/_batch={batch_id}")

        known = read_or_empty(spark, f"{store}/days", DAY_SCHEMA).where(F.col(BUCKET).isin(buckets) & (F.col("_batch") <= batch_id))
        state = F.struct("head", "tail", "moves")
        both = known.join(apps, "app_id", "left_semi").groupBy("app_id", "day").agg(
            F.max_by(F.when(earlier, state), F.when(earlier, F.col("_batch"))).alias("before"), F.max_by(state, "_batch").alias("after")
        )
        month_changes(both).write.mode("overwrite").parquet(f"{store}/changes/_batch={batch_id}")

        own = batch.select(*fields, month_of("ts").alias("month")).hint("rebalance", "month")
        own.write.mode("overwrite").partitionBy("month").parquet(f"{store}/events/_batch={batch_id}")

    run_batches(unique_clean(read_event_stream(spark, source, max_files_per_batch)), checkpoint, handle)
    sums = read_or_empty(spark, f"{store}/changes", CHANGE_SCHEMA).groupBy("month", "from_stage", "to_stage")
    return (
        sums.agg(F.sum("n").alias("n_transitions"), F.try_divide(F.sum("seconds"), F.sum("n")).alias("avg_seconds"))
        .where("n_transitions > 0")
    )
