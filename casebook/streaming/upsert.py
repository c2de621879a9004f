"""Current-header and cases tables kept up to date from arriving extract rows.

Header versions and task rows arrive in batches of any size. Both merges are
order-free: a header is replaced only by a greater rev, and an application's
last completion only by a later one, so batch boundaries and replays never
change the stored result. After each batch the cases of its applications, and
no others, are rebuilt from the stored headers and completions with the same
rules as the full cases build.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.cases import CASE_COLUMNS, HEADER_FIELDS, cases_from_headers, current_headers, party_attributes
from ..runtime import shared_root
from ..sources.extracts import SCHEMAS
from .keyed import DEFAULT_BUCKETS, each_batch_persisted, merge_keyed, put_rows, read_keyed

APP_COLUMNS = [f.name for f in SCHEMAS["applications"].fields]
#: What a case takes from its header; the notes, for one, stay unread.
HEADER_SCHEMA = T.StructType([f for f in SCHEMAS["applications"].fields if f.name in ("app_id", *HEADER_FIELDS)])
CASE_SCHEMA = T.StructType([
    T.StructField("case_id", T.LongType()), T.StructField("party_id", T.LongType()),
    T.StructField("broker_id", T.LongType()), T.StructField("product_code", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()), T.StructField("status", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)), T.StructField("segment", T.StringType()),
    T.StructField("region_code", T.StringType()), T.StructField("quality", T.StringType()),
])
COMPLETION_SCHEMA = T.StructType([
    T.StructField("app_id", T.LongType()), T.StructField("last_completed_at", T.TimestampNTZType()),
])


def newer_headers(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per app_id the row with the greatest rev; on an equal rev the stored row stays."""
    rest = [c for c in APP_COLUMNS if c not in ("app_id", "rev")]
    both = stored.withColumn("_stored", F.lit(1)).unionByName(incoming.withColumn("_stored", F.lit(0)))
    return (
        both.groupBy("app_id")
        .agg(F.max(F.struct("rev", "_stored", *rest)).alias("_h"))
        .select("app_id", "_h.rev", *[f"_h.{c}" for c in rest])
    )


def upsert_headers(spark: SparkSession, path: str, batch: DataFrame, n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge one batch of application rows into the header table at ``path``."""
    merge_keyed(spark, path, current_headers(batch).select(*APP_COLUMNS), "app_id", newer_headers, n_buckets)


def later_completions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return stored.unionByName(incoming).groupBy("app_id").agg(F.max("last_completed_at").alias("last_completed_at"))


def upsert_completions(spark: SparkSession, path: str, tasks: DataFrame, n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge one batch of review task rows into the last-completion table."""
    inc = (
        tasks.where(F.col("app_id").isNotNull())
        .groupBy("app_id")
        .agg(F.max("completed_at").alias("last_completed_at"))
    )
    merge_keyed(spark, path, inc, "app_id", later_completions, n_buckets)


class CaseStore:
    """A cases table under ``root`` kept current batch by batch.

    ``root/headers`` and ``root/completions`` hold the merged inputs and
    ``root/cases`` the cases, all bucketed by application.
    """

    def __init__(self, spark: SparkSession, root: str, applicants: DataFrame, n_buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root
        shared_root(spark)
        # Applicants are read whole once; their attributes are checkpointed so
        # each batch's refresh reuses them instead of re-aggregating the extract.
        self.parties = party_attributes(applicants).checkpoint(eager=True)
        self.n_buckets = n_buckets

    @property
    def headers_path(self) -> str:
        return f"{self.root}/headers"

    @property
    def completions_path(self) -> str:
        return f"{self.root}/completions"

    @property
    def cases_path(self) -> str:
        return f"{self.root}/cases"

    def merge_applications(self, batch: DataFrame) -> None:
        upsert_headers(self.spark, self.headers_path, batch, self.n_buckets)
        self._refresh(batch)

    def merge_tasks(self, batch: DataFrame) -> None:
        upsert_completions(self.spark, self.completions_path, batch, self.n_buckets)
        self._refresh(batch)

    def _refresh(self, batch: DataFrame) -> None:
        """Store the cases of the applications in ``batch`` anew."""
        keys = batch.where(F.col("app_id").isNotNull()).select("app_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            h = read_keyed(self.spark, self.headers_path, HEADER_SCHEMA, keys)
            c = read_keyed(self.spark, self.completions_path, COMPLETION_SCHEMA, keys)
            put_rows(self.spark, self.cases_path, cases_from_headers(h, c, self.parties), "case_id", self.n_buckets)
        finally:
            keys.unpersist()

    def cases(self) -> DataFrame:
        return read_keyed(self.spark, self.cases_path, CASE_SCHEMA).select(*CASE_COLUMNS)


def _run_stream(spark: SparkSession, source: str, table: str, checkpoint: str, handle, max_files: int) -> None:
    q = (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files)
        .parquet(source)
        .writeStream.foreachBatch(each_batch_persisted(lambda df, _id: handle(df)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def application_upsert(spark: SparkSession, source: str, store: str, checkpoint: str,
                       max_files_per_batch: int = 1, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge application extract files landing in ``source`` into the header table."""
    _run_stream(
        spark, source, "applications", checkpoint,
        lambda df: upsert_headers(spark, store, df, n_buckets), max_files_per_batch,
    )
    return read_keyed(spark, store, SCHEMAS["applications"])


def cases_incremental(spark: SparkSession, applications_source: str, tasks_source: str, applicants: DataFrame,
                      store: str, checkpoint: str, max_files_per_batch: int = 1,
                      n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Keep the cases table under ``store`` current from two landing folders."""
    cs = CaseStore(spark, store, applicants, n_buckets)
    _run_stream(spark, applications_source, "applications", f"{checkpoint}/applications",
                cs.merge_applications, max_files_per_batch)
    _run_stream(spark, tasks_source, "review_tasks", f"{checkpoint}/review_tasks",
                cs.merge_tasks, max_files_per_batch)
    return cs.cases()
