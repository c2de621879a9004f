"""Stored report tables: month-partitioned Parquet folders.

Reports are written with dynamic partition overwrite, so a write replaces
exactly the months it contains and leaves every other stored month alone;
writing the same report twice gives the same stored rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nothing_stored(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet, and for no other reason."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def write_monthly(df: DataFrame, path: str, month: str = "month") -> None:
    """Store ``df`` under ``path`` partitioned by ``month``, replacing only its months.

    Rows are clustered by month first, so each stored month is written by one
    task (one file per month) instead of one small file per task and month.
    """
    (
        df.repartition(month)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(month)
        .parquet(path)
    )


def read_monthly(spark: SparkSession, path: str, month: str = "month", columns: list[str] | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """Read a month-partitioned report back, ``month`` first as a date.

    A report with no rows stores no month folder; with ``schema`` given, such a
    report reads back as an empty frame of that schema.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if schema is None or not nothing_stored(error):
            raise
        return spark.createDataFrame([], schema).select(*(columns or schema.fieldNames()))
    df = df.withColumn(month, F.col(month).cast("date"))
    cols = columns or [month] + [c for c in df.columns if c != month]
    return df.select(*cols)


def stored_months(spark: SparkSession, path: str, month: str = "month") -> DataFrame:
    """Months present in a stored report, with their row counts."""
    return read_monthly(spark, path, month).groupBy(month).agg(F.count(F.lit(1)).alias("n_rows"))
