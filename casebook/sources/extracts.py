"""Raw extract readers with declared schemas.

Every table is one Parquet dataset ``<base>/<name>.parquet``. Schemas are
declared rather than inferred so that a drifting extract fails loudly, and
timestamps are read as ``timestamp_ntz``: the extracts carry wall-clock times
without a zone and no job shifts them through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D, _B = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.BooleanType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "applications": _schema(
        ("app_id", _L), ("rev", _I), ("updated_at", _TS), ("party_id", _L), ("broker_id", _L),
        ("channel", _S), ("product_code", _S), ("received_at", _TS), ("status", _S),
        ("sum_insured", _MONEY), ("notes", _S),
    ),
    "review_tasks": _schema(
        ("task_id", _L), ("app_id", _L), ("task_type", _S), ("assignee", _S),
        ("created_at", _TS), ("completed_at", _TS), ("outcome", _S),
    ),
    "applicants": _schema(
        ("party_id", _L), ("party_type", _S), ("display_name", _S), ("segment", _S),
        ("region_code", _S), ("birth_date", _D), ("created_at", _TS),
    ),
    "partner_applicants": _schema(
        ("party_id", _L), ("party_type", _S), ("display_name", _S), ("birth_date", _D), ("created_at", _TS),
    ),
    "case_events": _schema(
        ("event_id", _L), ("app_id", _L), ("ts", _TS), ("stage", _S), ("actor", _S),
        ("source", _S), ("ingested_at", _TS), ("payload", _S),
    ),
    "brokers": _schema(
        ("broker_id", _L), ("broker_name", _S), ("region_code", _S), ("tier", _S),
        ("onboarded_on", _D), ("active", _B),
    ),
    "products": _schema(
        ("product_code", _S), ("product_name", _S), ("line_of_business", _S), ("launched_on", _D),
    ),
    "territories": _schema(
        ("region_code", _S), ("region_name", _S), ("country", _S), ("cat_zone", _S),
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Extracts:
    """Lazy access to the raw extracts under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
