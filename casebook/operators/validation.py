"""Data-quality checks run before reporting, and the point-in-time status snapshot.

Every check is a handful of aggregations. References are checked by first
counting child rows per key (map-side combined) and only then joining to the
distinct parent keys, so a hot key in a child table never skews a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import dense_months
from ..functions.columns import KNOWN_STATUSES, attach_one_row, left_join_on_nullable, norm_code
from ..runtime import fresh_dir
from ..sources.extracts import Extracts
from .cases import HEADER_FIELDS, current_headers
from .recorded import recorded_states

HEADER_RULES = (
    "duplicate_rows", "conflicting_versions", "missing_received", "missing_party", "unknown_party",
    "unknown_product", "unknown_broker", "unknown_status", "missing_amount", "nonpositive_amount",
)

# (child table, child column, parent table, parent column) for every reference.
REFERENCES = (
    ("review_tasks", "app_id", "applications", "app_id"),
    ("case_events", "app_id", "applications", "app_id"),
    ("applications", "party_id", "applicants", "party_id"),
    ("applications", "broker_id", "brokers", "broker_id"),
    ("applications", "product_code", "products", "product_code"),
    ("applicants", "region_code", "territories", "region_code"),
    ("brokers", "region_code", "territories", "region_code"),
)


def _rows_to_long(wide: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    stack = F.explode(F.array(*[F.struct(F.lit(n).alias(name_col), F.col(n).cast("long").alias(value_col)) for n in names]))
    return wide.select(stack.alias("_r")).select(f"_r.{name_col}", f"_r.{value_col}")


def _flag_known(df: DataFrame, col: str, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Adds ``flag``: whether ``col`` is a key of ``keys`` (false for null)."""
    k = keys.where(F.col(key).isNotNull()).select(F.col(key).alias(col)).distinct().withColumn(flag, F.lit(True))
    return left_join_on_nullable(df, k, col).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def header_validation(applications: DataFrame, applicants: DataFrame, products: DataFrame, brokers: DataFrame) -> DataFrame:
    """Counts per data-quality rule of the application extract, all rules present."""
    # Rows are compared by a digest, so long notes are never shuffled.
    # JSON would cut timestamps to milliseconds; as text they keep microseconds.
    exact = [F.col(c).cast("string").alias(c) if kind.startswith("timestamp") else F.col(c) for c, kind in applications.dtypes]
    digest = F.md5(F.to_json(F.struct(*exact)))
    per_row = applications.select("app_id", "rev", digest.alias("_row")).groupBy("app_id", "rev", "_row").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    copies = per_row.groupBy("app_id", "rev").agg(F.sum(F.col("_copies") - 1).alias("_d"), F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum("_d"), F.lit(0)).alias("duplicate_rows"), F.count_if(F.col("_n") > 1).alias("conflicting_versions")
    )
    h = current_headers(applications, HEADER_FIELDS)
    h = _flag_known(h, "party_id", applicants, "party_id", "_party")
    h = _flag_known(h, "product_code", products, "product_code", "_product")
    h = _flag_known(h, "broker_id", brokers, "broker_id", "_broker")
    per_header = h.agg(
        F.count_if(F.col("received_at").isNull()).alias("missing_received"),
        F.count_if(F.col("party_id").isNull()).alias("missing_party"),
        F.count_if(F.col("party_id").isNotNull() & ~F.col("_party")).alias("unknown_party"),
        F.count_if(~F.col("_product")).alias("unknown_product"),
        F.count_if(F.col("broker_id").isNotNull() & ~F.col("_broker")).alias("unknown_broker"),
        F.count_if(~F.coalesce(norm_code("status").isin(*KNOWN_STATUSES), F.lit(False))).alias("unknown_status"),
        F.count_if(F.col("sum_insured").isNull()).alias("missing_amount"),
        F.count_if(F.col("sum_insured") <= 0).alias("nonpositive_amount"),
    )
    wide = attach_one_row(copies, per_header)
    return _rows_to_long(wide, list(HEADER_RULES), "rule", "n_rows")


def reference_check(child: DataFrame, col: str, parent: DataFrame, pcol: str, name: str) -> DataFrame:
    """n_rows, n_null and n_orphan of one reference, counted over raw child rows."""
    per_key = child.groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.where(F.col(pcol).isNotNull()).select(F.col(pcol).alias("_k")).distinct().withColumn("_p", F.lit(True))
    j = per_key.join(keys, "_k", "left")
    return j.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("n_null"),
        F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & F.col("_p").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("n_orphan"),
    ).select(F.lit(name).alias("reference"), "n_rows", "n_null", "n_orphan")


def referential_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Null and dangling references of every child column, one row per reference."""
    parts = [
        reference_check(tables[c], cc, tables[p], pc, f"{c}.{cc}") for c, cc, p, pc in REFERENCES
    ]
    return reduce(DataFrame.unionByName, parts)


def monthly_status_snapshot(applications: DataFrame) -> DataFrame:
    """How many applications stood in each status at each month end, as then recorded.

    Each state adds +1 from its first month and -1 from the month the next state
    takes over. Summing these flows over the calendar gives the counts without
    expanding applications by months.
    """
    states = recorded_states(applications, status=norm_code("status"))
    changes = F.array(
        F.struct(F.col("month").alias("month"), F.lit(1).alias("d")),
        F.struct(F.col("next_month").alias("month"), F.lit(-1).alias("d")),
    )
    flows = (
        states.select(F.col("state.status").alias("status"), F.explode(changes).alias("_e"))
        .where(F.col("_e.month").isNotNull())
        .groupBy(F.col("_e.month").alias("month"), "status")
        .agg(F.sum("_e.d").alias("delta"))
    )
    cal = dense_months(flows, "month", ["status"])
    running = Window.partitionBy("status").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        cal.join(flows, ["status", "month"], "left")
        .withColumn("n_cases", F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long"))
        .where(F.col("n_cases") > 0)
        .select("month", "status", "n_cases")
    )


def store_header_validation(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Count the header rules of the extracts, store the counts at ``path`` and return the stored rows."""
    x = Extracts(spark, tables_dir)
    header_validation(x.applications, x.applicants, x.products, x.brokers).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def header_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_header_validation(spark, tables_dir, fresh_dir(spark, "header_validation"))


def referential_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extracts(spark, tables_dir)
    names = {t for r in REFERENCES for t in (r[0], r[2])}
    return referential_check({n: getattr(x, n) for n in names})


def monthly_status_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_status_snapshot(Extracts(spark, tables_dir).applications)


# DuckDB statements of the checks, used by the tests.
HEADER_VALIDATION_SQL = """
WITH h AS (SELECT * FROM applications
           QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY rev DESC) = 1),
d AS (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM applications)) AS n FROM applications),
c AS (SELECT count(*) AS n FROM (SELECT app_id, rev FROM (SELECT DISTINCT * FROM applications)
                                 GROUP BY 1, 2 HAVING count(*) > 1))
SELECT 'duplicate_rows' AS rule, (SELECT n FROM d) AS n_rows
UNION ALL SELECT 'conflicting_versions', (SELECT n FROM c)
UNION ALL SELECT 'missing_received', count(*) FILTER (WHERE received_at IS NULL) FROM h
UNION ALL SELECT 'missing_party', count(*) FILTER (WHERE party_id IS NULL) FROM h
UNION ALL SELECT 'unknown_party', count(*) FILTER (WHERE party_id IS NOT NULL
    AND party_id NOT IN (SELECT party_id FROM applicants WHERE party_id IS NOT NULL)) FROM h
UNION ALL SELECT 'unknown_product', count(*) FILTER (WHERE product_code IS NULL
    OR product_code NOT IN (SELECT product_code FROM products WHERE product_code IS NOT NULL)) FROM h
UNION ALL SELECT 'unknown_broker', count(*) FILTER (WHERE broker_id IS NOT NULL
    AND broker_id NOT IN (SELECT broker_id FROM brokers WHERE broker_id IS NOT NULL)) FROM h
UNION ALL SELECT 'unknown_status', count(*) FILTER (WHERE upper(trim(status)) IS NULL OR upper(trim(status)) NOT IN
    ('RECEIVED', 'IN_REVIEW', 'REFERRED', 'PENDING_INFO', 'ACCEPTED', 'DECLINED', 'WITHDRAWN')) FROM h
UNION ALL SELECT 'missing_amount', count(*) FILTER (WHERE sum_insured IS NULL) FROM h
UNION ALL SELECT 'nonpositive_amount', count(*) FILTER (WHERE sum_insured <= 0) FROM h
"""


def _ref_sql(child: str, col: str, parent: str, pcol: str) -> str:
    return f"""SELECT '{child}.{col}' AS reference, count(*) AS n_rows,
       count(*) FILTER (WHERE c.{col} IS NULL) AS n_null,
       count(*) FILTER (WHERE c.{col} IS NOT NULL AND NOT EXISTS
           (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})) AS n_orphan
FROM {child} c"""


REFERENTIAL_CHECK_SQL = "\nUNION ALL\n".join(_ref_sql(*r) for r in REFERENCES)

MONTHLY_STATUS_SNAPSHOT_SQL = """
WITH b AS (SELECT min(date_trunc('month', updated_at)) AS lo, max(date_trunc('month', updated_at)) AS hi
           FROM applications),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
s AS (SELECT cal.month, a.app_id, arg_max(upper(trim(a.status)), a.rev) AS status
      FROM cal JOIN applications a ON a.updated_at < cal.month + INTERVAL 1 MONTH
      GROUP BY cal.month, a.app_id)
SELECT month, status, count(DISTINCT app_id) AS n_cases FROM s GROUP BY 1, 2
"""
