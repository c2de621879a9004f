"""Domain constants and column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Application statuses: open ones first, then the closed ones (decisions).
OPEN_STATUSES = ("RECEIVED", "IN_REVIEW", "REFERRED", "PENDING_INFO")
CLOSED_STATUSES = ("ACCEPTED", "DECLINED", "WITHDRAWN")
KNOWN_STATUSES = OPEN_STATUSES + CLOSED_STATUSES

# Stages of the stage log, in the usual order of a case's path.
KNOWN_STAGES = (
    "SUBMITTED", "TRIAGE", "RISK_REVIEW", "REFERRED", "INFO_REQUESTED",
    "DECISION", "ISSUED", "DECLINED", "WITHDRAWN",
)
# Stages that end a path, and stages that record a decision.
FINAL_STAGES = ("ISSUED", "DECLINED", "WITHDRAWN")
DECISION_STAGES = ("DECISION", "DECLINED", "WITHDRAWN")

# Quality flags of a case, in the order they are tested.
QUALITY_FLAGS = ("missing_open_date", "missing_close_date", "closed_before_opened", "ok")

TARGET_DAYS = 30


def wall_clock(t) -> Column:
    """A ``timestamp_ntz`` literal for a naive datetime, free of any time zone.

    A Python datetime given to ``F.lit`` becomes a zone-aware timestamp, and
    comparing it with the extracts' wall-clock columns would shift it by the
    session time zone; going through text keeps the wall-clock value.
    """
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def norm_code(c: Column | str) -> Column:
    """Trim white space and upper-case a code (status, stage)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.btrim(col, F.lit(" \t\n\r\x0b\x0c")))


def month_of(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(F.to_date(col), "month")


def month_end(month: Column | str) -> Column:
    """Last day of the month that starts on ``month``."""
    col = F.col(month) if isinstance(month, str) else month
    return F.last_day(col)


def money_sum(c: str) -> Column:
    """Sum of non-null amounts; 0 when all are null. Keeps decimal(28,2)."""
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def is_open_at(d: Column) -> Column:
    """A case is open at date d: opened by d and not closed by d."""
    return (F.col("opened_on") <= d) & (F.col("closed_on").isNull() | (F.col("closed_on") > d))


def attach_one_row(df, one_row):
    """Attach the columns of a single-row aggregate (totals, bounds) to every row.

    ``one_row`` must be a global aggregate, so this pairs each row with exactly
    one other row; it is broadcast and never shuffles ``df``.
    """
    return df.crossJoin(F.broadcast(one_row))


def left_join_on_nullable(df, other, key: str, spread: int = 1 << 16):
    """``df`` left-joined to ``other`` on ``key``, with null keys spread over tasks.

    A row whose key is null can match nothing, yet a hash join would send all
    such rows to one task. Their join key is replaced by a deterministic spread
    value (a hash of the row), and the residual condition ``key IS NOT NULL``
    keeps them from ever matching, so they come back with null columns of
    ``other`` after one pass, spread like any other key.
    """
    ktype = dict(df.dtypes)[key]
    spread_key = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread)).cast(ktype)
    left = df.withColumn("_jk", F.coalesce(F.col(key), spread_key))
    right = other.withColumnRenamed(key, "_rk")
    cond = (left["_jk"] == right["_rk"]) & left[key].isNotNull()
    return left.join(right, cond, "left").drop("_jk", "_rk")
