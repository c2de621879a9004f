"""Month calendars.

Reports that must show every calendar month (gaps as zero) build the calendar
from the data's own first and last month with ``sequence``. A calendar holds one
row per month (per group key), so it is bounded by the span of the data in
months, never by its row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _one_month() -> F.Column:
    return F.expr("INTERVAL 1 MONTH")


def dense_months(
    df: DataFrame,
    month: str = "month",
    groups: Sequence[str] = (),
    lo: str | None = None,
    hi: str | None = None,
) -> DataFrame:
    """Every month from the earliest to the latest ``month`` of ``df``.

    With ``groups``, each group key present in ``df`` gets the whole calendar
    (the same span for all keys). ``lo`` and ``hi`` name other columns of ``df``
    whose smallest and largest values bound the calendar instead.
    """
    g = list(groups)
    keys = df.groupBy(*g).agg(F.min(lo or month).alias("_lo"), F.max(hi or month).alias("_hi"))
    every = Window.partitionBy()
    start = F.min("_lo").over(every)
    end = F.max("_hi").over(every)
    bounded = keys.select(*g, start.alias("_start"), end.alias("_end"))
    return bounded.select(*g, F.explode(F.sequence("_start", "_end", _one_month())).alias(month))


def fill_calendar(
    df: DataFrame,
    month: str,
    fills: Mapping[str, object],
    groups: Sequence[str] = (),
    lo: str | None = None,
    hi: str | None = None,
) -> DataFrame:
    """``df`` (one row per month and group) with missing months filled in.

    Columns named in ``fills`` take the given value where the month is absent.
    """
    keys = [*groups, month]
    cal = dense_months(df, month, groups, lo, hi)
    out = cal.join(df, keys, "left")
    for c, v in fills.items():
        dtype = dict(df.dtypes)[c]
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v).cast(dtype)))
    return out


def trim_months(df: DataFrame, start=None, end=None, month: str = "month") -> DataFrame:
    """Keep months from ``start`` to ``end`` (inclusive, either optional).

    Reports that carry running totals are computed over the whole history and
    trimmed last, so the totals and opening balances of the kept months stay right.
    """
    if start is not None:
        df = df.where(F.col(month) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(month) <= F.lit(end))
    return df
