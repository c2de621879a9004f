"""Exact quantiles of groups with many distinct values.

Rows are counted per value and the counts added up in value order, which can
spill to disk. The quantile at position q*(n-1) is then read off the running
counts and interpolated between its two neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def counted_values(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per group and non-null value, with ``n`` rows, ``up_to`` rows no greater, and ``total`` in the group."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*keys)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("up_to", F.sum("n").over(running)).withColumn("total", F.sum("n").over(group))


def quantile(value: str, q: float) -> Column:
    """Aggregate over the rows of ``counted_values`` of a group: the continuous quantile ``q``."""
    place = F.lit(q) * (F.col("total") - 1)
    low = F.min(F.when(F.col("up_to") > F.floor(place), F.col(value)))
    high = F.min(F.when(F.col("up_to") > F.ceil(place), F.col(value)))
    part = F.max(place - F.floor(place))
    return low * (1 - part) + high * part
