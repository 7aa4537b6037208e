"""Aggregations shared by the analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_per_active_period(df: DataFrame, keys: Sequence[str], period: str | Column,
                           out_col: str = "mean_trips", count_col: str | None = None) -> DataFrame:
    """Rows per key divided by the number of distinct periods in which the key has rows.

    Two chained aggregations: rows per (key, period), then the sum and the number of periods per
    key. Both are partial aggregations before their shuffle, and the first one shrinks the data to
    one row per key and period, so no distinct set is ever held per key.
    """
    p = F.col(period) if isinstance(period, str) else period
    per_period = df.groupBy(*keys, p.alias("_period")).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [(F.sum("_n") / F.count("_period")).alias(out_col)]
    if count_col:
        aggs.append(F.sum("_n").alias(count_col))
    return per_period.groupBy(*keys).agg(*aggs)


def distance_summary(df: DataFrame, col: str, keys: Sequence[str] = (), accuracy: int = 10000,
                     prefix: str = "") -> DataFrame:
    """Count, maximum, mean, sample deviation and approximate median in one aggregation.

    The median is ``percentile_approx`` with the given accuracy: an input value whose rank is within
    n / accuracy of the middle, never an interpolation. Its sketch merges partially per task.
    """
    c = F.col(col)
    aggs = [
        F.count(c).alias("n_trips"),
        F.max(c).alias(f"{prefix}max_m"),
        F.avg(c).alias(f"{prefix}mean_m"),
        F.stddev_samp(c).alias(f"{prefix}stddev_m"),
        F.percentile_approx(c, 0.5, accuracy).alias(f"{prefix}median_m"),
    ]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
