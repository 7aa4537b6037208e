"""Top-k and per-group ranking.

Global top-k is ``orderBy(...).limit(k)``, which Spark runs as ``TakeOrderedAndProject``: each task
keeps its k best rows and only those reach the final merge. Per-group top-n filters a
``row_number`` window, which Spark turns into a ``WindowGroupLimit`` that trims every partition
before the window sort. Ties are always broken by id columns so results are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.operators.sequence import running_totals


def _order(metric: str, descending: bool, tie_break: Sequence[str]) -> list[Column]:
    m = F.col(metric)
    return [m.desc_nulls_last() if descending else m.asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]


def top_k(df: DataFrame, metric: str, k: int, descending: bool = False, tie_break: Sequence[str] = (),
          position_col: str = "position") -> DataFrame:
    """The k first rows by ``metric`` then ``tie_break``, numbered 1..k in ``position_col``.

    The limit runs before the numbering, so the window that assigns positions sees at most k rows.
    """
    order = _order(metric, descending, tie_break)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, keys: Sequence[str], metric: str, n: int = 10, descending: bool = False,
                    tie_break: Sequence[str] = (), position_col: str = "position") -> DataFrame:
    """At most n rows per group, numbered 1..n by ``metric`` then ``tie_break``."""
    w = Window.partitionBy(*keys).orderBy(*_order(metric, descending, tie_break))
    return df.withColumn(position_col, F.row_number().over(w).cast("int")).where(F.col(position_col) <= n)


def rank_in_group(df: DataFrame, keys: Sequence[str], metric: str, descending: bool = True,
                  rank_col: str = "rank") -> DataFrame:
    """Rank with gaps within each group: 1 + the number of rows with a strictly better metric; nulls rank last.

    Only the counts of equal values are put in order, in a global sort that deals a large group over many tasks.
    ``df`` is read twice, so a metric that may differ between two runs must be stored first.
    """
    counts = df.groupBy(*keys, metric).agg(F.count("*").alias("_n"))
    better = running_totals(counts, keys, _order(metric, descending, ()), "_n")
    ranks = better.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate([*keys, metric])], (F.col("before") + 1).cast("int").alias(rank_col))
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate([*keys, metric])]
    return df.join(ranks, same).select(*df.columns, rank_col)
