"""First rows of each group and top-k rankings.

``row_number() <= k`` over a partitioned window lets Spark insert a partial
group limit before the shuffle, so each map task forwards at most k rows per
group and a hot group never reaches one reducer whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 2,
            rank_col: str = "rn") -> DataFrame:
    """The first ``n`` rows of every group in ``order``, numbered from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int = 10,
                    rank_col: str = "rank") -> DataFrame:
    """The ``k`` best rows of each group, ranked 1..k (fewer when the group is small)."""
    return first_n(df, keys, order, k, rank_col).withColumn(rank_col, F.col(rank_col).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The global ``k`` best rows ranked 1..k.

    ``orderBy().limit(k)`` plans as a take-ordered operator: each task keeps
    k rows and only those reach the final merge. The rank is then numbered
    over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
