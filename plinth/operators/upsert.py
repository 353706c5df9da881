"""Last-write-wins merge of keyed rows.

The winner of a key is chosen by ``max_by`` over a priority, which Spark
aggregates partially on every task before the shuffle: a key repeated
millions of times leaves each task as one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: str, cells: Sequence[str], order: Column,
                   count_col: str | None = None) -> DataFrame:
    """One row per key with the cells of the row greatest in ``order``."""
    aggs = [F.max_by(F.struct(*cells), order).alias("_w")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = rows.groupBy(key).agg(*aggs)
    return out.select(key, *[F.col(f"_w.{c}").alias(c) for c in cells],
                      *([count_col] if count_col else []))


def upsert(existing: DataFrame, updates: DataFrame, key: str, cells: Sequence[str]) -> DataFrame:
    """Merged table: rows of ``updates`` (one per key) replace rows of
    ``existing`` with the same key; other existing rows stay as they are,
    null cells included. One shuffle on the key."""
    both = (existing.select(key, *cells, F.lit(0).alias("_src"))
            .unionByName(updates.select(key, *cells, F.lit(1).alias("_src"))))
    return latest_per_key(both, key, cells, F.col("_src"))
