"""Batch key lookups against a keyed table (one answer per request).

A request list is joined to the table on the exact key. Only the key and the
requested cells are read from the table, and a semi-join on the requested keys
cuts it first, so that only matching rows are shuffled. The planner picks the join: with
adaptive execution a side measured below the broadcast threshold is
broadcast, otherwise both sides are shuffled on the key, and a hot key (one
key asked for very often) is split across tasks by the skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _found(cell: str) -> Column:
    return F.col(cell).isNotNull()


def _requested(table: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    return table.join(requests.select(key).distinct(), key, "left_semi")


def lookup(requests: DataFrame, table: DataFrame, cells: Sequence[str],
           key: str = "row_key", found_on: str | None = None,
           request_cols: Sequence[str] = ("request_no",)) -> DataFrame:
    """Every request with the matching row's cells (null when none) and ``found``.

    ``found`` is true when a row exists and its ``found_on`` cell (default:
    the first cell) is not null.
    """
    found_on = found_on or cells[0]
    right = _requested(table.select(key, *cells), requests, key).withColumnRenamed(key, "_k").withColumn("_hit", F.lit(True))
    joined = requests.join(right, requests[key] == right["_k"], "left")
    return joined.select(*request_cols, key, *cells,
                         (F.coalesce(F.col("_hit"), F.lit(False)) & _found(found_on)).alias("found"))


def missing(requests: DataFrame, table: DataFrame, key: str = "row_key",
            found_on: str = "datas", request_cols: Sequence[str] = ("request_no",)) -> DataFrame:
    """Requests with no row, or whose ``found_on`` cell is null (repeats kept)."""
    present = _requested(table.where(F.col(found_on).isNotNull()).select(key), requests, key)
    return requests.join(present, key, "left_anti").select(*request_cols, key)


def lookup_few(requests: DataFrame, table: DataFrame, cells: Sequence[str], key: str = "row_key",
               found_on: str | None = None,
               request_cols: Sequence[str] = ("request_no",)) -> DataFrame:
    """Lookup for a request list whose size has a fixed bound (say, a limit)
    against a table whose ``key`` is unique.

    The bounded key set is broadcast to cut the table with a semi-join (a
    left join cannot broadcast its left side), and the cut table, at most one
    row per requested key because the table key is unique, is broadcast back
    to the requests. Both broadcasts are bounded by the request count.
    """
    keys = requests.select(key).distinct()
    cut = table.select(key, *cells).join(F.broadcast(keys), key, "left_semi")
    found_on = found_on or cells[0]
    right = cut.select(F.col(key).alias("_k"), *cells, F.lit(True).alias("_hit"))
    joined = requests.join(F.broadcast(right), requests[key] == right["_k"], "left")
    return joined.select(*request_cols, key, *cells,
                         (F.coalesce(F.col("_hit"), F.lit(False)) & _found(found_on)).alias("found"))
