"""Keyed tables: Parquet tables with a unique string ``row_key``.

Reads select only the requested cells, so Parquet column pruning reads just
those columns; key predicates are pushed into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.keys import sequential_key
from plinth.operators.sequence import with_dense_ids
from plinth.sources.lines import read_text_lines


def read_keyed(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
               key: str = "row_key") -> DataFrame:
    """The key and the chosen cells of a keyed table."""
    df = spark.read.parquet(path)
    if columns is None:
        return df
    return df.select(key, *columns)


def read_keys(spark: SparkSession, paths, key: str = "row_key") -> DataFrame:
    """A key list from text files, one key per line, as ``(request_no, key)``;
    requests are numbered from 0 in (file, byte offset) order."""
    lines = read_text_lines(spark, paths)
    numbered = with_dense_ids(lines, ["path", "offset"], "request_no")
    return numbered.select("request_no", F.col("line").alias(key))


def sequential_keys(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """The keys a sequential-key table should hold: ``(i, row_key)`` for i in 0..n-1,
    generated in parallel by ``spark.range``."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(n)
    return ids.select(F.col("id").alias("i"), sequential_key(F.col("id")).alias("row_key"))
