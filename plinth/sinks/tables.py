"""Table sinks: Parquet snapshots, key-sorted tables and key manifests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return it as written."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def with_report(df: DataFrame, write_report: Callable[[DataFrame, str], None], folder: str) -> DataFrame:
    """Write ``df`` as ``<folder>/table`` and, from there, its text report as ``<folder>/report``."""
    table = write_table(df, f"{folder}/table")
    write_report(table, f"{folder}/report")
    return table


def write_keyed(df: DataFrame, path: str, key: str = "row_key", partitions: int | None = None,
                mode: str = "errorifexists") -> None:
    """Write rows sorted by ``key`` across files (range-partitioned, sorted within).

    ``partitions`` fixes the number of files; by default it follows the data.

    Sorted files keep Parquet min/max statistics tight, so key and range
    reads skip row groups; a Bloom filter on the key serves point reads.
    """
    # Without a fixed count, adaptive execution sizes the range partitions
    # (and so the files) from the measured data.
    ranged = (df.repartitionByRange(partitions, F.col(key)) if partitions
              else df.repartitionByRange(F.col(key)))
    (ranged.sortWithinPartitions(key)
       .write.mode(mode)
       .option(f"parquet.bloom.filter.enabled#{key}", "true")
       .parquet(path))


def write_key_manifest(keys: DataFrame, path: str, key: str = "row_key",
                       mode: str = "errorifexists") -> None:
    """One key per text line, each key once."""
    keys.select(F.col(key).alias("value")).distinct().write.mode(mode).text(path)
