"""Line tables: ``(path string, offset bigint, line string)``.

A line table is what a line reader delivers for a set of text files; every
job that parses text takes one. ``load_line_table`` opens one stored as
Parquet; ``read_text_lines`` builds one from raw text files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.session import table_path

LINE_SCHEMA = "path string, offset bigint, line string"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over more tasks when it yields fewer partitions than the
    session has cores (one small file, one row group).

    Parsing and hashing are per-row CPU work; a large input already comes in
    many splits and is returned unchanged, with no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def load_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Open a Parquet line table (columns path, offset, line)."""
    return spread(spark.read.parquet(path).select("path", "offset", "line"))


def load_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Open the line table ``name`` of a data folder."""
    return load_line_table(spark, table_path(data_dir, name))


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Open the Parquet data set ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_text_lines(spark: SparkSession, paths: str | Iterable[str],
                    split_bytes: int | None = None) -> DataFrame:
    """Read text files into a line table with exact byte offsets.

    Spark's text reader splits large files across tasks and hands each line
    over as its raw bytes (no decoding), cut at ``\n`` only. A line's offset
    is then the start of its split's first line plus the bytes (and newlines)
    of the lines before it in that split, and a split's first line starts
    where the previous splits' lines end: a running total over each file's
    splits (one row per split) and one within each split (bounded by the
    split size), so no file is ever held whole by one task.

    ``split_bytes`` pins the split size (as in :func:`read_split_lines`).
    """
    session = spark
    if split_bytes:
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        session.conf.set("spark.sql.files.openCostInBytes", str(split_bytes))
    src = session.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths))
    # The read order within a split, captured before anything can reorder it.
    t = src.select(F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("start"),
                   F.monotonically_increasing_id().alias("_seq"),
                   F.col("value").alias("line"),
                   (F.octet_length("value") + 1).cast("bigint").alias("_span"))
    per_split = t.groupBy("path", "start").agg(F.sum("_span").alias("_split_span"))
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    split_first = per_split.select(
        "path", "start", F.coalesce(F.sum("_split_span").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("path", "start").orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
    return (t.join(split_first, ["path", "start"])
            .select("path",
                    (F.col("_first") + F.coalesce(F.sum("_span").over(within), F.lit(0))).alias("offset"),
                    "line"))


def check_rejects(rejects: DataFrame, on_error: str) -> None:
    """``on_error='drop'`` keeps going past bad lines (list them with the
    source's rejects table); ``'fail'`` stops with the first rejected line."""
    if on_error == "drop":
        return
    if on_error != "fail":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    first = rejects.limit(1).collect()
    if first:
        raise ValueError(f"rejected input line: {first[0].asDict()}")


def read_split_lines(spark: SparkSession, paths, split_bytes: int | None = None) -> DataFrame:
    """Read text files as Spark splits them, each line tagged with its file and
    the byte range (split) it was read in: ``path, start, length, line``. Only
    a newline byte ends a line; a carriage return is part of it.

    By default the splits are those that Spark reads anyway. ``split_bytes``
    pins their size by setting both the partition ceiling and the per-file
    open cost in a separate session (they are read when the scan is planned,
    so the caller's session is left as it is). A
    split reader skips the partial first line and reads past its end, so a
    line starting at byte o lands in the split ``(max(o - 1, 0) div S) * S``.
    """
    session = spark
    if split_bytes:
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        session.conf.set("spark.sql.files.openCostInBytes", str(split_bytes))
    text = session.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths))
    return text.select(F.col("_metadata.file_path").alias("path"),
                       F.col("_metadata.file_block_start").alias("start"),
                       F.col("_metadata.file_block_length").alias("length"),
                       F.col("value").alias("line"))


__all__ = ["LINE_SCHEMA", "check_rejects", "load_line_table", "load_lines", "load_table", "read_split_lines",
           "read_text_lines", "spread"]
