"""Locate, to the line, the stretch of a text file that lost its line breaks.

Lost line breaks leave lines far longer than the file's others. Each line
counts by how much it exceeds twice the file's mean length, and the damaged
stretch is the run of lines with the greatest sum.

A file is read in byte ranges by many tasks. A range is summed up in three
values: its best run, the best point to start a run that goes on in later
ranges, and the best point to end one that began earlier. The summaries of a
file, one row per range, then give the best run of all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.functions.text import byte_count, char_count
from plinth.sinks.tables import write_table
from plinth.sources.lines import read_split_lines

RANGE = ["path", "start"]


def damage_spans(spark: SparkSession, paths, profile_path: str, split_bytes: int | None = None) -> DataFrame:
    """Per text file, the run of lines that most likely lost its line breaks.

    Returns path, first_line and last_line (from 1), start and length in bytes,
    and excess. Of equal runs the one that starts first counts, then the
    shortest. There is no threshold, so an undamaged file has a row too; a file
    without lines has none. The new table ``profile_path`` gets the lines, the
    characters, the bytes and the mean line length of every range that was read.
    """
    lines = read_split_lines(spark, paths, split_bytes).select(
        *RANGE, "length", F.monotonically_increasing_id().alias("turn"), char_count("line").alias("chars"),
        (byte_count("line") + 1).alias("bytes"))
    profile = write_table(
        lines.groupBy(*RANGE, "length").agg(F.count(F.lit(1)).alias("lines"), F.sum("chars").alias("chars"),
                                            F.sum("bytes").alias("bytes"))
        .withColumn("avg_len", F.expr("chars div lines")), profile_path)

    file = Window.partitionBy("path")
    earlier = file.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = profile.select(
        *RANGE, F.sum("chars").over(file).alias("all_chars"), F.sum("lines").over(file).alias("all_lines"),
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("lines", "chars", "bytes")]
    ).withColumn("usual", F.expr("2 * (all_chars div all_lines)"))

    # ``low`` is the running sum before a line, ``high`` the one after it. A run's excess is their difference.
    here = Window.partitionBy(*RANGE).orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    placed = lines.join(ranges, RANGE).select(
        *RANGE, "turn", (F.col("lines_before") + F.count(F.lit(1)).over(here)).alias("line"),
        (F.col("bytes_before") + F.sum("bytes").over(here)).alias("end"), "bytes",
        (F.col("chars_before") - F.col("usual") * F.col("lines_before") + F.sum(F.col("chars") - F.col("usual")).over(here))
        .alias("high"), (F.col("chars") - F.col("usual")).alias("own"))
    low = F.struct((F.col("high") - F.col("own")).alias("sum"), "line", (F.col("end") - F.col("bytes")).alias("begin"))
    begun = placed.withColumn("low", low).withColumn("least", F.min("low").over(here))
    summary = begun.groupBy(*RANGE).agg(
        F.max(_run("least", F.struct("high", (-F.col("line")).alias("line"), "end"))).alias("inside"),
        F.min("low").alias("low"), F.max(F.struct("high", (-F.col("line")).alias("line"), "end")).alias("high"))
    across = summary.withColumn("least", F.min("low").over(earlier)).select(
        "path", F.greatest("inside", F.when(F.col("least").isNotNull(), _run("least", F.col("high")))).alias("run"))
    return across.groupBy("path").agg(F.max("run").alias("run")).select(
        "path", (-F.col("run.first")).alias("first_line"), (-F.col("run.last")).alias("last_line"),
        F.col("run.begin").alias("start"), (F.col("run.end") - F.col("run.begin")).alias("length"), F.col("run.excess"))


def _run(low: str, high):
    """A run from its two ends; the greatest such value is the best run."""
    return F.struct((high["high"] - F.col(low)["sum"]).alias("excess"), (-F.col(low)["line"]).alias("first"),
                    high["line"].alias("last"), F.col(low)["begin"].alias("begin"), high["end"].alias("end"))
