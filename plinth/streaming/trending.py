"""Trending reports kept current while snapshot files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.topk import first_n, top_k
from plinth.plans.trending import APPEARANCE_ORDER, GROUP, ratio_half_up_2, dislike_growth_from
from plinth.session import work_path
from plinth.sources.trending import trending_keys, usable_growth_records
from plinth.streaming.common import (committed_versions, landing, line_stream, read_latest, read_segments,
                                     run_until_caught_up, stream_session, write_merged, write_segment,
                                     write_version)

REACH_SCHEMA = "category string, videos bigint, video_countries bigint, avg_countries double"
TOTALS_SCHEMA = "category string, videos bigint, video_countries bigint"


# ---------------------------------------------------------------- reach


def reach_fact_updates(lines: DataFrame) -> DataFrame:
    """Streaming facts behind category reach, one row per fact touched in a
    micro-batch: a (category, video) fact (``country`` empty) and a
    (category, video, country) fact per record.

    A running aggregate per fact keeps the batch time it was first and last
    seen; Spark combines it partially on every task before the shuffle, so a
    hot video's lines collapse before reaching the state store. A fact is new
    in a batch when its first and last sighting are that batch.
    """
    keys = trending_keys(lines)
    facts = keys.select(
        "category", "video_id", F.current_timestamp().alias("seen"),
        F.explode(F.array(
            F.struct(F.lit("video").alias("kind"), F.lit("").alias("country")),
            F.struct(F.lit("pair").alias("kind"), F.col("country").alias("country")))).alias("f"))
    return (facts.groupBy("f.kind", "category", "video_id", "f.country")
            .agg(F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")))


def start_category_reach(spark: SparkSession, source: str, checkpoint: str, output: str,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None,
                         glob: str | None = None, state_partitions: int | None = None):
    """Start the stream; each batch adds its new facts to the per-category
    totals (``<output>/totals/v=<n>``) and writes the complete result as
    ``<output>/v=<n>``."""
    session = stream_session(spark, state_partitions)
    updates = reach_fact_updates(line_stream(session, source, max_files_per_trigger, glob))
    totals_out = f"{output}/totals"

    def sink(batch: DataFrame, batch_id: int) -> None:
        ss = batch.sparkSession
        new = (batch.where(F.col("first_seen") == F.col("last_seen"))
               .groupBy("category")
               .agg(F.count_if(F.col("kind") == "video").alias("videos"),
                    F.count_if(F.col("kind") == "pair").alias("video_countries")))
        if batch_id == 0:
            base = ss.createDataFrame([], TOTALS_SCHEMA)
        else:
            base = ss.read.schema(TOTALS_SCHEMA).parquet(f"{totals_out}/v={batch_id}")
        totals = (base.unionByName(new).groupBy("category")
                  .agg(F.sum("videos").cast("bigint").alias("videos"),
                       F.sum("video_countries").cast("bigint").alias("video_countries")))
        write_version(totals, totals_out, batch_id + 1)
        current = ss.read.schema(TOTALS_SCHEMA).parquet(f"{totals_out}/v={batch_id + 1}")
        write_version(current.withColumn("avg_countries",
                                         ratio_half_up_2(F.col("video_countries"), F.col("videos"))),
                      output, batch_id + 1)

    return (updates.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


# ---------------------------------------------------------------- top growth

FIRST_TWO_SCHEMA = ("video_id string, category string, country string, trending_date date, "
                    "likes bigint, dislikes bigint")


def start_controversial_top10(spark: SparkSession, source: str, checkpoint: str, output: str,
                              trigger: dict | None = None,
                              max_files_per_trigger: int | None = None, glob: str | None = None,
                              state_partitions: int | None = None):
    """Start the stream. A batch writes the two earliest records of each group
    that it touches (``<output>/v=<n>``); :func:`current_top` merges and ranks them.

    A late line with an earlier date displaces a group's first two like any other.
    """
    session = stream_session(spark, state_partitions)
    lines = line_stream(session, source, max_files_per_trigger, glob)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_segment(first_two(usable_growth_records(batch)), output, batch_id)

    return (lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def first_two(records: DataFrame) -> DataFrame:
    """The two earliest records of every group; each task hands on two per group at most."""
    ordered = first_n(records.select(*GROUP, *APPEARANCE_ORDER), GROUP, [F.col(c) for c in APPEARANCE_ORDER], 2, "rn")
    return ordered.drop("rn")


def current_top(spark: SparkSession, output: str, k: int = 10) -> DataFrame:
    """The k largest dislike growths over everything the stream has written."""
    growth = dislike_growth_from(read_segments(spark, output, FIRST_TWO_SCHEMA))
    return top_k(growth, [F.col("growth").desc(), *[F.col(c) for c in GROUP]], k).select(
        "rank", "video_id", "growth", "category", "country")


def compact_first_two(spark: SparkSession, output: str) -> None:
    """Merge all segments written so far into one table, to keep later reads short."""
    versions = committed_versions(spark, output)
    if versions:
        write_merged(first_two(read_segments(spark, output, FIRST_TWO_SCHEMA)), output, versions[-1])


# ---------------------------------------------------------------- runners

def category_reach_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the trending line table as a stream and return the latest result."""
    base = work_path(spark, "reach-stream")
    source = landing(data_dir, "trend_lines")
    q = start_category_reach(spark, source, f"{base}/checkpoint", f"{base}/out")
    run_until_caught_up(q)
    return read_latest(spark, f"{base}/out", REACH_SCHEMA)


def controversial_top10_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the trending line table as a stream and return the latest top ten."""
    base = work_path(spark, "top10-stream")
    source = landing(data_dir, "trend_lines")
    q = start_controversial_top10(spark, source, f"{base}/checkpoint", f"{base}/out")
    run_until_caught_up(q)
    return current_top(spark, f"{base}/out")
