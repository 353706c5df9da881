"""Trending-video snapshot lines to typed records.

A line is cut at every comma (no quoting) and trailing empty fields are
dropped. It is a record when exactly 12 fields remain and the first is not
``video_id`` (a header line, which may recur anywhere in a file). Values that
do not parse become null without rejecting the record: a job decides which
columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.text import (field, field_count, parse_day_first_date, parse_flag,
                                   parse_integer, with_fields)
from plinth.sources.lines import check_rejects

# Field names in file order.
TRENDING_COLUMNS = [
    "video_id", "trending_date", "category_id", "category", "publish_time", "views",
    "likes", "dislikes", "comment_count", "ratings_disabled", "video_error_or_removed",
    "country",
]
TRENDING_FIELDS = len(TRENDING_COLUMNS)
HEADER_FIRST_FIELD = "video_id"


def tag_trending(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (array), ``n_fields`` and ``accepted`` to a line table."""
    return (with_fields(lines)
            .withColumn("accepted", (F.col("n_fields") == TRENDING_FIELDS)
                        & (field("fields", 0) != HEADER_FIRST_FIELD)))


def trending_keys(lines: DataFrame) -> DataFrame:
    """Accepted records with only the exact-string columns most jobs group on."""
    t = tag_trending(lines).where("accepted")
    return t.select(
        field("fields", 0).alias("video_id"),
        field("fields", 3).alias("category"),
        field("fields", 11).alias("country"),
        "fields", "path", "offset")


def trending_records(lines: DataFrame, keep_position: bool = True,
                     on_error: str = "drop") -> DataFrame:
    """Typed records, one per accepted line (repeats kept).

    ``on_error='fail'`` raises if any line has the wrong field count.
    """
    check_rejects(trending_rejects(lines), on_error)
    f = F.col("fields")
    typed = tag_trending(lines).where("accepted").select(
        *(["path", "offset"] if keep_position else []),
        field(f, 0).alias("video_id"),
        parse_day_first_date(field(f, 1)).alias("trending_date"),
        parse_integer(field(f, 2), "int").alias("category_id"),
        field(f, 3).alias("category"),
        field(f, 4).alias("publish_time"),
        parse_integer(field(f, 5)).alias("views"),
        parse_integer(field(f, 6)).alias("likes"),
        parse_integer(field(f, 7)).alias("dislikes"),
        parse_integer(field(f, 8)).alias("comment_count"),
        parse_flag(field(f, 9)).alias("ratings_disabled"),
        parse_flag(field(f, 10)).alias("video_error_or_removed"),
        field(f, 11).alias("country"),
    )
    return typed


def trending_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be records (field count other than 12), with the count."""
    return (lines
            .withColumn("fields", field_count("line").cast("int"))
            .where(F.col("fields") != TRENDING_FIELDS)
            .select("path", "offset", "line", "fields"))


def usable_growth_records(lines: DataFrame) -> DataFrame:
    """Records with the group keys and a non-null date, likes and dislikes."""
    f = F.col("fields")
    return (tag_trending(lines).where("accepted")
            .select(field(f, 0).alias("video_id"),
                    field(f, 3).alias("category"),
                    field(f, 11).alias("country"),
                    parse_day_first_date(field(f, 1)).alias("trending_date"),
                    parse_integer(field(f, 6)).alias("likes"),
                    parse_integer(field(f, 7)).alias("dislikes"))
            .where(F.col("trending_date").isNotNull() & F.col("likes").isNotNull()
                   & F.col("dislikes").isNotNull()))
