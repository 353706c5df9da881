"""One validation report over every raw line source: rejected lines per
source and reason, next to the source's total line count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.sources.lines import load_lines
from plinth.sources.revenue import tag_revenue
from plinth.sources.sensor import tag_sensor
from plinth.sources.trending import TRENDING_FIELDS
from plinth.functions.text import field_count
from plinth.sources.vectors import tag_vectors


def _trending_reason(lines: DataFrame) -> DataFrame:
    return lines.select(F.when(field_count("line") != TRENDING_FIELDS, F.lit("fields")).alias("reason"))


REASONS = {
    "trend_lines": _trending_reason,
    "revenue_lines": lambda lines: tag_revenue(lines).select("reason"),
    "sensor_lines": lambda lines: tag_sensor(lines).select("reason"),
    "vector_lines": lambda lines: tag_vectors(lines).select("reason"),
}


def source_rejects_summary(source: str, lines: DataFrame) -> DataFrame:
    """(source, reason, lines, total) for one source in a single scan: counts
    per reason (null = accepted), the total taken over those few rows."""
    counts = REASONS[source](lines).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy(F.lit(1)))
    return (counts.withColumn("total", total).where(F.col("reason").isNotNull())
            .select(F.lit(source).alias("source"), "reason", "lines", F.col("total").cast("bigint")))


def rejects_summary(sources: dict[str, DataFrame]) -> DataFrame:
    """Reject counts by source and reason for every given source."""
    parts = [source_rejects_summary(name, lines) for name, lines in sources.items()]
    return reduce(DataFrame.unionByName, parts)


def rejects_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per raw source and reason, with each source's total."""
    sources = {name: load_lines(spark, data_dir, name) for name in REASONS}
    return rejects_summary(sources)
