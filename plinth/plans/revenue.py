"""Revenue jobs: mean, summary and median revenue per month and device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.session import checkpoint_dir, work_path
from plinth.sinks.tables import with_report, write_table
from plinth.sinks.text import tsv_line, write_lines
from plinth.sources.lines import load_lines
from plinth.sources.revenue import revenue_records, revenue_rejects

GROUP = ["month", "device"]


def avg_revenue(lines: DataFrame) -> DataFrame:
    """Unweighted mean revenue per (month, device); refunds and repeats count,
    a NaN revenue makes its group's mean NaN."""
    recs = revenue_records(lines, keep_position=False)
    return recs.groupBy(*GROUP).agg(F.avg("revenue").alias("avg_revenue"))


def write_avg_revenue(result: DataFrame, path: str) -> None:
    """``month<TAB>device<TAB>mean`` lines sorted by month and device."""
    write_lines(result, tsv_line("month", "device", "avg_revenue"), path, order=GROUP)


def avg_revenue_report(lines: DataFrame, output: str) -> DataFrame:
    """Write mean revenue to a new folder: month, device, report line and the mean of every group."""
    checkpoint_dir(lines.sparkSession)
    means = avg_revenue(lines).checkpoint()
    write_avg_revenue(means, output)
    return means.select(*GROUP, tsv_line("month", "device", "avg_revenue").alias("line"), "avg_revenue")


def revenue_summary(lines: DataFrame) -> DataFrame:
    """Orders, total, extremes and refunds (revenue < 0) per (month, device)."""
    recs = revenue_records(lines, keep_position=False)
    return recs.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("total_revenue"),
        F.min("revenue").alias("min_revenue"),
        F.max("revenue").alias("max_revenue"),
        F.count_if(F.col("revenue") < 0).alias("refunds"))


def revenue_median_approx(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median revenue per (month, device), NaN revenues left out.

    A bounded quantile summary per group and task; rank error <= n / accuracy.
    """
    recs = revenue_records(lines, keep_position=False).where(~F.isnan("revenue"))
    return recs.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("revenue", 0.5, accuracy).alias("median_revenue"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_lines(spark, data_dir, "revenue_lines")


def avg_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue per month and device, written as a table with its report lines."""
    return with_report(avg_revenue(_lines(spark, data_dir)), write_avg_revenue, work_path(spark, "avg-revenue"))


def revenue_typed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed revenue records, as written to a new table."""
    return write_table(revenue_records(_lines(spark, data_dir)), work_path(spark, "revenue-typed"))


def revenue_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue lines dropped by validation, with the reason."""
    return revenue_rejects(_lines(spark, data_dir))


def revenue_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, total, extremes and refunds per month and device."""
    return revenue_summary(_lines(spark, data_dir))


def revenue_median_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median revenue per month and device."""
    return revenue_median_approx(_lines(spark, data_dir))
