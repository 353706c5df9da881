"""Text report sinks: one line per row, written by the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, line: Column, path: str, order: list | None = None,
                mode: str = "errorifexists") -> None:
    """Write one text line per row of ``df``.

    With ``order`` the lines are globally sorted (range-partitioned, no trip
    through the driver), so the part files read in order.
    """
    out = df.select(line.alias("value"))
    if order:
        out = df.orderBy(*order).select(line.alias("value"))
    out.write.mode(mode).text(path)


def category_report_line(category: str = "category", value: str = "avg_countries") -> Column:
    """``CATEGORY: X.XX`` (two decimals)."""
    return F.format_string("%s: %.2f", F.col(category), F.col(value))


def tsv_line(*cols) -> Column:
    """Tab-separated key and value fields; a double prints as Spark casts it."""
    return F.concat_ws("\t", *[F.col(c).cast("string") if isinstance(c, str) else c.cast("string")
                              for c in cols])


def csv_line(*cols) -> Column:
    """Comma-separated fields without quoting."""
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def split_report_line() -> Column:
    """``name<TAB>name,start,length:max:min`` for a suspect-split row."""
    return F.format_string("%s\t%s,%d,%d:%d:%d", F.col("name"), F.col("name"), F.col("start"),
                           F.col("length"), F.col("max_avg_len"), F.col("min_avg_len"))
