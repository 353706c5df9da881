"""Order lines to (month, device, revenue) records.

Lines are ragged: at least 9 comma-separated fields after trailing empty
fields are dropped; only positions 1 (month), 3 (device) and 4 (revenue)
matter. Month and device stay exact strings. Revenue must be a decimal
number, NaN or Infinity, optionally padded with spaces; a header line fails
that test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.text import field, is_number, parse_number, with_fields
from plinth.sources.lines import check_rejects

MIN_FIELDS = 9


def tag_revenue(lines: DataFrame) -> DataFrame:
    """Add ``fields``, ``n_fields`` and ``reason`` (null when accepted)."""
    t = with_fields(lines)
    reason = (F.when(F.col("n_fields") < MIN_FIELDS, F.lit("fields"))
               .when(~is_number(field("fields", 4), spaces=True), F.lit("revenue")))
    return t.withColumn("reason", reason)


def revenue_records(lines: DataFrame, keep_position: bool = True,
                    on_error: str = "drop") -> DataFrame:
    """One typed record per accepted line (repeats kept); ``on_error='fail'``
    raises on the first rejected line."""
    check_rejects(revenue_rejects(lines), on_error)
    t = tag_revenue(lines).where(F.col("reason").isNull())
    return t.select(*(["path", "offset"] if keep_position else []),
                    field("fields", 1).alias("month"),
                    field("fields", 3).alias("device"),
                    parse_number(field("fields", 4), spaces=True).alias("revenue"))


def revenue_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines with reason ``fields`` (fewer than 9) or ``revenue``."""
    return (tag_revenue(lines).where(F.col("reason").isNotNull())
            .select("path", "offset", "line", "reason"))
