"""Numeric text lines to fixed-width vectors.

A line is cut at every single space, trailing empty fields dropped. It is a
vector when exactly ``dim`` fields remain and each is a decimal number (sign,
digits, optional fraction, optional exponent) or NaN/Infinity with an optional
sign. Tabs, commas, ``inf`` and surrounding spaces are not numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.text import is_number, parse_number, with_fields
from plinth.sources.lines import check_rejects

SEPARATOR = " "


def tag_vectors(lines: DataFrame, dim: int = 3) -> DataFrame:
    """Add ``fields`` and ``reason`` (null when accepted)."""
    t = with_fields(lines, SEPARATOR)
    all_numbers = F.forall("fields", lambda x: is_number(x))
    reason = (F.when(F.col("n_fields") != dim, F.lit("fields"))
               .when(~all_numbers, F.lit("number")))
    return t.withColumn("reason", reason)


def vector_records(lines: DataFrame, dim: int = 3, on_error: str = "drop",
                   keep: list[str] | None = None) -> DataFrame:
    """Accepted lines with ``features`` (array of doubles), keeping path,
    offset and the ``keep`` columns; ``on_error='fail'`` raises on the first
    rejected line."""
    check_rejects(vector_rejects(lines, dim), on_error)
    t = tag_vectors(lines, dim).where(F.col("reason").isNull())
    return t.select("path", "offset", *(keep or []),
                    F.transform("fields", lambda x: parse_number(x)).alias("features"))


def vector_rejects(lines: DataFrame, dim: int = 3) -> DataFrame:
    """Rejected lines with reason ``fields`` or ``number``."""
    return (tag_vectors(lines, dim).where(F.col("reason").isNotNull())
            .select("path", "offset", "line", "reason"))


def read_vectors(spark, paths, dim: int = 3) -> DataFrame:
    """Accepted vectors straight from numeric text files (path, offset, features)."""
    from plinth.sources.lines import read_text_lines
    return vector_records(read_text_lines(spark, paths), dim)
