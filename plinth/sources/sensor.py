"""Sensor gateway lines to normalised keyed readings.

A line has exactly 7 comma-separated fields (trailing empty fields dropped):
``id, types, dev_addr, data_name, datas, units, data_time``. The id must be
an integer (optional sign, digits, no spaces) in the 32-bit range. A reading
is keyed ``id#metric#time`` with the id zero-padded to 7 digits and the data
name recoded to its metric code. Readings stay text; an empty unit is stored
as the text ``NULL``; ``dev_addr`` is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.keys import metric_code, sensor_row_key
from plinth.functions.text import field, parse_integer, with_fields
from plinth.sources.lines import check_rejects

SENSOR_FIELDS = 7
EMPTY_UNIT = "NULL"


def tag_sensor(lines: DataFrame) -> DataFrame:
    """Add ``fields``, ``id`` and ``reason`` (null when accepted)."""
    t = with_fields(lines).withColumn("id", parse_integer(field("fields", 0), "int", plus_sign=True))
    reason = (F.when(F.col("n_fields") != SENSOR_FIELDS, F.lit("fields"))
               .when(F.col("id").isNull(), F.lit("id")))
    return t.withColumn("reason", reason)


def sensor_readings(lines: DataFrame, keep_position: bool = True,
                    on_error: str = "drop") -> DataFrame:
    """One normalised reading per accepted line (repeats kept); ``on_error='fail'``
    raises on the first rejected line."""
    check_rejects(sensor_rejects(lines), on_error)
    return readings_from_tagged(tag_sensor(lines), keep_position)


def readings_from_tagged(tagged: DataFrame, keep_position: bool = True, device: bool = False) -> DataFrame:
    """:func:`sensor_readings` from lines already passed through :func:`tag_sensor`;
    ``device`` adds the address of the device, ``dev_addr``."""
    f = F.col("fields")
    t = tagged.where(F.col("reason").isNull())
    t = t.withColumn("metric", metric_code(field(f, 3)))
    units = field(f, 5)
    return t.select(
        *(["path", "offset"] if keep_position else []),
        *([field(f, 2).alias("dev_addr")] if device else []),
        "id",
        sensor_row_key(F.col("id"), F.col("metric"), field(f, 6)).alias("row_key"),
        field(f, 1).alias("types"),
        field(f, 3).alias("data_name"),
        "metric",
        field(f, 4).alias("datas"),
        F.when(units == "", F.lit(EMPTY_UNIT)).otherwise(units).alias("units"),
        field(f, 6).alias("data_time"))


def sensor_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines with reason ``fields`` (not 7 fields) or ``id``."""
    return rejects_from_tagged(tag_sensor(lines))


def rejects_from_tagged(tagged: DataFrame) -> DataFrame:
    """:func:`sensor_rejects` from lines already passed through :func:`tag_sensor`."""
    return tagged.where(F.col("reason").isNotNull()).select("path", "offset", "line", "reason")
