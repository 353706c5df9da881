"""Continuous upsert of sensor uploads into the keyed table.

Every micro-batch validates its lines (rejects are quarantined per batch),
and writes the latest reading per key within the batch; readers merge the
batches with the starting table. Each written row remembers the
(path, offset) of the line that wrote it, so a replayed older line never
overwrites a newer reading; rows of the starting table have no position and
lose to any line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.upsert import latest_per_key
from plinth.plans.keyed import CELLS, KEY
from plinth.session import table_path, work_path
from plinth.sources.sensor import sensor_readings, sensor_rejects
from plinth.streaming.common import (MERGED_PREFIX, committed_versions, landing, line_stream, read_segments,
                                     run_until_caught_up, stream_session, write_merged, write_segment,
                                     write_version)

STORE_SCHEMA = "row_key string, datas string, types string, units string"
_POSITIONED = STORE_SCHEMA + ", src_path string, src_offset bigint"


def _rank() -> F.Column:
    return F.struct(F.col("src_path").isNotNull().alias("from_line"), "src_path", "src_offset")


def start_sensor_import(spark: SparkSession, initial: DataFrame, source: str, checkpoint: str,
                        output: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None, glob: str | None = None,
        state_partitions: int | None = None):
    """Start the stream. ``<output>/table/upto=0`` is the starting table,
    ``<output>/table/v=<n>`` the keys that batch n-1 touched, and
    ``<output>/rejects/v=<n>`` the lines it rejected."""
    table_out, rejects_out = f"{output}/table", f"{output}/rejects"
    if not committed_versions(spark, table_out, MERGED_PREFIX):
        start = initial.select(KEY, *CELLS, F.lit(None).cast("string").alias("src_path"),
                               F.lit(None).cast("bigint").alias("src_offset"))
        write_merged(start, table_out, 0)
    session = stream_session(spark, state_partitions)
    lines = line_stream(session, source, max_files_per_trigger, glob)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_version(sensor_rejects(batch), rejects_out, batch_id + 1)
        readings = sensor_readings(batch).select(
            KEY, *CELLS, F.col("path").alias("src_path"), F.col("offset").alias("src_offset"))
        write_segment(_latest(readings), table_out, batch_id)

    return (lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def _latest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, KEY, CELLS + ["src_path", "src_offset"], _rank())


def read_table(spark: SparkSession, output: str) -> DataFrame:
    """The table as of the newest finished batch (without the source positions)."""
    return _latest(read_segments(spark, f"{output}/table", _POSITIONED)).select(KEY, *CELLS)


def compact_table(spark: SparkSession, output: str) -> None:
    """Merge all batches written so far into one table sorted by key, to keep later reads short."""
    table_out = f"{output}/table"
    versions = committed_versions(spark, table_out)
    if versions:
        merged = _latest(read_segments(spark, table_out, _POSITIONED))
        write_merged(merged.repartitionByRange(F.col(KEY)).sortWithinPartitions(KEY), table_out, versions[-1])


def sensor_stream_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sensor lines into the stored table as a stream; return the final table."""
    base = work_path(spark, "sensor-stream")
    initial = spark.read.parquet(table_path(data_dir, "sensor_store"))
    source = landing(data_dir, "sensor_lines")
    q = start_sensor_import(spark, initial, source, f"{base}/checkpoint", f"{base}/out")
    run_until_caught_up(q)
    return read_table(spark, f"{base}/out")
