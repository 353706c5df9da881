"""Mean revenue per month and device, kept current while order files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.session import work_path
from plinth.sources.revenue import revenue_records
from plinth.streaming.common import (landing, line_stream, read_latest, run_until_caught_up,
                                     stream_session, write_version)

AVG_SCHEMA = "month string, device string, avg_revenue double"


def revenue_updates(lines: DataFrame) -> DataFrame:
    """Running sum and count per (month, device) in the state store; the mean
    is their ratio (NaN stays NaN)."""
    recs = revenue_records(lines, keep_position=False)
    return (recs.groupBy("month", "device")
            .agg(F.sum("revenue").alias("total"), F.count(F.lit(1)).alias("n"))
            .select("month", "device", (F.col("total") / F.col("n")).alias("avg_revenue")))


def start_avg_revenue(spark: SparkSession, source: str, checkpoint: str, output: str,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None,
                         glob: str | None = None,
        state_partitions: int | None = None):
    session = stream_session(spark, state_partitions)
    updates = revenue_updates(line_stream(session, source, max_files_per_trigger, glob))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, output, batch_id + 1)

    return (updates.writeStream.outputMode("complete").foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def avg_revenue_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the order lines as a stream and return the latest means."""
    base = work_path(spark, "revenue-stream")
    source = landing(data_dir, "revenue_lines")
    q = start_avg_revenue(spark, source, f"{base}/checkpoint", f"{base}/out")
    run_until_caught_up(q)
    return read_latest(spark, f"{base}/out", AVG_SCHEMA)
