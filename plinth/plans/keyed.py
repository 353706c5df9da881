"""Keyed sensor table jobs: import a batch of readings by row key, read keys
back in batches, and audit keys that are missing.

The keyed table is a Parquet snapshot with a unique ``row_key`` and the cells
``datas`` (reading), ``types`` (sensor model) and ``units``. An import never
writes into the snapshot it reads: it writes a new one, sorted by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.keys import sequential_key, sequential_key_text, sequential_number
from plinth.operators.lookup import lookup, lookup_few, missing
from plinth.operators.sequence import fill_forward, with_dense_ids
from plinth.operators.upsert import latest_per_key
from plinth.session import table_path, work_path
from plinth.sinks.tables import with_report, write_key_manifest, write_keyed, write_table
from plinth.sources.keyed import read_keyed, sequential_keys
from plinth.sources.lines import load_lines, load_table
from plinth.sources.sensor import (readings_from_tagged, rejects_from_tagged, sensor_readings,
                                   sensor_rejects, tag_sensor)

CELLS = ["datas", "types", "units"]
KEY = "row_key"
#: Climate metrics by data name, and their columns in the hourly table.
CLIMATE = {"温度": "tem", "湿度": "hum", "照度": "lig", "电量": "elc"}


# ---------------------------------------------------------------- import

def sensor_batch_latest(lines: DataFrame) -> DataFrame:
    """One current reading per row key of a batch: the line greatest in
    (path, offset) wins; ``lines`` counts the accepted lines of the key."""
    r = sensor_readings(lines)
    return latest_per_key(r, KEY, CELLS, F.struct("path", "offset"), count_col="lines")


def climate_readings(lines: DataFrame) -> DataFrame:
    """Current readings of climate metrics with a plain decimal value and a real time:
    id, dev_addr, data_name, datas, data_time. No earlier reading stands in for one that is not."""
    cells = ["id", "dev_addr", "data_name", "datas", "data_time"]
    readings = readings_from_tagged(tag_sensor(lines), device=True)
    now = latest_per_key(readings, KEY, cells, F.struct("path", "offset"))
    return now.where(
        F.col("data_name").isin(*CLIMATE) & F.col("datas").rlike(r"^-?[0-9]+(\.[0-9]+)?\z")
        & F.col("data_time").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
        & F.expr("try_cast(data_time as timestamp_ntz) is not null"))


def readings_as_of(lines: DataFrame) -> DataFrame:
    """State of every device at each time it reports: the last known value of each climate metric.

    A value stays known until the device reports a new one, however long that
    takes; before its first reading a metric is null. Of readings of one metric
    at the same time the greatest reading number counts.
    """
    reported = climate_readings(lines).groupBy("dev_addr", "data_time").agg(*[
        F.max_by(F.when(F.col("data_name") == name, F.col("datas").cast("double")),
                 F.when(F.col("data_name") == name, F.col("id"))).alias(column)
        for name, column in CLIMATE.items()])
    return fill_forward(reported, ["dev_addr"], ["data_time"], list(CLIMATE.values()))


def sensor_hours(lines: DataFrame) -> DataFrame:
    """Per device and hour: readings, and the mean of each climate metric (see :func:`climate_readings`)."""
    return climate_readings(lines).groupBy("dev_addr", F.substring("data_time", 1, 13).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(F.when(F.col("data_name") == name, F.col("datas").cast("double"))).alias(column)
          for name, column in CLIMATE.items()])


def import_key_manifest(lines: DataFrame) -> DataFrame:
    """Each row key a batch imports, once."""
    return _manifest(sensor_readings(lines, keep_position=False))


def _manifest(readings: DataFrame) -> DataFrame:
    return readings.select(KEY).distinct()


def sensor_import(lines: DataFrame, store: DataFrame) -> DataFrame:
    """The merged table: batch winners over the stored rows; other stored rows unchanged.

    Batch readings and stored rows go through one aggregation on the key,
    ranked by (from the batch, path, offset), so the stored row only wins
    where the batch has no accepted line for its key: a single shuffle.
    """
    return _merge(sensor_readings(lines), store)


def _merge(readings: DataFrame, store: DataFrame) -> DataFrame:
    batch = readings.select(
        KEY, *CELLS, F.struct(F.lit(1).alias("batch"), "path", "offset").alias("_rank"))
    stored = store.select(
        KEY, *CELLS, F.struct(F.lit(0).alias("batch"), F.lit(None).cast("string").alias("path"),
                              F.lit(None).cast("bigint").alias("offset")).alias("_rank"))
    return latest_per_key(stored.unionByName(batch), KEY, CELLS, F.col("_rank"))


def import_change_log(lines: DataFrame, store: DataFrame) -> DataFrame:
    """Per batch key: ``inserted``, ``updated`` or ``unchanged`` against the store."""
    winners = sensor_batch_latest(lines).select(KEY, *CELLS)
    old = store.select(KEY, *[F.col(c).alias(f"old_{c}") for c in CELLS], F.lit(True).alias("_old"))
    j = winners.join(old, KEY, "left")
    same = F.lit(True)
    for c in CELLS:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    change = (F.when(F.col("_old").isNull(), F.lit("inserted"))
               .when(same, F.lit("unchanged")).otherwise(F.lit("updated")))
    return j.select(KEY, change.alias("change"), F.col("old_datas"), F.col("datas").alias("new_datas"))


def run_import(lines: DataFrame, store: DataFrame, snapshot_path: str,
               manifest_path: str | None = None, rejects_path: str | None = None,
               partitions: int | None = None) -> DataFrame:
    """Import a batch: write the merged snapshot sorted by key (a new folder,
    never the one being read), the key manifest and the rejected lines, and
    return the written snapshot read back.

    Re-running after a failure with the same inputs and paths rewrites the
    same snapshot (``overwrite`` of the new folder only).
    """
    spark = lines.sparkSession
    written = {f.rstrip("/") for f in store.inputFiles()}
    target = snapshot_path.rstrip("/")
    if any(f == target or f.startswith(target + "/") or f.endswith(":" + target)
           or f"{target}/" in f for f in written):
        raise ValueError(f"refusing to write the snapshot into the table being read: {snapshot_path}")
    # Every output parses the lines again: a batch may be too large to keep.
    tagged = tag_sensor(lines)
    readings = readings_from_tagged(tagged)
    write_keyed(_merge(readings, store), snapshot_path, KEY, partitions, mode="overwrite")
    if manifest_path:
        write_key_manifest(_manifest(readings), manifest_path, KEY, mode="overwrite")
    if rejects_path:
        rejects_from_tagged(tagged).write.mode("overwrite").parquet(rejects_path)
    return spark.read.parquet(snapshot_path)


# ---------------------------------------------------------------- reads

def lookup_keys(requests: DataFrame, table: DataFrame) -> DataFrame:
    """Every request with the stored cells and ``found`` (row present, datas not null)."""
    return lookup(requests.select("request_no", KEY), table.select(KEY, *CELLS), CELLS, KEY, "datas")


def read_back(lines: DataFrame, table: DataFrame) -> DataFrame:
    """Key requests from the lines of text files, numbered in file order, with the stored reading.

    A carriage return at the end of a line belongs to the line break.
    """
    keys = lines.select("path", "offset", F.regexp_replace("line", "\r\\z", "").alias(KEY))
    requests = with_dense_ids(keys, ["path", "offset"], "request_no")
    return lookup(requests, table, ["datas"], KEY).select("request_no", KEY, "datas")


def missing_keys(requests: DataFrame, table: DataFrame) -> DataFrame:
    """Requests whose key has no row or a null datas."""
    return missing(requests.select("request_no", KEY), table.select(KEY, "datas"), KEY, "datas")


def lookup_first_keys(requests: DataFrame, table: DataFrame, n: int = 1000) -> DataFrame:
    """Lookup of the n requests with the smallest request numbers only."""
    first = requests.select("request_no", KEY).orderBy("request_no").limit(n)
    return lookup_few(first, table, CELLS, KEY, "datas")


def store_range_scan(table: DataFrame, lo: str, hi: str) -> DataFrame:
    """Rows with lo <= row_key < hi (binary order); pushed into the Parquet scan."""
    return table.where((F.col(KEY) >= lo) & (F.col(KEY) < hi)).select(KEY, *CELLS)


# ---------------------------------------------------------------- sequential keys

def sequential_cells(table: DataFrame, cell: str = "c") -> DataFrame:
    """Rows of a sequential-key table whose key is exactly a sequential key, with i."""
    return (table.select(KEY, cell).withColumn("i", sequential_number(F.col(KEY)))
            .where(F.col("i").isNotNull()))


def sequential_key_reads(table: DataFrame, n: int = 100000, cell: str = "c") -> DataFrame:
    """Read sequential keys 0..n-1: i, key, cell (null when absent) and found."""
    wanted = sequential_keys(table.sparkSession, n)
    # Sequential keys grow with i in binary order, so the wanted keys lie in
    # [key(0), key(n-1)]: a range the Parquet scan prunes on.
    in_range = F.col(KEY).between(sequential_key_text(0), sequential_key_text(max(n - 1, 0)))
    stored = table.where(in_range).select(F.col(KEY).alias("_k"), F.col(cell).alias("_c"),
                                          F.lit(True).alias("_hit"))
    j = wanted.join(stored, wanted[KEY] == stored["_k"], "left")
    return j.select("i", KEY, F.col("_c").alias(cell),
                    (F.coalesce("_hit", F.lit(False)) & F.col("_c").isNotNull()).alias("found"))


def key_range_audit(table: DataFrame, cell: str = "c", n: int | None = None) -> DataFrame:
    """Gaps and empty cells among sequential keys 0..n-1 (by default n = 1 +
    the greatest present key number). Reason ``absent`` or ``null``."""
    spark = table.sparkSession
    present = sequential_cells(table, cell)
    if n is None:
        top = present.agg(F.max("i").alias("m")).first()["m"]
        n = 0 if top is None else int(top) + 1
    wanted = sequential_keys(spark, n).select("i")
    j = wanted.join(present.select("i", cell, F.lit(True).alias("_hit")), "i", "left")
    reason = (F.when(F.col("_hit").isNull(), F.lit("absent"))
               .when(F.col(cell).isNull(), F.lit("null")))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("i", sequential_key(F.col("i")).alias(KEY), "reason"))


def point_lookup(table: DataFrame, keys: list[str], cell: str = "c") -> DataFrame:
    """Literal keys (a fixed, small list): one row each with the cell and found.

    The table's keys are unique, so the rows matching the literals (pushed
    into the Parquet scan) number at most ``len(keys)`` and are broadcast."""
    spark = table.sparkSession
    wanted = spark.createDataFrame([(k,) for k in keys], f"{KEY} string")
    hits = table.where(F.col(KEY).isin(keys)).select(
        F.col(KEY).alias("_k"), F.col(cell).alias("_c"), F.lit(True).alias("_hit"))
    j = wanted.join(F.broadcast(hits), wanted[KEY] == hits["_k"], "left")
    return j.select(KEY, F.col("_c").alias(cell),
                    (F.coalesce("_hit", F.lit(False)) & F.col("_c").isNotNull()).alias("found"))


# The literal keys probed by ``point_lookup_job``: the first and last keys of
# the first letters, the letter after the skipped range, the last key of ten
# million, and a key that can never exist.
PROBE_KEYS = ["A00000001", "A00250000", "B00250001", "Y06250000", "a06250001", "o10000000",
              "Z00000001"]
STORE_RANGE = ("0001000", "0002000")


# ---------------------------------------------------------------- runners

def _sensor_lines(spark, data_dir):
    return load_lines(spark, data_dir, "sensor_lines")


def _store(spark, data_dir):
    return read_keyed(spark, table_path(data_dir, "sensor_store"), CELLS)


def _requests(spark, data_dir):
    return load_table(spark, data_dir, "key_requests")


def sensor_typed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised sensor readings, as written to a new table."""
    return write_table(sensor_readings(_sensor_lines(spark, data_dir)), work_path(spark, "sensor-typed"))


def sensor_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor lines rejected by validation, with the reason."""
    return sensor_rejects(_sensor_lines(spark, data_dir))


def sensor_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly climate table of the sensor batch."""
    return sensor_hours(_sensor_lines(spark, data_dir))


def readings_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state history of every device in the sensor batch."""
    return readings_as_of(_sensor_lines(spark, data_dir))


def sensor_batch_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current reading per row key within the sensor batch."""
    return sensor_batch_latest(_sensor_lines(spark, data_dir))


def import_key_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row key the sensor batch imports, once, written as a table and as text lines."""
    keys = import_key_manifest(_sensor_lines(spark, data_dir))
    return with_report(keys, write_key_manifest, work_path(spark, "key-manifest"))


def import_change_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the sensor batch inserts, updates or leaves each key unchanged."""
    return import_change_log(_sensor_lines(spark, data_dir), _store(spark, data_dir))


def _import_to_work(spark: SparkSession, data_dir: str, side_outputs: bool = True) -> DataFrame:
    base = work_path(spark, "sensor-import")
    return run_import(_sensor_lines(spark, data_dir), _store(spark, data_dir), f"{base}/snapshot",
                      f"{base}/manifest" if side_outputs else None,
                      f"{base}/rejects" if side_outputs else None)


def sensor_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the batch into a new snapshot under the checkpoint folder (with
    its key manifest and rejected lines) and read the snapshot back."""
    return _import_to_work(spark, data_dir)


def lookup_after_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back every requested key from the table merged with the batch."""
    return lookup_keys(_requests(spark, data_dir), _import_to_work(spark, data_dir, False))


def missing_after_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested keys still missing after the batch is merged."""
    return missing_keys(_requests(spark, data_dir), _import_to_work(spark, data_dir, False))


def lookup_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back every requested key from the stored sensor table."""
    return lookup_keys(_requests(spark, data_dir), _store(spark, data_dir))


def missing_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested keys with no stored reading."""
    return missing_keys(_requests(spark, data_dir), _store(spark, data_dir))


def lookup_first_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back the first thousand requests only."""
    return lookup_first_keys(_requests(spark, data_dir), _store(spark, data_dir), 1000)


def store_range_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with keys from 0001000 (inclusive) to 0002000 (exclusive)."""
    return store_range_scan(_store(spark, data_dir), *STORE_RANGE)


def key_range_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps and empty cells among the sequential keys."""
    return key_range_audit(read_keyed(spark, table_path(data_dir, "seq_cells"), ["c"]))


def sequential_key_reads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hundred thousand sequential keys, read in one batch."""
    return sequential_key_reads(read_keyed(spark, table_path(data_dir, "seq_cells"), ["c"]), 100000)


def point_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A handful of literal sequential keys, one row each."""
    return point_lookup(read_keyed(spark, table_path(data_dir, "seq_cells"), ["c"]), PROBE_KEYS)
