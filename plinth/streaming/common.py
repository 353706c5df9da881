"""Stream sources, versioned snapshot folders and run helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plinth.session import table_path
from plinth.sources.lines import LINE_SCHEMA

VERSION_PREFIX = "v="
MERGED_PREFIX = "upto="
#: Keeps state on the executors' disks, so that it may outgrow their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                glob: str | None = None) -> DataFrame:
    """Stream of a line table stored as Parquet files in the folder ``source``
    (only names matching ``glob`` when given).

    Files are taken oldest first; ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """Session to build a stateful stream in.

    The number of state partitions is fixed when a query first starts (it is
    kept in the checkpoint), so it is chosen here once: by default the
    cluster's default parallelism. A separate session carries the setting so
    the caller's own shuffle settings stay untouched.
    """
    n = state_partitions or spark.sparkContext.defaultParallelism
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(n))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    for key in ("spark.sql.session.timeZone",):
        value = spark.conf.get(key, None)
        if value is not None:
            session.conf.set(key, value)
    return session


def version_path(output: str, version: int) -> str:
    return f"{output.rstrip('/')}/{VERSION_PREFIX}{version}"


def committed_versions(spark: SparkSession, output: str, prefix: str = VERSION_PREFIX) -> list[int]:
    """Versions under ``output`` whose write finished (a ``_SUCCESS`` marker).

    Looks through Spark's own file access, so it sees any store Spark writes to.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(output)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    done = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(path, f"{prefix}*/_SUCCESS"))
    return sorted(int(f.getPath().getParent().getName()[len(prefix):]) for f in done or [])


def segment_paths(spark: SparkSession, output: str, batches: int | None = None) -> list[str]:
    """Folders that make up a table kept in segments, oldest first.

    Batch n writes only its own rows, as ``v=<n + 1>``. ``upto=<n>`` holds the
    table merged up to version n; only segments after the newest one count.
    A gap is an error, and so are fewer versions than ``batches``.
    """
    merged = committed_versions(spark, output, MERGED_PREFIX)
    first = merged[-1] if merged else 0
    later = [v for v in committed_versions(spark, output) if v > first]
    last = max(first, later[-1] if later else 0, batches or 0)
    lost = sorted(set(range(first + 1, last + 1)) - set(later))
    if lost:
        raise FileNotFoundError(f"segments of {output} are missing: {', '.join(f'v={v}' for v in lost)}")
    return [f"{output}/{MERGED_PREFIX}{v}" for v in merged[-1:]] + [version_path(output, v) for v in later]


def read_segments(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Rows of all segments, for the caller to merge."""
    paths = segment_paths(spark, output)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_segment(df: DataFrame, output: str, batch_id: int) -> None:
    """Write the rows of one micro-batch; fails if those of an earlier one are missing."""
    segment_paths(df.sparkSession, output, batch_id)
    write_version(df, output, batch_id + 1)


def write_merged(df: DataFrame, output: str, version: int) -> None:
    """Write the table merged up to ``version``, so that readers skip the segments before."""
    df.write.mode("errorifexists").parquet(f"{output}/{MERGED_PREFIX}{version}")


def read_latest(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The newest committed snapshot, or an empty table of ``schema``."""
    versions = committed_versions(spark, output)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(output, versions[-1]))


def write_version(df: DataFrame, output: str, version: int) -> None:
    """Write snapshot ``version``; a rerun of the same batch overwrites it."""
    df.write.mode("overwrite").parquet(version_path(output, version))


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to consume everything present."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def landing(data_dir: str, table: str) -> str:
    """Stream source for the data set ``table`` of a data folder, one file or a folder of parts.

    A stream reads only folders by name, but any data set by pattern.
    """
    return f"{table_path(data_dir, table)[:-1]}[t]"
