"""Vector jobs: validate numeric text into a dense vector table with
consecutive ids, cluster it, and find each vector's nearest others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.kmeans import kmeans
from plinth.operators.neighbours import nearest
from plinth.operators.sequence import with_dense_ids
from plinth.session import work_path
from plinth.sources.lines import load_lines
from plinth.sources.vectors import vector_records, vector_rejects

K = 5
MAX_ROUNDS = 50
NEIGHBOURS = 5


def prepare_vectors(lines: DataFrame, dim: int = 3, partitions: int | None = None,
                    ml_vectors: bool = False, id_col: str | None = None) -> DataFrame:
    """(id, features) for every accepted line; ids 0, 1, 2, ... in (path, offset)
    order without gaps, numbered in parallel over range partitions.

    ``features`` is an array of doubles, or with ``ml_vectors`` a dense
    ``pyspark.ml`` vector for the ML library's estimators. With ``id_col``
    the input already carries an id column, which is kept instead of numbering.
    """
    if id_col:
        recs = vector_records(lines, dim, keep=[id_col])
        out = recs.select(F.col(id_col).cast("bigint").alias("id"), "features")
    else:
        recs = vector_records(lines, dim)
        out = with_dense_ids(recs, ["path", "offset"], "id", partitions).select("id", "features")
    if ml_vectors:
        from pyspark.ml.functions import array_to_vector
        out = out.select("id", array_to_vector("features").alias("features"))
    return out


def write_vectors(vectors: DataFrame, path: str, mode: str = "errorifexists") -> int:
    """Write (id, features) as Parquet and return the number of vectors written,
    counted by an observation on the write itself (no second pass)."""
    from pyspark.sql import Observation
    obs = Observation("vectors")
    vectors.observe(obs, F.count(F.lit(1)).alias("written")).write.mode(mode).parquet(path)
    return int(obs.get["written"])


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors without NaN or infinite features."""
    return vectors.where(F.forall("features", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf"))))


def vector_kmeans(vectors: DataFrame, k: int = K, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """k-means over the finite vectors; initial centers are the k smallest ids."""
    finite = finite_vectors(vectors)
    initial = [list(r["features"]) for r in finite.orderBy("id").limit(k).collect()]
    if not initial:
        spark = vectors.sparkSession
        return spark.createDataFrame([], "id bigint, cluster int, distance double")
    # Every round scans the vectors: keep them decoded in executor memory
    # (spilling to disk; a lost executor's share is recomputed from the input).
    finite = finite.persist()
    try:
        result, _, _ = kmeans(finite, initial, max_rounds)
    finally:
        # The returned assignment is lazy; once released it reads the input again.
        finite.unpersist()
    return result


def _lines(spark, data_dir):
    return load_lines(spark, data_dir, "vector_lines")


def prepare_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vector table, the number of its vectors and the rejected lines; return the table."""
    folder, lines = work_path(spark, "vectors"), _lines(spark, data_dir)
    written = write_vectors(prepare_vectors(lines), f"{folder}/table")
    spark.createDataFrame([(written,)], "written bigint").write.parquet(f"{folder}/count")
    vector_rejects(lines).write.parquet(f"{folder}/rejects")
    return spark.read.parquet(f"{folder}/table")


def vector_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric text lines that cannot become 3-dimensional vectors, with the reason."""
    return vector_rejects(_lines(spark, data_dir))


def vector_kmeans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the vector table, then cluster it with k-means (k = 5)."""
    path = work_path(spark, "vectors")
    write_vectors(prepare_vectors(_lines(spark, data_dir)), path)
    return vector_kmeans(spark.read.parquet(path))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the vector table, then list the five nearest others of every finite vector.

    Vectors far from their neighbours are outliers; those at distance 0 or
    close to it are copies that would weigh on a clustering.
    """
    path = work_path(spark, "vectors")
    write_vectors(prepare_vectors(_lines(spark, data_dir)), path)
    return nearest(finite_vectors(spark.read.parquet(path)), NEIGHBOURS)
