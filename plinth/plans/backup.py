"""Compare stored files block by block: audit a backup, and find files that are versions of each other.

Files are cut into blocks from their start. Only the digests of blocks are
moved between tasks, never whole files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.session import checkpoint_dir, work_path
from plinth.sinks.tables import write_table
from plinth.sources.blobs import blob_blocks
from plinth.sources.lines import load_table, spread

BLOCK_BYTES = 8192
ORIGINALS, COPIES = "/store/main/", "/store/backup/"
#: A block in more files than this is common: it is compared between groups of files, not between all pairs.
COMMON = 100


# ---------------------------------------------------------------- audit

def compare_copies(files: DataFrame, originals: str = ORIGINALS, copies: str = COPIES,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Original and copy of every name: name, status, length and ``bad``, the numbers of blocks to copy again.

    ``files`` has path and content; names are what follows the folders
    ``originals`` and ``copies``. Blocks are compared by SHA-256.
    """
    blocks = F.ceil(F.octet_length("content") / F.lit(block_bytes)).cast("int")
    digests = F.when(blocks > 0, F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.unhex(F.sha2(F.substring(
        "content", i * block_bytes + 1, F.lit(block_bytes)), 256)))).otherwise(F.array().cast("array<binary>"))

    def side(folder: str, name: str) -> DataFrame:
        return files.where(F.col("path").startswith(folder)).select(
            F.col("path").substr(F.lit(len(folder) + 1), F.length("path")).alias("name"),
            F.octet_length("content").cast("bigint").alias(f"{name}_length"), digests.alias(name))

    both = side(originals, "original").join(side(copies, "copy"), "name", "full")
    status = (F.when(F.col("copy").isNull(), "missing").when(F.col("original").isNull(), "extra")
              .when(F.col("original") == F.col("copy"), "same").otherwise("changed"))
    bad = F.expr("filter(transform(original, (x, i) -> if(x <=> get(copy, i), null, i)), i -> i is not null)")
    return both.select("name", status.alias("status"), F.col("original_length").alias("length"),
                       F.coalesce(bad, F.array().cast("array<int>")).alias("bad"))


def backup_audit(files: DataFrame, output: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """State of every file of a backup: name, status, bad_blocks, bad_bytes.

    The blocks to copy again are written to the new table ``output``: name,
    block, and where it starts and how many bytes it has in the original.
    """
    checkpoint_dir(files.sparkSession)
    compared = compare_copies(files, block_bytes=block_bytes).checkpoint()
    start = F.col("block").cast("bigint") * block_bytes
    again = write_table(compared.select("name", "length", F.explode("bad").alias("block")).select(
        "name", "block", start.alias("start"), F.least(F.lit(block_bytes), F.col("length") - start).alias("bytes")), output)
    sizes = again.groupBy("name").agg(F.count(F.lit(1)).alias("bad_blocks"), F.sum("bytes").alias("bad_bytes"))
    return compared.select("name", "status").join(sizes, "name", "left").na.fill(0, ["bad_blocks", "bad_bytes"])


# ---------------------------------------------------------------- versions

def block_sets(files: DataFrame, block_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Distinct contents and their distinct blocks.

    The first table has path, length and file, the least path with the same
    content; the second has file, block and bytes. A block is named by its
    SHA-256, and by its bytes too where two blocks have the same.
    """
    blocks = blob_blocks(files, block_bytes).where("block is not null").withColumn("id", F.sha2("data", 256))
    mixed = blocks.groupBy("id").agg((F.min("data") != F.max("data")).alias("mixed")).where("mixed").checkpoint()
    if not mixed.isEmpty():
        blocks = blocks.join(mixed, "id", "left").withColumn("id", F.when(
            F.col("mixed"), F.concat("id", F.hex("data"))).otherwise(F.col("id")))
    blocks = blocks.select("path", "length", "block", "id", F.col("block_bytes").alias("bytes")).checkpoint()
    whole = blocks.groupBy("path", "length").agg(F.array_sort(F.collect_list(F.struct("block", "id"))).alias("b")).select(
        "path", "length", F.sha2(F.array_join("b.id", ","), 256).alias("whole"))
    contents = whole.join(whole.groupBy("whole").agg(F.min("path").alias("file")), "whole").drop("whole").checkpoint()
    own = blocks.join(contents.where("path = file").select("path"), "path")
    return contents, own.select(F.col("path").alias("file"), F.col("id").alias("block"), "bytes").distinct()


def block_copies(files: DataFrame, block_bytes: int = BLOCK_BYTES, common: int = COMMON) -> DataFrame:
    """The closest relative of every file that shares whole blocks with a different one.

    Returns path, length, related (the file with which it shares the most
    bytes, of equal ones the least path), shared_blocks and shared_bytes, where
    each block content counts once. Files with the same bytes are no relatives.

    Files with a rare block in common are compared in pairs. A block in more
    than ``common`` files, such as a file head or a hole, would pair them all;
    instead, files with the same common blocks form a pattern, and only the
    patterns are compared. All blocks count in full either way.
    """
    checkpoint_dir(files.sparkSession)
    contents, sets = block_sets(files.select("path", "content"), block_bytes)
    uses = sets.groupBy("block").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    shared = sets.join(uses, "block").checkpoint()

    usual = shared.where(F.col("uses") > common).groupBy("file").agg(
        F.array_sort(F.collect_list(F.struct("block", "bytes"))).alias("blocks"))
    usual = usual.withColumn("pattern", F.sha2(F.array_join("blocks.block", ","), 256)).checkpoint()
    place = F.row_number().over(Window.partitionBy("pattern").orderBy("file"))
    firsts = usual.select("pattern", "file", "blocks", place.alias("place")).where("place <= 2")
    part = firsts.where("place = 1").select("pattern", F.explode("blocks").alias("b")).select("pattern", "b.*")
    alike = (part.join(part.select(F.col("pattern").alias("other"), "block"), "block").groupBy("pattern", "other")
             .agg(F.sum("bytes").alias("usual_bytes"), F.count(F.lit(1)).alias("usual_blocks")).checkpoint())
    # Two relatives by pattern are enough, as one of them may be the file itself.
    turn = F.row_number().over(Window.partitionBy("pattern").orderBy(F.desc("usual_bytes"), "related"))
    by_pattern = alike.join(firsts.select(F.col("pattern").alias("other"), F.col("file").alias("related")), "other").withColumn(
        "turn", turn).where("turn <= 2").select("pattern", "related", "usual_bytes", "usual_blocks")
    found = usual.select("file", "pattern").join(by_pattern, "pattern").where("file != related").select(
        "file", "related", F.col("usual_bytes").alias("shared_bytes"), F.col("usual_blocks").alias("shared_blocks"))

    rare = shared.where(F.col("uses") <= common).groupBy("block", "bytes").agg(F.collect_list("file").alias("files"))
    pairs = (rare.select("bytes", "files", F.explode("files").alias("file")).select(
        "bytes", "file", F.explode("files").alias("related")).where("file != related").groupBy("file", "related")
        .agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("blocks")))
    patterns = usual.select("file", "pattern")
    near = (pairs.join(patterns, "file", "left").join(patterns.toDF("related", "other"), "related", "left")
            .join(alike, ["pattern", "other"], "left").na.fill(0, ["usual_bytes", "usual_blocks"])
            .select("file", "related", (F.col("bytes") + F.col("usual_bytes")).alias("shared_bytes"),
                    (F.col("blocks") + F.col("usual_blocks")).alias("shared_blocks")))
    best = near.union(found).groupBy("file").agg(
        F.min(F.struct((-F.col("shared_bytes")).alias("less"), "related", "shared_blocks")).alias("best"))
    return contents.join(best, "file").select("path", "length", "best.related", "best.shared_blocks",
                                              (-F.col("best.less")).alias("shared_bytes"))


# ---------------------------------------------------------------- runners

def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load_table(spark, data_dir, "backup_files").select("path", "content"))


def backup_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored backup and write the blocks to copy again."""
    return backup_audit(_files(spark, data_dir), work_path(spark, "copy-again"))


def block_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest relative of every stored file that shares blocks with another."""
    return block_copies(_files(spark, data_dir))
