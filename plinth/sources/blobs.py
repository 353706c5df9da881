"""Stored files as rows, and the cutting of files into checksum blocks.

``blob_blocks`` cuts a table of (path, content) rows into one row per block.
``file_block_digests`` hashes the blocks of files on any file system pyarrow
can open (local, HDFS, S3, ...) by byte range, so a very large file is hashed
by many tasks and never held whole in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.checksum import CRC32C_POLY, chunk_crcs


def open_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a path or URI; ``s3a`` is Hadoop's name for S3."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), path.removeprefix("file:").removeprefix("//")
    return fs.FileSystem.from_uri("s3://" + path[6:] if path.startswith("s3a://") else path)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, length) of every file under ``root``, empty files included.

    Only names and sizes are listed (on the driver, as any file source
    does); contents are read later, block by block, by the executors.
    """
    filesystem, inner = open_filesystem(root)
    local = isinstance(filesystem, fs.LocalFileSystem)
    prefix = root[: len(root) - len(inner)] if not local and root.endswith(inner) else ""
    infos = filesystem.get_file_info(fs.FileSelector(inner, recursive=True))
    rows = [(prefix + i.path, int(i.size)) for i in infos if i.type == fs.FileType.File]
    return spark.createDataFrame(rows, "path string, length bigint")


def blob_blocks(blobs: DataFrame, block_bytes: int) -> DataFrame:
    """One row per ``block_bytes`` block of every file; an empty file keeps
    one row with null block columns so that it is still reported."""
    length = F.octet_length("content").cast("bigint")
    n = F.ceil(length / F.lit(block_bytes)).cast("int")
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    t = blobs.select("path", length.alias("length"), "content", F.explode_outer(idx).alias("block"))
    start = F.col("block").cast("bigint") * block_bytes
    return t.select(
        "path", "length", "block",
        start.alias("block_start"),
        F.least(F.lit(block_bytes).cast("bigint"), F.col("length") - start).alias("block_bytes"),
        # A binary cell holds less than 2 GiB, so the slice length fits an int.
        F.substring("content", (start + 1).cast("int"), min(block_bytes, 2**31 - 1)).alias("data"))


def file_block_digests(files: DataFrame, block_bytes: int, bytes_per_crc: int = 512,
                       poly: int = CRC32C_POLY) -> DataFrame:
    """Digest of every block of the listed files (columns path, length): path, length, block, digest.

    Ranges are spread over tasks by a shuffle of the small range rows before
    any byte is read. A task reads one block at a time and hands on only its
    16-byte digest. An empty file keeps one row with a null block.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ranges in batches:
            found = [None if pd.isna(block) else md5(chunk_crcs(
                _read_range(path, int(block) * block_bytes, min(block_bytes, length - int(block) * block_bytes)),
                bytes_per_crc, poly)).digest()
                for path, length, block in zip(ranges["path"], ranges["length"], ranges["block"])]
            yield ranges.assign(digest=found)

    n = F.ceil(F.col("length") / F.lit(block_bytes)).cast("int")
    blocks = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    ranges = files.select("path", F.col("length").cast("bigint").alias("length"), F.explode_outer(blocks).alias("block"))
    return ranges.repartition("path", "block").mapInPandas(
        digests, "path string, length bigint, block int, digest binary")


def _read_range(path: str, start: int, size: int) -> bytes:
    filesystem, inner = open_filesystem(path)
    with filesystem.open_input_file(inner) as f:
        return f.read_at(size, start)
