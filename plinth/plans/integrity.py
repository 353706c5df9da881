"""File integrity jobs: locate regions of text files that lost their line
breaks, and compute block-wise checksums of stored files.

A damaged region of a text file reads as one enormous line, so the byte
range (split) whose mean line length is highest is the likely damage.
Checksums follow the distributed-file-system scheme: CRCs of fixed-size
chunks, MD5 of each block's CRCs, MD5 of the block digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.checksum import (crc32_chunks, crc32c_chunks_udf, md5_bytes,
                                       padded_digest_bytes)
from plinth.functions.text import byte_count, char_count
from plinth.session import checkpoint_dir, work_path
from plinth.sinks.tables import with_report
from plinth.sinks.text import split_report_line, write_lines
from plinth.sources.blobs import blob_blocks, file_block_digests, list_files
from plinth.sources.lines import load_lines, load_table, read_split_lines, spread

SPLIT_BYTES = 16384


# ---------------------------------------------------------------- splits

def split_profile(lines: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Per (file, byte range): lines starting in it, their total and mean length.

    A line starting at byte o belongs to the range starting at
    ``S * (max(o - 1, 0) div S)`` (a split reader skips the partial first line
    and reads past its end). The range length is S except for the file's last
    range, cut at the file size (last line's offset + its UTF-8 bytes + 1).
    """
    t = lines.select(
        "path",
        (F.floor(F.greatest(F.col("offset") - 1, F.lit(0)) / split_bytes) * split_bytes)
        .cast("bigint").alias("start"),
        char_count("line").alias("chars"),
        (F.col("offset") + byte_count("line") + 1).alias("end"))
    # The last line of a range that is not the file's last ends beyond the range.
    return (t.groupBy("path", "start").agg(
        F.least(F.lit(split_bytes).cast("bigint"), F.max("end") - F.col("start")).alias("length"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("chars").cast("bigint").alias("chars"))
        .withColumn("avg_len", F.floor(F.col("chars") / F.col("lines")).cast("bigint")))


def split_profile_of_files(spark: SparkSession, paths, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """:func:`split_profile` straight from text files, grouped on the splits the
    reader really made (file, split start and length)."""
    t = read_split_lines(spark, paths, split_bytes)
    return (t.groupBy("path", "start", "length")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(char_count("line")).cast("bigint").alias("chars"))
            .withColumn("avg_len", F.floor(F.col("chars") / F.col("lines")).cast("bigint")))


def suspect_splits(profile: DataFrame) -> DataFrame:
    """Per file, the range with the greatest mean line length (lowest start on
    ties) and the file's greatest and least range means."""
    best = F.max_by(F.struct("start", "length"), F.struct("avg_len", -F.col("start")))
    agg = profile.groupBy("path").agg(best.alias("b"),
                                      F.max("avg_len").alias("max_avg_len"),
                                      F.min("avg_len").alias("min_avg_len"))
    return agg.select("path", F.regexp_extract("path", r"([^/]*)$", 1).alias("name"),
                      F.col("b.start").alias("start"), F.col("b.length").alias("length"),
                      "max_avg_len", "min_avg_len")


def write_suspect_report(suspects: DataFrame, path: str) -> None:
    """``name<TAB>name,start,length:max:min`` per file, sorted by path."""
    write_lines(suspects, split_report_line(), path, order=["path"])


def suspect_split_report(lines: DataFrame, output: str) -> DataFrame:
    """Write the report of suspect ranges to a new folder: path and report line of every file."""
    checkpoint_dir(lines.sparkSession)
    suspects = suspect_splits(split_profile(lines)).checkpoint()
    write_suspect_report(suspects, output)
    return suspects.select("path", split_report_line().alias("line"))


def longest_line_per_file(lines: DataFrame) -> DataFrame:
    """Per file: line count, byte size, and the offset and length of its
    longest line (lowest offset on ties). One aggregation, partial per task."""
    t = lines.select("path", "offset", char_count("line").alias("chars"),
                     (F.col("offset") + byte_count("line") + 1).alias("end"))
    agg = t.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max_by("end", "offset").alias("bytes"),
        F.max_by(F.struct("offset", "chars"), F.struct("chars", -F.col("offset"))).alias("l"))
    return agg.select("path", "lines", "bytes", F.col("l.offset").alias("longest_offset"),
                      F.col("l.chars").alias("longest_chars"))


# ---------------------------------------------------------------- checksums

def block_digests_from(blocks: DataFrame, bytes_per_crc: int = 512, crc: str = "crc32c") -> DataFrame:
    """Add ``digest``: MD5 (16 raw bytes) of the block's chunk CRCs."""
    if crc == "crc32c":
        crcs = crc32c_chunks_udf(bytes_per_crc)(F.col("data"))
    elif crc == "crc32":
        crcs = crc32_chunks(F.col("data"), bytes_per_crc)
    else:
        raise ValueError(f"unknown chunk checksum {crc!r}; use 'crc32c' or 'crc32'")
    return blocks.withColumn("digest", F.when(F.col("block").isNotNull(), md5_bytes(crcs)))


def checksums_from_digests(digests: DataFrame) -> DataFrame:
    """File checksum from per-block digests: MD5 of the digests in block order,
    zero-padded to a power of two (32 bytes at least). Only 16 bytes per block
    are shuffled."""
    item = F.when(F.col("block").isNotNull(), F.struct("block", "digest"))
    agg = digests.groupBy("path").agg(F.first("length").alias("length"),
                                      F.array_sort(F.collect_list(item)).alias("d"))
    joined = F.unhex(F.array_join(F.transform("d", lambda x: F.hex(x["digest"])), ""))
    n = F.octet_length(joined).cast("bigint")
    pad = padded_digest_bytes(n) - n
    padded = F.concat(joined, F.unhex(F.repeat(F.lit("00"), pad.cast("int"))))
    return agg.select("path", "length", F.size("d").cast("int").alias("blocks"),
                      F.md5(padded).alias("checksum"))


def file_checksums(blobs: DataFrame, bytes_per_crc: int = 512, crcs_per_block: int = 262144,
                   crc: str = "crc32c") -> DataFrame:
    """MD5-of-MD5-of-CRC checksum of every file: path, length, blocks, checksum."""
    blocks = blob_blocks(blobs, bytes_per_crc * crcs_per_block)
    return checksums_from_digests(block_digests_from(blocks, bytes_per_crc, crc))


def file_checksums_of_files(spark: SparkSession, root: str, bytes_per_crc: int = 512,
                            crcs_per_block: int = 262144) -> DataFrame:
    """:func:`file_checksums` of every file under ``root`` (empty ones included),
    reading them block by block."""
    files = list_files(spark, root)
    return checksums_from_digests(file_block_digests(files, bytes_per_crc * crcs_per_block, bytes_per_crc))


def block_digests(blobs: DataFrame, bytes_per_crc: int = 512, crcs_per_block: int = 16,
                  crc: str = "crc32c") -> DataFrame:
    """Per block of every non-empty file: index, start, size and hex digest."""
    blocks = blob_blocks(blobs, bytes_per_crc * crcs_per_block).where(F.col("block").isNotNull())
    d = block_digests_from(blocks, bytes_per_crc, crc)
    return d.select("path", F.col("block").cast("int"), "block_start", "block_bytes",
                    F.lower(F.hex("digest")).alias("digest"))


def duplicate_files(blobs: DataFrame) -> DataFrame:
    """Files whose bytes equal another file's: path, length, copies, original.

    A SHA-256 per file finds candidate groups without moving any content.
    Equal hashes alone do not decide: the least and the greatest content of a
    group must be the same, of which each task hands on one per group. Files
    of a group that fails this test are grouped by their bytes.
    """
    checkpoint_dir(blobs.sparkSession)
    hashed = blobs.select("path", "content", F.octet_length("content").cast("bigint").alias("length"),
                          F.sha2("content", 256).alias("h"))
    return equal_files(hashed, ["length", "h"]).select("path", "length", "copies", "original")


def equal_files(hashed: DataFrame, key: list[str]) -> DataFrame:
    """Copies among files (path, content and ``key``), where equal contents have equal keys."""
    shared = hashed.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select(*key)
    groups = hashed.join(shared, key, "left_semi").groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"), F.min("path").alias("original"),
        (F.min("content") == F.max("content")).alias("equal")).checkpoint()
    files = hashed.drop("content").join(groups.where("equal").drop("equal"), key)
    mixed = groups.where("not equal").select(*key)
    if mixed.isEmpty():
        return files
    exact = hashed.join(mixed, key, "left_semi")
    copies = exact.groupBy(*key, "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min("path").alias("original")).where("copies >= 2")
    return files.unionByName(exact.join(copies, [*key, "content"]).drop("content"))


# ---------------------------------------------------------------- runners

def _text(spark, data_dir):
    return load_lines(spark, data_dir, "text_lines")


def _blobs(spark, data_dir):
    return spread(load_table(spark, data_dir, "blob_files").select("path", "content"))


def split_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line statistics per 16 KiB range of each text file."""
    return split_profile(_text(spark, data_dir))


def suspect_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text file, the range with the longest mean line, written as a table with its report lines."""
    suspects = suspect_splits(split_profile(_text(spark, data_dir)))
    return with_report(suspects, write_suspect_report, work_path(spark, "suspects"))


def suspect_split_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written report of the most likely damaged range of each text file."""
    return suspect_split_report(_text(spark, data_dir), work_path(spark, "suspect-splits"))


def longest_line_per_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text file, the position and length of its longest line."""
    return longest_line_per_file(_text(spark, data_dir))


def file_checksums_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block-wise MD5-of-MD5-of-CRC-32C checksum of every stored file."""
    return file_checksums(_blobs(spark, data_dir), 512, 262144, "crc32c")


def file_checksums_crc32_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same checksum with CRC-32 chunk checksums."""
    return file_checksums(_blobs(spark, data_dir), 512, 262144, "crc32")


def block_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 8 KiB block of every stored file, its digest."""
    return block_digests(_blobs(spark, data_dir), 512, 16, "crc32c")


def duplicate_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored files whose bytes equal another file's."""
    return duplicate_files(_blobs(spark, data_dir))
