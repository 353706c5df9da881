"""Chunk checksums for block-wise file digests.

A file is cut into chunks of ``bytes_per_crc`` bytes; every chunk's CRC is
written as 4 big-endian bytes, runs of ``crcs_per_block`` CRCs form a block
whose digest is the MD5 of those bytes, and the file checksum is the MD5 of
the block digests, zero-padded to a power of two (32 bytes at least).

CRC-32 (IEEE) is Spark's built-in ``crc32``. CRC-32C (Castagnoli) has no
built-in, so a vectorised NumPy kernel runs in an Arrow-batched pandas UDF:
the CRC of all chunks of a block advances together, one byte column at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CRC32C_POLY = 0x82F63B78  # reflected Castagnoli polynomial (RFC 3720)
CRC32_POLY = 0xEDB88320   # reflected IEEE 802.3 polynomial


def crc_table(poly: int) -> np.ndarray:
    """256-entry lookup table of a reflected CRC-32 polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(poly), table >> 1).astype(np.uint32)
    return table


_TABLES: dict[int, np.ndarray] = {}




def _table(poly: int) -> np.ndarray:
    table = _TABLES.get(poly)
    if table is None:
        table = _TABLES[poly] = crc_table(poly)
    return table


def chunk_crcs_many(buffers: list, chunk: int, poly: int = CRC32C_POLY) -> list:
    """Big-endian CRCs of every ``chunk``-byte piece of each buffer.

    All chunks of all buffers advance together through one (chunks x chunk)
    byte grid, one column per step; short last chunks are masked once their
    bytes run out. Returns one ``bytes`` (4 per chunk) per buffer, None for None.
    """
    table = _table(poly)
    counts, pieces = [], []
    for b in buffers:
        if b is None:
            counts.append(None)
            continue
        data = bytes(b)
        n = (len(data) + chunk - 1) // chunk
        counts.append(n)
        if n:
            pieces.append(data)
    total = sum(c for c in counts if c)
    if total == 0:
        return [None if c is None else b"" for c in counts]
    grid = np.zeros((total, chunk), dtype=np.uint8)
    lengths = np.full(total, chunk, dtype=np.int64)
    row = 0
    for data in pieces:
        full, rest = divmod(len(data), chunk)
        arr = np.frombuffer(data, dtype=np.uint8)
        if full:
            grid[row:row + full] = arr[: full * chunk].reshape(full, chunk)
            row += full
        if rest:
            grid[row, :rest] = arr[full * chunk:]
            lengths[row] = rest
            row += 1
    crc = np.full(total, 0xFFFFFFFF, dtype=np.uint32)
    short = lengths < chunk
    for j in range(chunk):
        nxt = table[(crc ^ grid[:, j]) & 0xFF] ^ (crc >> np.uint32(8))
        crc = np.where(short & (j >= lengths), crc, nxt) if short.any() else nxt
    raw = (crc ^ np.uint32(0xFFFFFFFF)).astype(">u4").tobytes()
    out, pos = [], 0
    for c in counts:
        if c is None:
            out.append(None)
        else:
            out.append(raw[pos * 4:(pos + c) * 4])
            pos += c
    return out


def chunk_crcs(data: bytes, chunk: int, poly: int = CRC32C_POLY) -> bytes:
    """Big-endian CRCs of every ``chunk``-byte piece of ``data`` (last one short)."""
    return chunk_crcs_many([data], chunk, poly)[0]


# Rows are grouped so that one byte grid stays below this many bytes.
_GRID_BUDGET = 64 << 20


def crc32c_chunks_udf(bytes_per_crc: int):
    """Pandas UDF: binary block -> concatenated 4-byte CRC-32C of its chunks."""

    @F.pandas_udf(T.BinaryType())
    def crc32c_chunks(blocks: pd.Series) -> pd.Series:
        values = list(blocks)
        out, group, size = [], [], 0
        for v in values:
            n = 0 if v is None else len(v)
            if group and size + n > _GRID_BUDGET:
                out.extend(chunk_crcs_many(group, bytes_per_crc))
                group, size = [], 0
            group.append(v)
            size += n
        if group:
            out.extend(chunk_crcs_many(group, bytes_per_crc))
        return pd.Series(out, dtype=object)

    return crc32c_chunks


def crc32_chunks(block: Column, bytes_per_crc: int) -> Column:
    """Concatenated 4-byte CRC-32 of every chunk of ``block``, all JVM-side."""
    n = F.ceil(F.octet_length(block) / F.lit(bytes_per_crc)).cast("int")
    starts = F.sequence(F.lit(0), n - 1)
    crcs = F.transform(
        starts,
        lambda k: F.lpad(F.hex(F.crc32(F.substring(block, k * bytes_per_crc + 1, bytes_per_crc))), 8, "0"))
    # sequence(0, -1) is [0, -1], so an empty block is guarded explicitly.
    return F.when(n > 0, F.unhex(F.array_join(crcs, ""))).otherwise(F.lit(b"").cast("binary"))


def md5_bytes(c: Column) -> Column:
    """Raw 16-byte MD5 of a binary column."""
    return F.unhex(F.md5(c))


def padded_digest_bytes(n_digest_bytes: Column) -> Column:
    """Length the concatenated block digests are zero-padded to: the next
    power of two of their byte count, 32 at least."""
    # Bit length of (n - 1) via its binary text: exact, no floating-point log.
    bits = F.length(F.bin(F.greatest(n_digest_bytes, F.lit(32)).cast("bigint") - 1))
    return F.pow(F.lit(2.0), bits).cast("bigint")
