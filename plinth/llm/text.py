"""Whole-column text handling for Arrow batches: slices, words and word hashes.

The operators of this package that run numpy on executors get their texts as
one flat byte array per slice. A slice holds at most ``SLICE_BYTES`` of text
(one longer text is a slice of its own), so the memory of a task depends on
its longest text and not on how many rows Spark sends at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import copy
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plinth.session import table_path

SLICE_BYTES = 2 << 20
#: ``map_texts`` works on smaller slices, as a worker keeps several times as much memory afterwards.
MAP_BYTES = 512 << 10
#: Rows reach a Python worker in batches of about so many bytes.
BATCH_BYTES = 4 << 20

#: Bytes that separate words: space and the control characters 9 to 13.
SPACES = b" \t\n\x0b\x0c\r"
NOT_SPACE = np.array([b not in SPACES for b in range(256)])
#: Letters and digits of ASCII and every byte of a longer character.
WORD_CHARACTER = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
#: A-Z to a-z, every other byte as it is.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(table_path(data_dir, table))


def fold(key: str, folds: int) -> Column:
    """Number of the fold a row belongs to: CRC-32 of the key's text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


class Texts:
    """The texts of one slice: bytes ``buf``, and text i at ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, batch: pa.RecordBatch, column: str):
        texts = batch.column(column)
        if texts.null_count:
            texts = texts.fill_null("")
        wide = pa.types.is_large_string(texts.type)
        _, offsets, data = texts.buffers()
        kind = np.int64 if wide else np.int32
        at = (np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
              if len(texts) else np.zeros(1, np.int64))
        self.buf = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
        self.offsets = at - at[0]
        self.batch = batch

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        """The same texts with A-Z as a-z; byte positions stay."""
        out = copy(self)
        out.buf = LOWER[self.buf]
        return out

    def text(self, i: int) -> str:
        return self.buf[self.offsets[i]:self.offsets[i + 1]].tobytes().decode("utf-8", "replace")


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut record batches into slices of at most ``size`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = Texts(batch, column).offsets[1:]
        first = 0
        while first < batch.num_rows:
            base = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, base + size, side="right")))
            yield Texts(batch.slice(first, last - first), column)
            first = last


def small_batches(spark: SparkSession) -> None:
    """Let the session send texts to Python in small batches; by default they grow to 64 MB on either side."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def map_texts(df: DataFrame, columns: list[str], work: Callable[[Texts], pa.RecordBatch | dict],
              schema: str, text: str = "text", size: int = MAP_BYTES) -> DataFrame:
    """Apply ``work`` to every slice of ``df``; it returns the output columns by name.

    Only ``columns`` and the text are read, so other columns of ``df`` may
    have any name. Every column gets the type that ``schema`` declares, also
    in a slice whose values would not tell it, such as only empty lists.
    """
    kinds = {field.name: field.type for field in to_arrow_schema(StructType.fromDDL(schema))}

    def run(batches):
        for part in slices(batches, text, size):
            out = work(part)
            yield pa.RecordBatch.from_arrays([as_array(out[name], kind) for name, kind in kinds.items()], list(kinds))

    small_batches(df.sparkSession)
    return df.select(*dict.fromkeys([*columns, text])).mapInArrow(run, schema)


def as_array(values, kind: pa.DataType) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values, kind)


def split_words(texts: Texts, inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as runs of bytes for which ``inside`` holds: starts, ends, and each text's first word.

    Text i has the words ``bounds[i]:bounds[i + 1]``. Words never cross texts.
    """
    buf, offsets = texts.buf, texts.offsets
    keep = np.zeros(len(buf) + 2, bool)
    keep[1:-1] = inside[buf]
    edge = np.zeros(len(buf) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(keep[1:-1] & (~keep[:-2] | edge[:-1]))
    ends = np.flatnonzero(keep[1:-1] & (~keep[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def row(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return row(_BASE), row(pow(_BASE, -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Hasher:
    """64-bit hashes of any stretch of a byte array, equal for equal bytes."""

    def __init__(self, buf: np.ndarray):
        size = len(buf) + 1
        self.up, self.down = _powers(max(2 * MAP_BYTES, 1 << (size - 1).bit_length()))
        self.sums = np.zeros(size, np.uint64)
        np.cumsum(_CODES[buf] * self.up[:size - 1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
