"""Write a corpus as files of token ids, and read documents back from them.

Documents are sorted by id and encoded in that order. Every file holds a
stretch of them as a wavelet matrix (see :mod:`plinth.llm.wavelet`) and can be
used by itself. Spark's own writer commits the files, so a lost task leaves
none behind and the folder may lie on any file system Spark can write to.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from plinth.llm.text import LOWER, NOT_SPACE, Texts, read, slices, small_batches, split_words
from plinth.llm.wavelet import TokenFile, pack
from plinth.session import checkpoint_dir, work_path

#: A file is closed once it holds so many ids; a longer document makes a longer file.
FILE_TOKENS = 1 << 22
#: Pieces of words whose ids a worker remembers.
REMEMBERED = 500_000
#: Stands after the last byte of every file. Spark's writer ends a record with it.
END_MARK = "\n"
#: Text that is encoded at once, in bytes.
ENCODED = 6 << 20
#: Words of these characters are cut here: all visible ones of ASCII but ' (as in "it's") and < (as in special
#: tokens), and the accented letters of Western Europe, which take two bytes, the first of them ACCENT.
ACCENT = 0xC3
PLAIN_WORD = re.compile(rb"(?:[!-&(-;=-~]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+")
#: Sort of each byte in plain words: 0 if none has it, else letter, digit or sign.
LETTER, DIGIT, SIGN = 1, 2, 3
SORT = np.array([0 if not PLAIN_WORD.fullmatch(bytes([b])) else LETTER if chr(b).isalpha() else DIGIT if chr(b).isdigit()
                 else SIGN for b in range(256)], np.uint8)
SECOND = np.array([bool(PLAIN_WORD.fullmatch(bytes([ACCENT, b]))) for b in range(256)])


def sort_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort of every byte of some words, and the bytes in lower case."""
    sort, low = SORT[data], LOWER[data]
    second = np.flatnonzero(data[:-1] == ACCENT) + 1
    second = second[SECOND[data[second]]]
    sort[second] = sort[second - 1] = LETTER
    capital = second[data[second] < 0x9F]
    low[capital] += 0x20
    return sort, low


class WordEncoder:
    """Token ids of texts, by a lower-casing tokenizer that never joins characters across white space.

    Plain words are cut here where the tokenizer cuts them: into runs of
    letters, single digits and runs of signs. Each distinct piece goes through
    its merges once. Words with other characters go through the whole
    tokenizer, once too.
    """

    def __init__(self, path: str):
        self.__setstate__(Tokenizer.from_file(path))

    def __getstate__(self):
        return self.tokenizer

    def __setstate__(self, tokenizer):
        self.tokenizer, self.merges = tokenizer, tokenizer.model
        self.spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._forget()

    def _forget(self) -> None:
        self._number: dict[bytes, int] = {}
        self._ids, self._ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, piece: bytes) -> list[int]:
        text = piece.decode("utf-8", "replace")
        if PLAIN_WORD.fullmatch(piece):
            return [token.id for token in self.merges.tokenize(text if text.isascii() else self.spell(text)[0][0])]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, pieces: list[bytes]) -> None:
        found = [self._encode(piece) for piece in pieces]
        self._number.update(zip(pieces, range(len(self._number), len(self._number) + len(pieces))))
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64)])

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's ids begin."""
        starts, ends, bounds = split_words(texts)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        letters = np.append(0, np.cumsum(ends - starts))
        data = texts.buf[NOT_SPACE[texts.buf]]
        sort, low = sort_bytes(data)
        plain = np.repeat(np.logical_and.reduceat(sort > 0, letters[:-1]), ends - starts)
        data = np.where(plain, low, data)
        cut = np.append(True, (sort[1:] != sort[:-1]) | (sort[1:] == DIGIT)) & plain
        cut[letters[:-1]] = True
        edge = np.append(np.flatnonzero(cut), len(data))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(edge) - 1, [
            None, pa.py_buffer(edge), pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self._number) > REMEMBERED:
            self._forget()
        self._learn([piece for piece in distinct if piece not in self._number])
        number = np.fromiter(map(self._number.__getitem__, distinct), np.int64)[pieces.indices.to_numpy()]
        first = self._ends[number]
        size = self._ends[number + 1] - first
        place = np.append(0, np.cumsum(size))
        return (self._ids[np.repeat(first - place[:-1], size) + np.arange(place[-1])],
                place[np.searchsorted(edge, letters[bounds])])


def with_end(ids: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Append an end id to every text; returns ids and the length of each text."""
    return np.insert(ids, bounds[1:], np.uint32(end)), np.diff(bounds) + 1


def write_token_files(documents: DataFrame, encoder: WordEncoder, end: int, folder: str, key: str = "doc_id",
                      file_tokens: int = FILE_TOKENS) -> None:
    """Encode the column ``text`` of all documents and write it to a new folder, in ascending order of ``key``.

    Every document ends with the id ``end``; one without words, or with a null
    text, is that id alone. A null key comes first. Documents of equal keys
    stand next to each other in any order. An empty table gives an empty folder.
    """
    spark = documents.sparkSession
    small_batches(spark)
    shared = spark.sparkContext.broadcast(encoder)

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, 0

        def close() -> pa.RecordBatch:
            about = pa.table({"key": pa.chunked_array([part.column(0) for _, _, part in held]),
                              "tokens": np.concatenate([n for _, n, _ in held]),
                              "number": np.full(sum(len(n) for _, n, _ in held), number)}).combine_chunks()
            data = pack(np.concatenate([ids for ids, _, _ in held]), about.to_batches()[0])
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["file"])

        for part in slices(batches, "text", min(ENCODED, file_tokens)):
            ids, lengths = with_end(*shared.value(part), end)
            held.append((ids, lengths, part.batch.select(["key"])))
            size += len(ids)
            if size >= file_tokens:
                yield close()
                held, size, number = [], 0, number + 1
        if held:
            yield close()

    (documents.select(F.col(key).alias("key"), "text").repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(files, "file binary").select(F.col("file").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).option("lineSep", END_MARK).text(folder))


def read_token_files(spark: SparkSession, folder: str, kind: str = "long") -> DataFrame:
    """Every document of a written folder: key (of type ``kind``), start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it. The checksum covers
    the ids as little-endian 32-bit integers.
    """
    checkpoint_dir(spark)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                tokens = TokenFile(content.as_buffer())
                about, data = tokens.documents, tokens.ids().astype("<u4")
                edge = np.append(0, np.cumsum(about["tokens"].to_numpy()))
                sums = [zlib.crc32(data[a:b]) for a, b in zip(edge[:-1].tolist(), edge[1:].tolist())]
                n = len(about)
                first = about["key"].combine_chunks().take(pa.array(np.zeros(n, np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.as_py()] * n), first, about["number"].combine_chunks(), about["key"].combine_chunks(),
                     pa.array(edge[:-1]), pa.array(np.diff(edge)), pa.array(sums, pa.int64())],
                    ["path", "first", "number", "key", "start", "n_tokens", "ids_crc32"])

    rows = (spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(
        documents, f"path string, first {kind}, number long, key {kind}, start long, n_tokens long, ids_crc32 long")
        .checkpoint())
    # One row per file: where it starts among all ids.
    files = rows.groupBy("path", "first", "number").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("first", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(starts, "path").select("key", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report every document as read back from them."""
    folder = work_path(spark, "tokens")
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    write_token_files(read(spark, data_dir, "documents"), encoder, 2, folder)
    return read_token_files(spark, folder).withColumnRenamed("key", "doc_id")
