"""Remove long passages that occur more than once, with suffix arrays.

Two equal passages have the same least piece (by hash) at the same place.
Neighbouring starts with the same least piece form a run; runs meet by that
piece's hash, so Spark can deal a suffix array over all texts out in parts. Runs
that are equal as a whole need only a count. For the others, each part sorts
the suffixes of its runs, scans the common prefixes of neighbours into a tree
of intervals with a stack, and keeps the intervals whose occurrences do not all
continue alike to the left: the maximal repeats, with every occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.text import Hasher, Texts, map_texts, read, slices
from plinth.session import checkpoint_dir

#: A passage of so many bytes that starts anywhere else too is removed.
PASSAGE = 200
#: Bytes of the pieces whose least hash brings equal passages together.
PIECE = 32
#: Runs are sorted together up to about so many bytes; runs of one piece are never parted.
PART_BYTES = 1 << 20


def least_places(hashes: np.ndarray, width: int, last: bool) -> np.ndarray:
    """Place of the least hash in every window of ``width`` values; of equal ones the first or the last."""
    bits = np.uint64(max(22, len(hashes).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    place = np.arange(len(hashes), dtype=np.uint64)
    value = (hashes & ~low) | (low - place if last else place)
    span = 1
    while span * 2 <= width:
        value = np.minimum(value[:-span], value[span:])
        span *= 2
    if width > span:
        value = np.minimum(value[:span - width], value[width - span:])
    place = value & low
    return (low - place if last else place).astype(np.int64)


def runs(texts: Texts) -> dict[str, np.ndarray]:
    """Runs of passage starts with the same least piece: text, start, size, piece and content hashes.

    ``inner`` tells that a run holds its least piece more than once, so that
    it may repeat a passage by itself.
    """
    size = len(texts.buf)
    if size < PASSAGE:
        none = np.zeros(0, np.int64)
        return dict(text=none, start=none, size=none, piece=none, content=none, inner=none.astype(bool))
    hasher, width = Hasher(texts.buf), PASSAGE - PIECE + 1
    at = np.arange(size - PIECE + 1)
    hashes = hasher(at, at + PIECE)
    first, last = least_places(hashes, width, False), least_places(hashes, width, True)
    piece = hashes[first]
    text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[:len(piece)]
    whole = np.arange(len(piece)) + PASSAGE <= texts.offsets[1:][text]
    fresh = np.append(True, (piece[1:] != piece[:-1]) | (text[1:] != text[:-1]))
    start = np.flatnonzero(whole & fresh)
    run = np.cumsum(whole & fresh) - 1
    count = np.bincount(run[whole], minlength=len(start))
    twice = (first != last) | np.append(False, first[1:] != first[:-1]) & ~fresh
    inner = np.bincount(run[whole], twice[whole], len(start)) > 0
    return dict(text=text[start], start=start - texts.offsets[:-1][text[start]], size=count,
                piece=piece[start].view(np.int64), inner=inner,
                content=hasher(start, start + count + PASSAGE - 1).view(np.int64))


def suffix_ranks(data: np.ndarray, left: np.ndarray, depth: int) -> list[tuple[int, np.ndarray]]:
    """Ranks of all suffixes by their first 7, 14, 28 ... bytes; ``left`` counts the bytes to a suffix's end."""
    size = len(data)
    padded = np.append(data.astype(np.int64) + 1, np.zeros(7, np.int64))
    key = np.zeros(size, np.int64)
    for k in range(7):
        key = key * 512 + np.where(left > k, padded[k:size + k], 0)
    out, length = [(7, np.unique(key, return_inverse=True)[1].astype(np.int64) + 1)], 7
    while length < depth:
        rank = out[-1][1]
        later = np.append(rank, np.zeros(length, np.int64))[length:length + size]
        key = rank * (size + 2) + np.where(left > length, later, 0)
        length *= 2
        out.append((length, np.unique(key, return_inverse=True)[1].astype(np.int64) + 1))
    return out


def common_prefixes(order: np.ndarray, ranks: list[tuple[int, np.ndarray]], data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix of the sorted ``order`` shares with the one before it."""
    one, two = order[:-1].copy(), order[1:].copy()
    most = np.minimum(left[one], left[two])
    length = np.zeros(len(one), np.int64)
    edge = len(data) - 1
    for step, rank in reversed(ranks):
        same = (length < most) & (rank[np.minimum(one + length, edge)] == rank[np.minimum(two + length, edge)])
        length += np.where(same, step, 0)
    for _ in range(6):
        same = (length < most) & (data[np.minimum(one + length, edge)] == data[np.minimum(two + length, edge)])
        length += same
    return np.append(0, np.minimum(length, most))


def repeat_intervals(prefixes: list[int], least: int) -> tuple[list[tuple[int, int, int, int]], list[int]]:
    """Common-prefix intervals (first, last, length, parent), children first, and each suffix's smallest one.

    Only intervals that share ``least`` bytes or more count; -1 stands for none.
    """
    out: list[list[int]] = []
    smallest = [-1] * len(prefixes)
    stack: list[tuple[int, int, list[int]]] = []  # length, first suffix, closed children
    for i in range(1, len(prefixes) + 1):
        shared = prefixes[i] if i < len(prefixes) else 0
        first, closed = i - 1, []
        while stack and stack[-1][0] > shared:
            length, first, children = stack.pop()
            number = len(out)
            out.append([first, i - 1, length, -1])
            covered = first
            for child in children + closed:
                out[child][3] = number
                for j in range(covered, out[child][0]):
                    smallest[j] = number
                covered = out[child][1] + 1
            for j in range(covered, i):
                smallest[j] = number
            closed = [number]
        if shared >= least:
            if stack and stack[-1][0] == shared:
                stack[-1][2].extend(closed)
            else:
                stack.append((shared, first, closed))
    return [tuple(x) for x in out], smallest


def maximal_repeats(data: np.ndarray, bounds: np.ndarray, least: int) -> np.ndarray:
    """For every byte place, the length of the longest maximal repeat that starts there, or 0.

    ``data`` holds separate texts between ``bounds``. An interval is maximal
    if its occurrences are preceded by different bytes, or one starts a text.
    """
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    ranks = suffix_ranks(data, left, int(left.max(initial=0)))
    starts = np.flatnonzero(left >= least)
    order = starts[np.argsort(ranks[-1][1][starts], kind="stable")]
    if not len(order):
        return np.zeros(len(data), np.int64)
    prefixes = common_prefixes(order, ranks, data, left)
    intervals, smallest = repeat_intervals(np.where(prefixes >= least, prefixes, 0).tolist(), least)
    before = np.append(-1, data[:-1].astype(np.int64))
    before[bounds[:-1][np.diff(bounds) > 0]] = -1
    turn = np.cumsum(np.append(0, (before[order][1:] != before[order][:-1]) | (before[order][1:] == -1)))
    edge = before[order] == -1
    longest = [0] * (len(intervals) + 1)
    for number in range(len(intervals) - 1, -1, -1):
        first, last, length, parent = intervals[number]
        diverse = turn[last] != turn[first] or edge[first]
        longest[number] = length if diverse else longest[parent]
    out = np.zeros(len(data), np.int64)
    out[order] = np.array(longest)[np.array(smallest)]
    return out


def union_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Ranges that overlap or touch, joined: rows of (start, end)."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(order) else ends
    fresh = np.append(True, starts[1:] > ends[:-1])[:len(starts)]
    return np.stack([starts[fresh], ends[np.append(fresh[1:], True)[:len(starts)]]], axis=1)


def _sorted_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated ranges of every run, for rows sorted by piece."""
    def joined(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(b"".join(rows), np.uint8), np.cumsum([0] + [len(r) for r in rows])

    def ranges(rows: list[dict]) -> pa.RecordBatch:
        # A run none of whose passages has a twin by hash takes no part in the sorting.
        data, bounds = joined([r["bytes"] for r in rows])
        starts = np.flatnonzero(np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data)) >= PASSAGE)
        _, at, n = np.unique(Hasher(data)(starts, starts + PASSAGE), return_inverse=True, return_counts=True)
        twins = np.zeros(len(rows), bool)
        twins[np.searchsorted(bounds, starts[n[at] > 1], side="right") - 1] = True
        data, bounds = joined([r["bytes"] if twin else b"" for r, twin in zip(rows, twins)])
        length = maximal_repeats(data, bounds, PASSAGE)
        found = np.flatnonzero(length)
        edge = np.searchsorted(found, bounds)
        out = []
        for a, b, first in zip(edge[:-1], edge[1:], bounds):
            own = found[a:b] - first
            out.append(union_ranges(own, own + length[found[a:b]]).ravel().tolist())
        return pa.RecordBatch.from_pydict({"piece": [r["piece"] for r in rows], "content": [r["content"] for r in rows],
                                           "ranges": pa.array(out, pa.list_(pa.int64()))})

    held, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if size >= PART_BYTES and row["piece"] != held[-1]["piece"]:
                yield ranges(held)
                held, size = [], 0
            held.append(row)
            size += len(row["bytes"])
    if held:
        yield ranges(held)


def owned_texts(documents: DataFrame, key: str) -> DataFrame:
    """Texts with their key in a struct, which is never null.

    Both joins with the texts therefore read them alike, and Spark shuffles
    the texts once for the two.
    """
    return documents.select(F.struct(key).alias("owner"), "text")


def repeated_ranges(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Ranges of bytes that lie in a repeated passage: owner, ranges (start, end, start, end ...).

    ``owner`` is the key in a struct, as in :func:`owned_texts`.
    """
    checkpoint_dir(documents.sparkSession)
    kind = documents.schema[key].dataType.simpleString()

    def cut(texts: Texts) -> dict:
        found = runs(texts)
        return found | {"key": texts.batch.column(key).take(pa.array(found.pop("text")))}

    every = map_texts(documents, [key], cut, f"key {kind}, start long, size long, piece long, content long, inner boolean"
                      ).checkpoint()
    pieces = every.groupBy("piece").agg(
        F.count("*").alias("n"), F.max("inner").alias("inner"), (F.min("content") != F.max("content")).alias("differ"))
    shared = every.drop("inner").join(pieces.where("n > 1 or inner").select("piece", "n", "inner", "differ"), "piece").checkpoint()
    # One run of each content goes to the suffix arrays; equal runs are repeated as a whole.
    mixed = (shared.where("differ or inner").groupBy("piece", "content")
             .agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "size")).alias("one")))
    wanted = mixed.groupBy(F.struct(F.col("one.key").alias(key)).alias("owner")).agg(
        F.collect_list(F.struct("one.start", "one.size", "piece", "content")).alias("runs"))  # at most one text's runs
    texts = owned_texts(documents, key).join(wanted, "owner")

    def spell(batches):
        for part in slices(batches, "text"):
            rows = [(r["piece"], r["content"], part.buf[a + r["start"]:a + r["start"] + r["size"] + PASSAGE - 1].tobytes())
                    for a, own in zip(part.offsets[:-1], part.batch.column("runs").to_pylist()) for r in own]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.int64(), pa.binary()))] if rows else [
                pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.binary())], ["piece", "content", "bytes"])

    spelled = texts.mapInArrow(spell, "piece long, content long, bytes binary")
    sorted_ = (spelled.repartition("piece").sortWithinPartitions("piece")
               .mapInArrow(_sorted_parts, "piece long, content long, ranges array<long>"))
    copied = F.array(F.lit(0).cast("long"), F.col("size") + PASSAGE - 1)
    partial = (shared.where("differ or inner").join(mixed.select("piece", "content", "copies"), ["piece", "content"])
               .join(sorted_, ["piece", "content"])
               .select("key", "start", F.when(F.col("copies") > 1, copied).otherwise(F.col("ranges")).alias("ranges")))
    whole = shared.where("not differ and not inner").select("key", "start", copied.alias("ranges"))
    return (whole.union(partial).where("size(ranges) > 0")
            .select("key", F.transform("ranges", lambda x: x + F.col("start")).alias("ranges"))
            .groupBy(F.struct(F.col("key").alias(key)).alias("owner")).agg(F.flatten(F.collect_list("ranges")).alias("ranges")))


def remove_repeats(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document: key, n_bytes, n_removed, n_spans, kept_sha256, removed.

    ``removed`` lists the removed byte ranges (start, end, start, end ...). A
    null text is empty; a text shorter than a passage keeps every byte.
    """
    kind = documents.schema[key].dataType.simpleString()
    texts = (owned_texts(documents, key).join(repeated_ranges(documents, key), "owner", "left")
             .select(F.col("owner")[key].alias(key), "text", "ranges"))

    def work(part: Texts) -> dict:
        out = {"n_removed": [], "n_spans": [], "kept_sha256": [], "removed": []}
        for i, flat in enumerate(part.batch.column("ranges")):
            text = part.buf[part.offsets[i]:part.offsets[i + 1]]
            pairs = np.array(flat.as_py() or [], dtype=np.int64).reshape(-1, 2)
            gone = union_ranges(pairs[:, 0], pairs[:, 1])
            digest, last = hashlib.sha256(), 0
            for start, end in gone.tolist():
                digest.update(text[last:start].tobytes())
                last = end
            digest.update(text[last:].tobytes())
            for name, value in zip(out, (int((gone[:, 1] - gone[:, 0]).sum()), len(gone), digest.hexdigest(),
                                         gone.ravel().tolist())):
                out[name].append(value)
        return out | {key: part.batch.column(key), "n_bytes": np.diff(part.offsets)}

    return map_texts(texts, [key, "ranges"], work, f"{key} {kind}, n_bytes long, n_removed long, n_spans long, "
                     "kept_sha256 string, removed array<long>")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its repeated passages, as counts and a digest."""
    return remove_repeats(read(spark, data_dir, "documents")).drop("removed")
