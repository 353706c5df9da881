"""Near-duplicate documents by weighted MinHash over five-word shingles.

A document is a bag of shingles. For each shingle, Poisson processes over its
weight throw points onto the registers of the signature: one process for the
weight up to one, and one for every doubling beyond it, in which a document
takes part up to its own weight. The earliest point in a register is the same
in two documents with the probability of their weighted Jaccard similarity.
Bands of equal registers give candidates, which are verified on their texts.
Most links come from a few comparisons per text; texts that share a band and
are still in different groups are then all compared with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.components import components
from plinth.llm.text import Hasher, Texts, map_texts, mix, read, split_words
from plinth.session import checkpoint_dir

SHINGLE = 5
SIMILARITY = 0.8
#: At similarity 0.8 a pair shares a band with probability 1 - (1 - 0.8^4)^20, about 0.99997.
BANDS, ROWS = 20, 4
REGISTERS = BANDS * ROWS
#: Buckets hold texts that agree in so many bands in a row.
DEPTHS = (1, 2, 3)
#: Up to so many pairs, they are broadcast to the scan of the texts.
BROADCAST_PAIRS = 500_000
#: Texts compared all with all in one task have about so many shingles; each text counts as TEXT_LOAD more.
BLOCK_LOAD, TEXT_LOAD = 500_000, 500


def shingle_bags(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text: text number, hash, weight, and a key unique to both.

    A text with fewer than five words has one shingle of all its words.
    """
    low = texts.lower()
    starts, ends, bounds = split_words(low)
    count = np.diff(bounds)
    hashes = Hasher(low.buf)(starts, ends)
    size = len(hashes)
    value = np.zeros(size, np.uint64)
    for k in range(SHINGLE):
        value = mix(value + np.append(hashes[k:], np.zeros(min(k, size), np.uint64)))
    text = np.repeat(np.arange(len(texts)), count)
    place = np.arange(size) - bounds[:-1][text]
    whole = place <= count[text] - SHINGLE
    for i in np.flatnonzero((count > 0) & (count < SHINGLE)).tolist():
        first = bounds[i]
        total = np.zeros(1, np.uint64)
        for h in hashes[first:bounds[i + 1]]:
            total = mix(total + h)
        value[first], whole[first] = total[0], True
    text, value = text[whole], value[whole]
    key, at, weight = np.unique(value ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    return text[at], value[at], weight, key


def signatures(text: np.ndarray, value: np.ndarray, weight: np.ndarray, count: int) -> np.ndarray:
    """One row of registers per text; a register holds the number of its earliest point."""
    octaves = np.where(weight > 1, np.ceil(np.log2(np.maximum(weight, 2))).astype(np.int64), 0) + 1
    owner = np.repeat(np.arange(len(text)), octaves)
    octave = np.arange(len(owner)) - np.repeat(np.cumsum(octaves) - octaves, octaves)
    rate = np.exp2(np.maximum(octave - 1, 0))
    seed = mix(value[owner] + octave.astype(np.uint64))
    limit, document = weight[owner], text[owner]
    earliest = np.full(count * REGISTERS, np.inf)
    winner = np.zeros(count * REGISTERS, np.uint64)
    clock, step = np.zeros(len(owner)), np.zeros(len(owner), np.int64)
    live = np.arange(len(owner))
    while len(live):
        # A text with few processes takes several points of each at once.
        total = np.bincount(document[live], minlength=count)
        block = np.ceil(REGISTERS / np.maximum(total, 1)).astype(np.int64)[document[live]]
        process = np.repeat(live, block)
        first = np.cumsum(block) - block
        turn = np.arange(len(process)) - np.repeat(first, block)
        point = mix(seed[process] + (step[process] + turn + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        gap = -np.log((np.right_shift(point, np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / rate[process]
        sums = np.cumsum(gap)
        time = sums - np.repeat(sums[first] - gap[first], block) + clock[process]
        other = mix(point)
        register = document[process] * REGISTERS + (other % np.uint64(REGISTERS)).astype(np.int64)
        level = rate[process] * (1 + (np.right_shift(other, np.uint64(32)).astype(np.float64) + 0.5) / 2**32)
        inside = (octave[process] == 0) | (np.ceil(level) <= limit[process])
        near = np.flatnonzero(inside & (time < earliest[register]))
        np.minimum.at(earliest, register[near], time[near])
        won = near[time[near] == earliest[register[near]]]
        winner[register[won]] = other[won]
        clock[live], step[live] = time[first + block - 1], step[live] + block
        latest = earliest.reshape(count, REGISTERS).max(axis=1, initial=0)
        live = live[clock[live] < latest[document[live]]]
    return winner.reshape(count, REGISTERS)


def sign(documents: DataFrame, key: str) -> DataFrame:
    """Key, a 128-bit digest of the shingle bag, its size, and the band hashes of every document.

    Texts without words share one digest and have no bands.
    """
    kind = documents.schema[key].dataType.simpleString()

    def work(texts: Texts) -> dict:
        text, value, weight, _ = shingle_bags(texts)
        rows = signatures(text, value, weight, len(texts)).reshape(len(texts), BANDS, ROWS)
        band = np.zeros((len(texts), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
        for k in range(ROWS):
            band = mix(band + rows[:, :, k])
        digest = np.zeros((2, len(texts)), np.uint64)
        for k in range(2):
            np.add.at(digest[k], text, mix(value + np.uint64(k)) * weight.astype(np.uint64))
        size = np.bincount(text, weight, len(texts)).astype(np.int64)
        return {"key": texts.batch.column(key), "high": digest[0].view(np.int64), "low": digest[1].view(np.int64),
                "size": size, "bands": [row if n else row[:0] for row, n in zip(band.view(np.int64), size)]}

    return map_texts(documents, [key], work, f"key {kind}, high long, low long, size long, bands array<long>")


def similarity(one: Texts, two: Texts) -> np.ndarray:
    """Weighted Jaccard similarity of the texts in the same rows."""
    text, _, weight, key = shingle_bags(one)
    text2, _, weight2, key2 = shingle_bags(two)
    if not len(key) or not len(key2):
        return np.zeros(len(one))
    at = np.minimum(np.searchsorted(key2, key), len(key2) - 1)
    shared = np.bincount(text, np.where(key2[at] == key, np.minimum(weight, weight2[at]), 0), len(one))
    total = np.bincount(text, weight, len(one)) + np.bincount(text2, weight2, len(one)) - shared
    return shared / np.maximum(total, 1)


def verify(documents: DataFrame, key: str, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    texts = documents.select(F.col(key).alias("a"), "text")
    others = texts.toDF("b", "other")
    if pairs.count() <= BROADCAST_PAIRS:  # then only the texts of these pairs are shuffled
        others = others.join(F.broadcast(pairs.select("b")), "b", "left_semi")
        pairs = F.broadcast(pairs)
    both = texts.join(pairs, "a").join(others, "b")

    def work(part: Texts) -> dict:
        alike = similarity(part, Texts(part.batch, "other"))
        return {"a": part.batch.column("a"), "b": part.batch.column("b"), "similarity": alike}

    kind = documents.schema[key].dataType.simpleString()
    return map_texts(both, ["a", "b", "other"], work, f"a {kind}, b {kind}, similarity double").where(
        F.col("similarity") >= SIMILARITY)


def candidates(copies: DataFrame) -> DataFrame:
    """Pairs (a, b) of each text with the least and the greatest key of its buckets.

    A bucket holds the texts that agree in one, two or three bands in a row;
    the deeper ones part similar texts from less similar ones. Only extremes
    are computed per bucket; a bucket with a large share of all texts is
    combined in parts.
    """
    places = ", ".join(
        f"transform(sequence(0, {BANDS - 1}), i -> xxhash64({depth}, i, "
        + ", ".join(f"bands[(i + {k}) % {BANDS}]" for k in range(depth)) + "))"
        for depth in DEPTHS)
    member = copies.where("size(bands) > 0").select("first", F.explode(F.expr(f"concat({places})")).alias("place"))
    ends = (member.groupBy("place").agg(F.min("first").alias("low"), F.max("first").alias("high"))
            .where("low < high"))
    return (member.join(ends, "place").select(F.col("first").alias("a"), F.explode(F.array("low", "high")).alias("b"))
            .where("a != b").distinct())


def shared_counts(owner: np.ndarray, element: np.ndarray, count: int) -> np.ndarray:
    """Number of elements that each two of ``count`` texts share; no text has an element twice."""
    _, column, uses = np.unique(element, return_inverse=True, return_counts=True)
    # Elements of many texts are counted by a matrix product, the others pair by pair.
    often = (uses > 1) & (8 * uses > count)
    some = often[column]
    has = np.zeros((count, np.count_nonzero(often)), np.float32)
    has[owner[some], (np.cumsum(often) - 1)[column[some]]] = 1
    shared = has @ has.T
    rest = np.flatnonzero(~some & (uses[column] > 1))
    rest = rest[np.argsort(column[rest], kind="stable")]
    column, owner = column[rest], owner[rest]
    for step in range(1, len(rest)):
        pair = np.flatnonzero(column[step:] == column[:-step])
        if not len(pair):
            break
        np.add.at(shared, (owner[pair], owner[pair + step]), 1)
        np.add.at(shared, (owner[pair + step], owner[pair]), 1)
    return shared


def link_block(block: pa.Table) -> pa.Table:
    """Compare all texts of a block; similar ones are connected by links (a, b) between different groups."""
    bags, group = block["bag"].combine_chunks(), block["group_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    size = np.diff(bags.offsets.to_numpy())
    shared = shared_counts(np.repeat(np.arange(len(size)), size), bags.flatten().to_numpy(), len(size))
    left, one, two = np.ones(len(size), bool), [], []
    for first in range(len(size)):
        queue = [first] if left[first] else []
        left[first] = False
        while queue:
            i = queue.pop()
            both = shared[i].astype(np.float64)
            near = np.flatnonzero(left & (both / (size[i] + size - both) >= SIMILARITY))
            left[near] = False
            queue.extend(near.tolist())
            near = near[group[near] != group[i]]
            one.extend([i] * len(near))
            two.extend(near.tolist())
    key = block["first"].combine_chunks()
    return pa.table({"a": key.take(pa.array(one, pa.int64())), "b": key.take(pa.array(two, pa.int64()))})


def missing_links(documents: DataFrame, key: str, copies: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar texts which share a band but are in different groups.

    The texts of a band's bucket are compared all with all, in numpy. A large
    bucket is dealt into parts, and every two parts meet in a block of their own.
    """
    member = (copies.join(groups, F.col("first") == F.col("node"), "left")
              .select("first", F.coalesce("component", "first").alias("group_id"), "size", F.explode("bands").alias("place")))
    mixed = (member.groupBy("place").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high"),
                                         F.ceil(F.sum(F.col("size") + TEXT_LOAD) / BLOCK_LOAD).cast("int").alias("parts"))
             .where("low < high").select("place", "parts"))
    part = "cast(pmod(xxhash64(first), parts) as int)"
    blocks = F.expr(f"""transform(filter(sequence(0, parts - 1), i -> parts = 1 or i != {part}),
        i -> xxhash64(place, least(i, {part}), greatest(i, {part})))""")
    apart = (member.join(mixed, "place").select("first", "group_id", blocks.alias("blocks"))
             .groupBy("first", "group_id").agg(F.flatten(F.collect_list("blocks")).alias("blocks")).checkpoint())
    texts = documents.select(F.col(key).alias("first"), "text")
    if apart.count() <= BROADCAST_PAIRS:  # then only the texts to compare are shuffled
        texts = texts.join(F.broadcast(apart.select("first")), "first", "left_semi")

    def work(part: Texts) -> dict:
        text, value, weight, _ = shingle_bags(part)
        # A shingle that occurs n times is n elements, so that sets of elements compare like bags.
        owner = np.repeat(np.arange(len(text)), weight)
        turn = np.arange(len(owner)) - np.repeat(np.cumsum(weight) - weight, weight)
        element = mix(value[owner] + turn.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
        order = np.argsort(text[owner], kind="stable")
        bounds = np.searchsorted(text[owner][order], np.arange(len(part) + 1))
        return {"first": part.batch.column("first"), "group_id": part.batch.column("group_id"),
                "blocks": part.batch.column("blocks"),
                "bag": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(element[order]))}

    kind = documents.schema[key].dataType.simpleString()
    return (map_texts(texts.join(apart, "first"), ["first", "group_id", "blocks"], work,
                      f"first {kind}, group_id {kind}, blocks array<long>, bag array<long>")
            .select("first", "group_id", F.explode("blocks").alias("block"), "bag")
            .groupBy("block").applyInArrow(link_block, f"a {kind}, b {kind}")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def near_duplicates(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document: key, group_id (its group's least key), group_size, n_links, kept.

    Documents with the same bag of shingles are copies; one of them stands for
    all. Every text is first compared with the least key that shares a band
    with it, which joins most of a large group. Then texts are compared with
    the ends of their buckets that are still in other groups, and at last with
    all texts of their buckets that are. ``n_links`` counts the verified links
    of a document's text. ``kept`` marks the least
    key of each group. Null and empty texts are copies of each other.
    """
    checkpoint_dir(documents.sparkSession)
    documents = documents.where(F.col(key).isNotNull())
    signed = sign(documents, key).checkpoint()
    copies = signed.groupBy("high", "low").agg(F.min("key").alias("first"), F.min_by("bands", "key").alias("bands"),
                                                F.max("size").alias("size"))
    copies = copies.checkpoint()
    ends = candidates(copies).checkpoint()
    nearest = ends.where("b < a").groupBy("a").agg(F.min("b").alias("b")).checkpoint()
    links = verify(documents, key, nearest).select("a", "b").checkpoint()
    groups = components(links)
    apart = (ends.join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
             .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")))
    pairs = (apart.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
             .join(nearest, ["a", "b"], "left_anti").checkpoint())
    links = links.union(verify(documents, key, pairs).select("a", "b")).checkpoint()
    groups = components(links)
    missing = missing_links(documents, key, copies, groups).checkpoint()
    if not missing.isEmpty():
        links = links.union(missing)
        groups = components(links)
    degree = links.select(F.explode(F.array("a", "b")).alias("a")).groupBy("a").agg(F.count("*").alias("n_links"))
    text_groups = (copies.select("high", "low", "first").join(groups, F.col("first") == F.col("node"), "left")
                   .join(degree, F.col("first") == F.col("a"), "left")
                   .select("high", "low", F.coalesce("component", "first").alias("group_id"),
                           F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
    member = signed.select("key", "high", "low").join(text_groups, ["high", "low"])
    sizes = member.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return member.join(sizes, "group_id").select(
        F.col("key").alias(key), "group_id", "group_size", "n_links", (F.col("key") == F.col("group_id")).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return near_duplicates(read(spark, data_dir, "documents"))
