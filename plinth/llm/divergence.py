"""How the sources of a language differ in their words.

Each group of documents (one source in one language) gives every common word
of the language a smoothed share, in whole parts of a billion. Two groups
differ by the sum of the differences of their shares. The words that a group
overuses are ranked by cells: all words with the same count in the group and
the same count in the language differ alike, so one value stands for all of
them, and only the cells that reach the wanted ranks are spelled out as words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.llm.text import Texts, map_texts, read, split_words
from plinth.session import checkpoint_dir

#: A word is common if it occurs in so many documents of the language.
DOCUMENTS = 30
#: Words listed for a group.
RANKS = 50
UNIT = 1_000_000_000
SMOOTHING = 5
#: Letters of ASCII and every byte of a longer character.
LETTER = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
#: Numbers of a matrix that is held at once.
MATRIX = 1 << 21
GROUP = ["lang", "source"]


def count_terms(documents: DataFrame) -> DataFrame:
    """Words of every group: lang, source, term, its occurrences n and its documents.

    A group without words has one row with a null term. Null texts and names are empty.
    """
    named = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")))

    def work(texts: Texts) -> dict:
        low = texts.lower()
        starts, ends, bounds = split_words(low, LETTER)
        letters = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
        terms = pa.Array.from_buffers(pa.large_string(), len(starts), [
            None, pa.py_buffer(letters), pa.py_buffer(low.buf[LETTER[low.buf]])]).dictionary_encode()
        names = pa.StructArray.from_arrays([texts.batch.column(c) for c in GROUP], GROUP)
        pairs = {pair: i for i, pair in enumerate(dict.fromkeys((r["lang"], r["source"]) for r in names.to_pylist()))}
        group = np.array([pairs[r["lang"], r["source"]] for r in names.to_pylist()])
        # First the counts of each text, then their sums by group; both as numbers of (text or group, term).
        size = len(terms.dictionary) + 1
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        place, n = np.unique(text * size + terms.indices.to_numpy(), return_counts=True)
        place = np.append(group[place // size] * size + place % size, np.arange(len(pairs)) * size + size - 1)
        found, at = np.unique(place, return_inverse=True)
        owner = pa.array(found // size)
        return {"lang": pa.array([p[0] for p in pairs]).take(owner), "source": pa.array([p[1] for p in pairs]).take(owner),
                "term": terms.dictionary.cast(pa.string()).take(pa.array(found % size, mask=found % size == size - 1)),
                "n": np.bincount(at, np.append(n, np.zeros(len(pairs)))).astype(np.int64),
                "documents": np.bincount(at, np.append(np.ones(len(n)), np.zeros(len(pairs)))).astype(np.int64)}

    return map_texts(named, GROUP, work, "lang string, source string, term string, n long, documents long").groupBy(
        *GROUP, "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(count: str, total: str, terms: str) -> Column:
    """Smoothed share of a word in parts of a billion, from column names; exact for counts of any size."""
    return F.expr(f"""1 + cast({UNIT} as decimal(10, 0)) * cast({count} + {SMOOTHING} as decimal(20, 0))
        div cast({total} + {SMOOTHING} * {terms} as decimal(20, 0))""")


def pair_differences(words: DataFrame, groups: DataFrame) -> DataFrame:
    """For every two groups of a language, the sum over all its common words of their shares' differences.

    The shares of a word in all groups of its language form a row of a
    matrix. Tasks add up the differences between the columns of the rows they
    hold; the sums, one per pair and task, are then added.
    """
    none = groups.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("number", "unused"))),
                                                  lambda x: x["unused"]).alias("unused"))
    known = words.groupBy("lang", "term").agg(F.collect_list("number").alias("numbers"), F.collect_list("share").alias("shares"))
    # A language without common words still has pairs: a row without a word adds nothing to them.
    rows = known.join(none, "lang").select("lang", "unused", "numbers", "shares").union(
        none.select("lang", "unused", F.lit(None).cast("array<int>"), F.lit(None).cast("array<bigint>")))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            unused = dict(zip(batch.column("lang").to_pylist(), batch.column("unused")))
            for lang, absent in unused.items():
                absent = absent.values.to_numpy()
                own = batch.filter(pc.and_(pc.equal(batch.column("lang"), lang), pc.is_valid(batch.column("numbers"))))
                total = sums.setdefault(lang, np.zeros((len(absent), len(absent)), np.int64))
                step = max(1, MATRIX // len(absent))
                for first in range(0, len(own), step):
                    part = own.slice(first, step)
                    shares = np.tile(absent, (len(part), 1))
                    size = pc.list_value_length(part.column("numbers")).to_numpy()
                    shares[np.repeat(np.arange(len(part)), size), part.column("numbers").flatten().to_numpy()] = (
                        part.column("shares").flatten().to_numpy())
                    for i in range(len(absent)):
                        total[i] += np.abs(shares - shares[:, i:i + 1]).sum(axis=0)
        for lang, total in sums.items():
            for i, row in enumerate(total):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(row)), pa.array(np.full(len(row), i, np.int32)),
                                                  pa.array(np.arange(len(row), dtype=np.int32)), pa.array(row)],
                                                 ["lang", "number", "other", "value"])

    sums = (rows.mapInArrow(add, "lang string, number int, other int, value long").where("number != other")
            .groupBy("lang", "number", "other").agg(F.sum("value").alias("value")))
    names = groups.select("lang", "number", "source")
    return sums.join(names, ["lang", "number"]).join(
        names.select("lang", F.col("number").alias("other"), F.col("source").alias("item")), ["lang", "other"]).select(
        *GROUP, "item", "value")


def overused_terms(words: DataFrame, ranks: int) -> DataFrame:
    """The words of every group whose share most exceeds that in the language: the first ``ranks`` by value, then word."""
    cell = [*GROUP, "n", "lang_n"]
    cells = words.where("share > lang_share").groupBy(*cell).agg(
        F.count("*").alias("words"), F.first(F.col("share") - F.col("lang_share")).alias("value"))
    # Cells of equal value share their ranks. A value is needed if fewer than ``ranks`` words lie above it.
    above = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    values = (cells.groupBy(*GROUP, "value").agg(F.sum("words").alias("words"))
              .withColumn("turn", F.row_number().over(above)).where(F.col("turn") <= ranks)
              .withColumn("before", F.sum("words").over(above.rowsBetween(Window.unboundedPreceding, -1)))
              .where(F.coalesce("before", F.lit(0)) < ranks).select(*GROUP, "value"))
    wanted = cells.join(values, [*GROUP, "value"]).select(*cell, "value")
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "term")
    return (words.join(wanted, cell).withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= ranks)
            .select(*GROUP, F.col("term").alias("item"), "value"))


def audit_sources(documents: DataFrame, least: int = DOCUMENTS, ranks: int = RANKS) -> DataFrame:
    """Differences of every group: lang, source, part, item, value, rank.

    Part ``pair`` compares the group with every other source of its language;
    part ``term`` lists up to ``ranks`` words that it overuses. Words are runs
    of letters with A-Z lower-cased; only those in at least ``least``
    documents of a language count. Null texts, languages and sources are
    empty text. Equal values rank by the item's UTF-8 bytes. In a language
    without common words all pairs have value 0. An empty table gives no rows.
    """
    checkpoint_dir(documents.sparkSession)
    counts = count_terms(documents).checkpoint()
    common = (counts.where("term is not null").groupBy("lang", "term")
              .agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents")).where(F.col("documents") >= least)
              .drop("documents"))
    kept = counts.drop("documents").join(common, ["lang", "term"]).checkpoint()
    languages = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = (counts.select(*GROUP).distinct().join(totals, GROUP, "left").join(languages, "lang", "left")
              .na.fill(0, ["total", "terms", "lang_total"]).withColumn("number", number)
              .withColumn("unused", F.when(F.col("terms") > 0, share("0", "total", "terms")).otherwise(F.lit(0))).checkpoint())
    words = kept.join(groups.drop("unused"), GROUP).select(
        *GROUP, "term", "n", "lang_n", "number", share("n", "total", "terms").alias("share"),
        share("lang_n", "lang_total", "terms").alias("lang_share"))
    rank = F.row_number().over(Window.partitionBy(*GROUP, "part").orderBy(F.desc("value"), "item"))
    parts = [pair_differences(words, groups).withColumn("part", F.lit("pair")),
             overused_terms(words, ranks).withColumn("part", F.lit("term"))]
    return parts[0].unionByName(parts[1]).select(*GROUP, "part", "item", "value", rank.alias("rank"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all documents differ, by language."""
    return audit_sources(read(spark, data_dir, "documents"))
