"""Log-probability of whole documents under a unigram and a recurrent model.

Word counts and the recurrent model cover all training documents, each whole.
Frequent words reach the tasks as a table of bounded size, rare words are
joined with their counts. The recurrent model is trained in tasks: each one runs
over its own texts, then the weights of all tasks are averaged. It predicts the most frequent words and a stand-in for all others; the
stand-in's probability is shared out among them by the unigram model, so the
result is a probability of the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.gru import GatedModel
from plinth.llm.text import Hasher, Texts, fold, map_texts, read, slices, small_batches, split_words
from plinth.llm.toxicity import lookup
from plinth.session import checkpoint_dir

#: Words that the recurrent model predicts by name. Token 0 is the end of a text, 1 any other word.
VOCABULARY = 1_000
#: A word is frequent if it makes up more than one in so many tokens, so there are at most so many.
FREQUENT = 500_000
#: Pace of training in each round. A round takes its share of the documents; then the weights are averaged.
RATES = (0.02, 0.02, 0.01)
#: Texts that run through the recurrent model side by side, in bytes.
SIDE_BY_SIDE = 6 << 20


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, with A-Z lower-cased, and the first word of each text."""
    low = texts.lower()
    starts, ends, bounds = split_words(low)
    return Hasher(low.buf)(starts, ends).view(np.int64), bounds


def count_words(documents: DataFrame) -> DataFrame:
    """Occurrences of every word by its 64-bit hash: word, n."""
    def work(texts: Texts) -> dict:
        word, n = np.unique(word_hashes(texts)[0], return_counts=True)
        return {"word": word, "n": n}
    return map_texts(documents, [], work, "word long, n long", size=SIDE_BY_SIDE).groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class WordModel:
    """Counts of frequent words, the recurrent model, and the totals that both need."""

    words: np.ndarray
    counts: np.ndarray
    token: np.ndarray
    gated: GatedModel
    tokens: int
    distinct: int
    other: float

    def chance(self, count):
        """log10 of the smoothed unigram probability of a word with this count."""
        return np.log10((count + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))


def fit_round(documents: DataFrame, words: np.ndarray, token: np.ndarray, gated: GatedModel, rate: float) -> None:
    """Train ``gated`` on all texts of ``documents``: every partition on its own, then the mean by tokens read.

    The weights have a fixed size and are added up in a tree of tasks, so few copies reach the driver.
    """
    shared = documents.sparkSession.sparkContext.broadcast(gated)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, read_tokens = deepcopy(shared.value), 0
        for part in slices(batches, "text"):
            hashes, bounds = word_hashes(part)
            at, known = lookup(words, hashes)
            named = np.where(known, token[at] if len(token) else 1, 1)
            stream = np.concatenate([np.zeros(1, np.int64), np.insert(named, bounds[1:], 0)])
            own.fit(stream, rate)
            read_tokens += len(stream) - 1
        if read_tokens:
            weights = np.append(own.weights().astype(np.float64), 1.0) * read_tokens
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    small_batches(documents.sparkSession)
    sums = (documents.select("text").mapInArrow(work, "weights binary").rdd.map(lambda row: np.frombuffer(row.weights))
            .treeAggregate(np.zeros(1), np.add, np.add, depth=4))
    if sums[-1]:
        gated.load(sums[:-1] / sums[-1])


def train(documents: DataFrame, counts: DataFrame, key: str = "doc_id") -> WordModel:
    """Fit the recurrent model on all documents; ``counts`` are their words. Without documents it stays untrained."""
    texts = documents.select(F.lit(1)).count()
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    tokens, distinct = (total.n or 0) + texts, total.v + (texts > 0)
    table = counts.where(F.col("n") > tokens / FREQUENT).toArrow()
    words, n = table["word"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]
    token = np.ones(len(words), np.int64)
    top = np.lexsort((words, -n))[:VOCABULARY]
    token[top] = np.arange(len(top)) + 2
    shares = np.concatenate([[texts, tokens - texts - n[top].sum()], n[top]])
    model = WordModel(words, n, token, GatedModel(shares), tokens, distinct, 0.0)
    named = (10 ** model.chance(n[top])).sum() + 10 ** model.chance(texts)
    model.other = float(np.log10(max(1e-12, 1 - named))) if tokens else 0.0
    top = np.sort(top)
    for turn, rate in enumerate(RATES):
        share = documents.where(F.pmod(F.xxhash64(key), F.lit(len(RATES))) == turn)
        fit_round(share, words[top], token[top], model.gated, rate)
    return model


def score(documents: DataFrame, counts: DataFrame, model: WordModel, texts: int, key: str = "doc_id") -> DataFrame:
    """One row per document: key, n_tokens, n_known, base_score, score (both log10).

    ``texts`` is the number of training documents, the count of the end token.
    A null or empty text consists of its end.
    """
    kind = documents.schema[key].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(part: Texts) -> dict:
        known = shared.value
        hashes, bounds = word_hashes(part)
        text = np.repeat(np.arange(len(part)), np.diff(bounds))
        at, found = lookup(known.words, hashes)
        token = np.where(found, known.token[at] if len(known.token) else 1, 1)
        chance = np.where(found, known.chance(known.counts[at] if len(known.counts) else np.zeros(len(at))), 0.0)
        named = token > 1

        def add(values: np.ndarray) -> np.ndarray:
            return np.bincount(text, values, len(part))

        gated = known.gated.score(token, bounds) / np.log(10) - add(np.where(named, chance, 0.0)) - add(~named) * known.other
        rare = hashes[~found]
        edge = np.searchsorted(np.flatnonzero(~found), bounds)
        return {key: part.batch.column(key), "n_tokens": np.diff(bounds) + 1, "n_frequent": add(found).astype(np.int64),
                "frequent": add(chance), "gated": gated, "rare": [rare[a:b] for a, b in zip(edge[:-1], edge[1:])]}

    rows = map_texts(documents, [key], work, f"{key} {kind}, n_tokens long, n_frequent long, frequent double, "
                     "gated double, rare array<long>", size=SIDE_BY_SIDE).checkpoint()

    def chance(count: Column) -> Column:
        return F.log10((count + 0.1) / (model.tokens + 0.1 * (model.distinct + 1)))

    rare = (rows.select(key, F.explode("rare").alias("word")).join(counts, "word", "left").groupBy(key)
            .agg(F.count("n").alias("n_rare"), F.sum(chance(F.coalesce("n", F.lit(0)))).alias("rare_score")))
    end = float(model.chance(texts))
    base = F.col("frequent") + F.coalesce("rare_score", F.lit(0.0)) + F.lit(end)
    known = F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + (1 if texts else 0)
    return rows.join(rare, key, "left").select(
        key, "n_tokens", known.alias("n_known"), base.alias("base_score"),
        (F.col("gated") + base - F.lit(end)).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document, learned from the documents outside one fold of ten."""
    checkpoint_dir(spark)
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    learned = documents.where(fold("doc_id", 10) != 0)
    counts = count_words(learned).checkpoint()
    model = train(learned, counts)
    texts = learned.select("doc_id").count()
    return score(documents, counts, model, texts).select(
        "doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
