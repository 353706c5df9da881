"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed three-byte pieces weighted by TF-IDF and
scaled to length one. Each language has several centroids, found by
clustering its training texts, because one language holds texts of different
kinds. The nearest centroid by cosine names the language; a text farther from
it than nearly all of that centroid's own training texts is marked rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.text import LOWER, Texts, fold, map_texts, read, slices

#: Training reads at most so many labelled documents, none longer than so many characters.
SAMPLE_DOCUMENTS = 10_000
SAMPLE_CHARACTERS = 10_000
BUCKETS = 4096
CENTROIDS = 12
#: Share of a centroid's training texts that may lie beyond its rejection distance.
REJECTED_SHARE = 0.005
LETTER = regex.compile(r"\p{L}")
#: Letters in lower case, bytes of longer characters as they are, anything else as a space.
FOLDED = np.array([LOWER[b] if b > 127 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint32)


@dataclass
class LanguageModel:
    """IDF weights, unit centroids, and each centroid's language and least accepted cosine."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray


def piece_counts(texts: Texts) -> np.ndarray:
    """Counts of hashed three-byte pieces, one row per text."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    codes = FOLDED[texts.buf]
    if len(codes) < 3:
        return out
    pieces = (codes[:-2] * np.uint32(0x01000193) + codes[1:-1]) * np.uint32(0x01000193) + codes[2:]
    pieces = ((pieces * np.uint32(2654435761)) >> np.uint32(32 - 12)).astype(np.int64)
    for first in range(0, len(texts), 256):
        last = min(first + 256, len(texts))
        a, b = texts.offsets[first], min(texts.offsets[last], len(pieces))
        row = np.repeat(np.arange(last - first), np.diff(texts.offsets[first:last + 1]))[:max(0, b - a)]
        own = pieces[a:b]
        # The last two positions of a text would reach into the next one.
        whole = np.arange(a, a + len(row)) + 2 < texts.offsets[first + 1:last + 1][row]
        cells = np.bincount(row[whole] * BUCKETS + own[whole], minlength=(last - first) * BUCKETS)
        out[first:last] = cells.reshape(-1, BUCKETS)
    return out


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length one; a row without pieces stays zero."""
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def cluster(rows: np.ndarray, count: int, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means with farthest-first starts: unit centers and each row's center."""
    centers = [rows.mean(axis=0)]
    for _ in range(1, min(count, len(rows))):
        centers.append(rows[np.argmin(np.max(rows @ np.stack(centers).T, axis=1))])
    centers = np.stack(centers)
    for _ in range(rounds):
        own = np.argmax(rows @ centers.T, axis=1)
        sums = np.stack([rows[own == k].sum(axis=0) if (own == k).any() else centers[k] for k in range(len(centers))])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centers, np.argmax(rows @ centers.T, axis=1)


def fit(counts: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """Centroids of every language from training counts."""
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    rows = vectors(counts, idf)
    centers, names, least = [], [], []
    for language in sorted(set(languages)):
        own = rows[languages == language]
        found, member = cluster(own, CENTROIDS)
        near = (own * found[member]).sum(axis=1)
        for k in range(len(found)):
            if (member == k).any():
                centers.append(found[k])
                names.append(language)
                least.append(np.quantile(near[member == k], REJECTED_SHARE))
    return LanguageModel(idf, np.stack(centers) if centers else np.zeros((0, BUCKETS), np.float32),
                         names, np.array(least))


def train(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from texts with a language, at most ``sample`` of them, chosen by a hash of their id."""
    chosen = (documents.where("lang is not null").select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (documents.where("lang is not null").join(F.broadcast(chosen), "doc_id")
            .where((F.length("text") <= SAMPLE_CHARACTERS) & F.col("text").rlike(r"\p{L}"))
            .select("text", "lang").toArrow().combine_chunks())
    counts, languages = [np.zeros((0, BUCKETS), np.float32)], []
    for part in slices(iter(rows.to_batches()), "text"):
        counts.append(piece_counts(part))
        languages += part.batch.column("lang").to_pylist()
    return fit(np.concatenate(counts), np.array(languages, dtype=object))


def identify(documents: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """One row per document: key, lang_pred, score (cosine to the nearest centroid), rejected.

    A null text, one without a letter, and every text when nothing was learned
    get ``und`` with the score 0. A rejected text keeps its nearest language.
    """
    kind = documents.schema[key].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(texts: Texts) -> dict:
        known = shared.value
        names = np.array([*known.languages, "und"], dtype=object)
        near = vectors(piece_counts(texts), known.idf) @ known.centroids.T
        best = np.argmax(near, axis=1) if near.shape[1] else np.full(len(texts), -1)
        lettered = np.array([LETTER.search(texts.text(i)) is not None for i in range(len(texts))], dtype=bool)
        best = np.where(lettered, best, -1)
        cosine = np.where(best >= 0, near[np.arange(len(texts)), best] if near.shape[1] else 0.0, 0.0)
        far = cosine < np.append(known.least, np.inf)[best]
        return {key: texts.batch.column(key), "lang_pred": list(names[best]),
                "score": np.clip(cosine.astype(np.float64), 0, 1), "rejected": far}

    return map_texts(documents, [key], work, f"{key} {kind}, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside one fold of five."""
    documents = read(spark, data_dir, "documents")
    model = train(documents.where(fold("doc_id", 5) != 0).select("doc_id", "text", "lang"))
    return identify(documents, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "rejected")
