"""Document toxicity by multiple-instance learning over sentences.

Only documents carry labels, yet a document is toxic because some sentence
is. Each sentence gets a logistic score from its words, and a document's
score is the noisy-or of its sentences: one minus the chance that none is
toxic. A sentence without any telling word counts as harmless, so a text
does not become toxic by its length. Training moves the sentence weights by the gradient of the document
likelihood, so the sentence scores also say where the offence is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.text import LOWER, WORD_CHARACTER, Hasher, Texts, fold, map_texts, mix, read, slices, split_words

#: Training reads at most so many labelled documents, and stops after so many characters in all.
SAMPLE_DOCUMENTS = 12_000
SAMPLE_CHARACTERS = 40_000_000
#: A word feature needs so many toxic training documents, and to be so many times as common in them.
LEAST_TOXIC, LEAST_LIFT = 3, 3.0
#: Besides whole words, features are word beginnings of these many bytes.
BEGINNINGS = (4, 5, 6, 7)
#: Steps of the fit, and how far the first ones go.
ROUNDS, RATE = 300, 0.3
SENTENCE_END = np.array([chr(b) in ".!?\n" for b in range(256)])


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their weights, and what every sentence with a feature starts from."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass
class Sentences:
    """Sentences of one slice: first and last byte, text number, and (sentence, feature) pairs."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    owner: np.ndarray
    feature: np.ndarray


def sentence_features(texts: Texts) -> Sentences:
    """Cut texts into sentences and hash each word and its beginnings."""
    low = texts.lower()
    starts, ends, bounds = split_words(low, WORD_CHARACTER)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    stops = np.zeros(len(low.buf) + 1, np.int64)
    np.cumsum(SENTENCE_END[low.buf], out=stops[1:])
    stop = stops[starts]
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (stop[1:] != stop[:-1]) | (text[1:] != text[:-1])
    sentence = np.cumsum(fresh) - 1
    firsts = np.flatnonzero(fresh)
    lasts = np.append(firsts[1:], len(starts)) - 1 if len(firsts) else firsts
    hasher = Hasher(low.buf)
    owner, feature = [sentence], [hasher(starts, ends)]
    for length in BEGINNINGS:
        longer = np.flatnonzero(ends - starts > length)
        owner.append(sentence[longer])
        feature.append(hasher(starts[longer], starts[longer] + length) ^ np.uint64(length))
    return Sentences(starts[firsts], ends[lasts], text[firsts], np.concatenate(owner), np.concatenate(feature))


def noisy_or(scores: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """Chance that at least one sentence of each text is toxic, for sentence logits."""
    none = -np.logaddexp(0, scores)
    return -np.expm1(np.bincount(text, none, count))


def feature_counts(texts: Texts, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of one slice, and how many toxic and how many clean texts have each."""
    part = sentence_features(texts)
    feature, place = np.unique(part.feature, return_inverse=True)
    pair = np.unique(place * len(texts) + part.text[part.owner])
    guilty = toxic[pair % len(texts)] == 1
    place = pair // len(texts)
    return feature, np.bincount(place[guilty], minlength=len(feature)), np.bincount(place[~guilty], minlength=len(feature))


def choose_features(feature: np.ndarray, toxic: np.ndarray, clean: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Features that tell toxic texts from clean ones, sorted; a feature may have counts from several slices."""
    found, place = np.unique(feature, return_inverse=True)
    toxic, clean = np.bincount(place, toxic, len(found)), np.bincount(place, clean, len(found))
    share = toxic / max(1.0, label.sum())
    other = (clean + 0.5) / max(1.0, len(label) - label.sum())
    return found[(toxic >= LEAST_TOXIC) & (share >= LEAST_LIFT * other)]


def telling_words(texts: Texts, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every occurrence of one of ``features`` in a slice: text, sentence, and place in ``features``."""
    part = sentence_features(texts)
    at, known = lookup(features, part.feature)
    owner = part.owner[known]
    return part.text[owner], owner, at[known]


def fit_weights(features: np.ndarray, documents: int, label: np.ndarray, text: np.ndarray, sentence: np.ndarray,
                feature: np.ndarray) -> ToxicityModel:
    """Fit sentence weights from document labels by full-batch AdaGrad.

    The last four arrays have one entry per occurrence of a feature: the label
    and number of its text, its sentence within the text, and the feature's place.
    """
    weights = np.zeros(len(features))
    if not len(feature):
        return ToxicityModel(features, weights, -8.0)
    order = np.lexsort((feature, sentence, text))
    label, text, sentence, feature = (x[order] for x in (label, text, sentence, feature))
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (sentence[1:] != sentence[:-1])
    owner, sentences = np.cumsum(fresh) - 1, int(fresh.sum())
    first, text = np.unique(text[fresh], return_index=True, return_inverse=True)[1:]
    label = label[fresh][first]
    bias, past, past_bias = -6.0, np.full(len(features), 1e-3), 1e-3
    for _ in range(ROUNDS):
        logits = bias + np.bincount(owner, weights[feature], sentences)
        none = np.bincount(text, -np.logaddexp(0, logits))
        chance = np.clip(-np.expm1(none), 1e-9, 1 - 1e-9)
        pull = np.where(label == 1, -(1 - chance) / chance, 1.0) / documents
        slope = pull[text] / (1 + np.exp(-logits))
        grad = np.bincount(feature, slope[owner], len(features)) + 1e-6 * weights
        past += grad ** 2
        weights -= RATE * grad / np.sqrt(past)
        slope_bias = slope.sum()
        past_bias += slope_bias ** 2
        bias -= RATE * slope_bias / np.sqrt(past_bias)
    return ToxicityModel(features, weights, float(bias))


def fit(samples: list[tuple[Texts, np.ndarray]]) -> ToxicityModel:
    """Fit a model to texts at hand: slices, each with the labels of its texts."""
    if not samples:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -8.0)
    label = np.concatenate([toxic for _, toxic in samples])
    features = choose_features(*map(np.concatenate, zip(*(feature_counts(*sample) for sample in samples))), label)
    found, first = [], 0
    for texts, _ in samples:
        text, sentence, feature = telling_words(texts, features)
        found.append((label[text + first], text + first, sentence, feature))
        first += len(texts)
    return fit_weights(features, len(label), *map(np.concatenate, zip(*found)))


def lookup(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in the sorted array ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn from labelled documents, at most ``sample`` of them, chosen by a hash of their id.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic. Rows with
    a null label are not learned from. Long texts are chosen like short ones;
    the sample ends with the text that reaches ``SAMPLE_CHARACTERS``. Tasks
    read the texts; only counts and places of telling features are gathered.
    """
    chosen = (labels.where("toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    found = documents.select("doc_id", "text", F.xxhash64("doc_id").alias("place")).join(F.broadcast(chosen), "doc_id")
    toxic = F.col("toxic").cast("long").alias("toxic")
    sizes = (found.select("place", F.coalesce(F.length("text"), F.lit(0)).alias("size"), toxic)
             .orderBy("place").toArrow())
    size, places = sizes["size"].to_numpy().astype(np.int64), sizes["place"].to_numpy()
    last = int(places[np.cumsum(size) - size < SAMPLE_CHARACTERS].max(initial=-2**63))
    label = sizes["toxic"].to_numpy()[places <= last]
    rows = found.where(F.col("place") <= last).select("text", toxic, F.monotonically_increasing_id().alias("number"))

    def count(texts: Texts) -> dict:
        feature, guilty, clean = feature_counts(texts, texts.batch.column("toxic").to_numpy())
        return {"feature": feature.view(np.int64), "guilty": guilty, "clean": clean}

    counts = (map_texts(rows, ["toxic"], count, "feature long, guilty long, clean long")
              .groupBy("feature").agg(F.sum("guilty").alias("guilty"), F.sum("clean").alias("clean"))
              .where(F.col("guilty") >= LEAST_TOXIC).toArrow())
    features = choose_features(counts["feature"].to_numpy().view(np.uint64), counts["guilty"].to_numpy(),
                               counts["clean"].to_numpy(), label)

    def tell(texts: Texts) -> dict:
        text, sentence, feature = telling_words(texts, features)
        return {"toxic": texts.batch.column("toxic").to_numpy()[text], "sentence": sentence, "feature": feature,
                "number": texts.batch.column("number").to_numpy()[text]}

    words = map_texts(rows, ["toxic", "number"], tell, "toxic long, number long, sentence long, feature long").toArrow()
    return fit_weights(features, len(label), *(words[name].to_numpy() for name in ("toxic", "number", "sentence", "feature")))


def score(documents: DataFrame, model: ToxicityModel, key: str = "doc_id") -> DataFrame:
    """One row per document: key, score, predicted, and the most toxic sentence with its place.

    A null or empty text, or one without words, gets the score 0 and no sentence.
    ``sentence_start`` and ``sentence_end`` are byte positions in the UTF-8 text.
    """
    kind = documents.schema[key].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(texts: Texts) -> dict:
        known = shared.value
        found = sentence_features(texts)
        at, hit = lookup(known.features, found.feature)
        logits = known.bias + np.bincount(found.owner[hit], known.weights[at[hit]], len(found.text))
        logits[np.bincount(found.owner[hit], minlength=len(logits)) == 0] = -np.inf
        chance = np.clip(noisy_or(logits, found.text, len(texts)), 0.0, 1.0)
        order = np.lexsort((-np.arange(len(logits)), logits, found.text))
        worst = np.full(len(texts), -1)
        worst[found.text[order]] = order
        some = worst >= 0
        place = np.zeros((2, len(texts)), np.int64)
        place[:, some] = np.stack([found.starts, found.ends])[:, worst[some]] - texts.offsets[:-1][some]
        return {key: texts.batch.column(key), "score": chance, "predicted": (chance >= 0.5).astype(np.int32),
                "sentence_start": place[0], "sentence_end": place[1]}

    return map_texts(documents, [key], work, f"{key} {kind}, score double, predicted int, "
                     "sentence_start long, sentence_end long")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside one fold of five."""
    documents = read(spark, data_dir, "documents")
    learned = fold("doc_id", 5) != 0
    model = train(documents.where(learned), read(spark, data_dir, "labels").where(learned))
    return score(documents, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted", "sentence_start", "sentence_end")
