"""Personal data in documents: fixed patterns, and a skip-chain random field.

The patterns find e-mail addresses, IP addresses, card numbers and phone
numbers. The random field then labels every word that holds a digit or an at
sign. Neighbouring words share potentials, and so do repeated or similar words
far apart in a document. Loopy message passing carries what the patterns found
to mentions that they miss, such as a number without its country code.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.text import Texts, map_texts, read, slices

KINDS = ("email", "ip", "card", "phone")
#: Training reads at most so many documents with a digit or at sign, none longer than so many characters.
SAMPLE_DOCUMENTS = 4_000
SAMPLE_CHARACTERS = 10_000
PASSES = 8
#: A word gets a label that is at least this likely.
LEAST_CHANCE = 0.9

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The second alternative steps over digits that start no address, so that no run is read twice.
ADDRESS = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)|[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TELLING = re.compile("[0-9@]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
NOT_DIGIT = re.compile("[^0-9]+")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    double = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return sum(double[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) that the patterns find, by kind and place."""
    out, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            out.append((0, start, last))
        at = text.find("@", max(at + 1, last))
    for m in ADDRESS.finditer(text):
        if m[1] and all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m.groups())):
            out.append((1, m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append((2, m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            out.append((3, m.start(), m.end()))
    return out


def shape(word: str) -> str:
    """Digits as 9, letters as a, runs of letters as one, other characters as they are."""
    return re.sub("a+", "a", "".join("9" if c in "0123456789" else "a" if c.isalpha() else c for c in word.strip(",;:!?\"'")))[:24]


@dataclass
class Nodes:
    """Words of one or more documents as nodes: place, shape, pattern label, and both kinds of edges."""

    document: list[int]
    start: list[int]
    end: list[int]
    shape: list[str]
    label: list[int]
    chain: list[tuple[int, int]]
    skip: list[tuple[int, int]]


def build_nodes(texts: list[str], found: list[list[Span]]) -> Nodes:
    """Nodes for the words with a digit or at sign. Each word links to the next such word
    if they are neighbours, and to the next mention of the same digits or address."""
    out = Nodes([], [], [], [], [], [], [])
    for document, (text, spans) in enumerate(zip(texts, found)):
        latest: dict[str, int] = {}
        spans = sorted(spans, key=lambda s: s[1:])
        at, previous = 0, -2
        for number, m in enumerate(WORD.finditer(text)):
            if not TELLING.search(m[0]):
                continue
            while at < len(spans) and spans[at][2] <= m.start():
                at += 1
            node = len(out.start)
            out.document.append(document)
            out.start.append(m.start())
            out.end.append(m.end())
            out.shape.append(shape(m[0]))
            out.label.append(spans[at][0] + 1 if at < len(spans) and spans[at][1] < m.end() else 0)
            if previous == number - 1:
                out.chain.append((node - 1, node))
            previous = number
            digits = NOT_DIGIT.sub("", m[0])
            same = m[0].strip(".,;:!?\"'").lower() if "@" in m[0] else digits[-7:] if len(digits) >= 7 else ""
            if same:
                if same in latest:
                    out.skip.append((latest[same], node))
                latest[same] = node
    return out


@dataclass
class FieldModel:
    """Log potentials: labels by word shape, and label pairs of neighbours and of linked mentions."""

    shapes: dict[str, np.ndarray]
    other: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def fit(texts: list[str]) -> FieldModel:
    """Potentials from the pattern labels of sample texts, each kind trained as a piece of its own."""
    nodes = build_nodes(texts, [pattern_spans(t) for t in texts])
    labels = np.array(nodes.label, dtype=np.int64)
    size = len(KINDS) + 1
    prior = np.bincount(labels, minlength=size) + np.array([5.0] + [0.05] * len(KINDS))
    prior /= prior.sum()
    counts: dict[str, np.ndarray] = {}
    for form, label in zip(nodes.shape, nodes.label):
        counts.setdefault(form, prior.copy())[label] += 1

    def pairs(edges: list[tuple[int, int]], agree: float) -> np.ndarray:
        table = np.outer(prior, prior) * 5 + np.diag(prior) * agree
        for a, b in edges:
            table[labels[a], labels[b]] += 1
        table /= table.sum()
        return np.log(table / np.outer(table.sum(axis=1), table.sum(axis=0)))

    return FieldModel({k: np.log(v / v.sum()) for k, v in counts.items()}, np.log(prior),
                      pairs(nodes.chain, 1), pairs(nodes.skip, 100))


def label_chances(nodes: Nodes, model: FieldModel) -> np.ndarray:
    """Chance of every label for every node, by loopy sum-product message passing."""
    own = np.array([model.shapes.get(s, model.other) for s in nodes.shape]).reshape(-1, len(KINDS) + 1)
    sure = np.array(nodes.label, dtype=np.int64)
    own[sure > 0] = -20.0
    own[sure > 0, sure[sure > 0]] = 0.0
    edges = np.array(nodes.chain + nodes.skip, dtype=np.int64).reshape(-1, 2)
    table = np.concatenate([np.repeat(t[None], n, axis=0) for t, n in
                            ((model.chain, len(nodes.chain)), (model.skip, len(nodes.skip)))])
    # Every edge carries a message each way; message i and i + n are opposite.
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    table = np.concatenate([table, table.transpose(0, 2, 1)])
    message = np.zeros((len(source), own.shape[1]))
    belief = own.copy()
    for _ in range(PASSES if len(source) else 0):
        back = np.roll(message, len(edges), axis=0)
        fresh = np.logaddexp.reduce((belief[source] - back)[:, :, None] + table, axis=1)
        message = 0.5 * message + 0.5 * (fresh - np.logaddexp.reduce(fresh, axis=1)[:, None])
        belief = own.copy()
        np.add.at(belief, target, message)
    return np.exp(belief - np.logaddexp.reduce(belief, axis=1)[:, None]) if len(belief) else belief


def find_spans(texts: list[str], model: FieldModel) -> tuple[list[list[Span]], list[list[Span]]]:
    """Pattern spans, and the further spans of the random field, for every text."""
    base = [pattern_spans(t) if TELLING.search(t) else [] for t in texts]
    nodes = build_nodes([t if TELLING.search(t) else "" for t in texts], base)
    chance = label_chances(nodes, model)
    more: list[list[Span]] = [[] for _ in texts]
    neighbours = set(nodes.chain)
    open_ = -2
    for i in np.flatnonzero((np.array(nodes.label) == 0) & (chance[:, 1:].max(axis=1, initial=0) >= LEAST_CHANCE)).tolist():
        document, kind = nodes.document[i], int(np.argmax(chance[i])) - 1
        text, start, end = texts[document], nodes.start[i], nodes.end[i]
        while end > start and text[end - 1] in ".,;:!?\"'*#$%&":
            end -= 1
        if open_ == i - 1 and (i - 1, i) in neighbours and more[document] and more[document][-1][0] == kind:
            start = more[document].pop()[1]
        if end > start:
            more[document].append((kind, start, end))
        open_ = i
    return base, more


def spelled(spans: list[Span]) -> str:
    """Spans as kind:start:end, by kind and place, joined by commas."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def train(documents: DataFrame, key: str = "doc_id", sample: int = SAMPLE_DOCUMENTS) -> FieldModel:
    """Fit the field on at most ``sample`` documents, chosen by a hash of their key."""
    telling = documents.where(F.col("text").rlike("[0-9@]") & (F.length("text") <= SAMPLE_CHARACTERS))
    rows = telling.select("text").orderBy(F.xxhash64(key), key).limit(sample)
    return fit([row.text for row in rows.toLocalIterator()])


def detect(documents: DataFrame, model: FieldModel, key: str = "doc_id") -> DataFrame:
    """One row per document: counts and digest of the pattern spans, and all spans as text.

    Places count code points, the end is exclusive. A null text has no spans.
    """
    kind = documents.schema[key].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(part: Texts) -> dict:
        base, more = find_spans([part.text(i) for i in range(len(part))], shared.value)
        out = {f"n_{name}": np.array([sum(s[0] == k for s in own) for own in base], dtype=np.int64)
               for k, name in enumerate(KINDS)}
        return out | {key: part.batch.column(key),
                      "base_sha256": [hashlib.sha256(spelled(own).encode()).hexdigest() for own in base],
                      "spans": [spelled(own + extra) for own, extra in zip(base, more)]}

    counts = ", ".join(f"n_{name} long" for name in KINDS)
    return map_texts(documents, [key], work, f"{key} {kind}, {counts}, base_sha256 string, spans string")


def mask(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    out, last = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= last:
            out += [text[last:start], f"[{KINDS[kind].upper()}]"]
        last = max(last, end)
    return "".join([*out, text[last:]])


def mask_documents(documents: DataFrame, model: FieldModel) -> DataFrame:
    """Documents with the same columns whose texts have their personal data masked."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = documents.schema

    def run(batches):
        for part in slices(batches, "text"):
            texts = [part.text(i) for i in range(len(part))]
            clean = [mask(t, a + b) for t, a, b in zip(texts, *find_spans(texts, shared.value))]
            at = part.batch.schema.get_field_index("text")
            column = part.batch.column(at)
            values = [None if null else t for null, t in zip(column.is_null().to_pylist(), clean)]
            yield part.batch.set_column(at, part.batch.schema.field(at), pa.array(values, column.type))

    return documents.mapInArrow(run, schema)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    documents = read(spark, data_dir, "documents")
    return detect(documents, train(documents))
