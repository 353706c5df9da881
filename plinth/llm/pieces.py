"""Byte-pair encoding and decoding with a SentencePiece vocabulary.

Spark deals the texts out; each task encodes the distinct words of a slice
together. All words lie in one flat array of symbols. A round finds every
word's best adjacent pair, merges all its leftmost occurrences at once and
closes the gaps, until no word has a pair in the vocabulary. The result is
that of merging one best pair after the other.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from plinth.llm.text import Texts, map_texts, read

SPACE = "▁"
#: Distinct words a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
NO_RANK = np.iinfo(np.int64).max


class PieceVocabulary:
    """Pieces, merge ranks and byte pieces of a BPE model file with byte fallback."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        known = {self.pieces[i]: i for i in plain}
        if any(SPACE in piece.lstrip(SPACE) for piece in known):
            raise ValueError("pieces that hold a space after a letter are not supported")
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.byte_of = {int(piece): b for b, piece in enumerate(self.bytes)}
        self.size = size
        #: Texts of the pieces that stand for whole characters, and every id as text.
        self.whole = {i: piece.replace(SPACE, " ") for piece, i in known.items()}
        self.whole |= {int(self.bytes[b]): chr(b) for b in range(128)}
        self.names = [str(i) for i in range(size)]
        #: Symbol of each code point: its piece, or a number beyond all pieces.
        self.symbol = np.arange(0x110000, dtype=np.int64) + size
        for piece, i in known.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        order = {score: rank for rank, score in enumerate(sorted({model.get_score(i) for i in plain}, reverse=True))}
        pairs = {}
        for piece, i in known.items():
            for cut in range(1, len(piece)):
                left, right = known.get(piece[:cut]), known.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = (order[model.get_score(i)], i)
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.ranks, self.merged = np.array([pairs[int(k)] for k in self.keys], dtype=np.int64).reshape(-1, 2).T

    def pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rank and merged piece of adjacent symbols; the lowest rank merges first."""
        if not len(self.keys):
            return np.full(len(left), NO_RANK), left
        key = np.where((left < self.size) & (right < self.size), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK), self.merged[at]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Piece ids of each word; no merge crosses from one word to the next."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbol = self.symbol[codes]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_symbol, done_word = [], []
        rank = self._ranks(symbol, word)
        while len(symbol):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            open_ = best < NO_RANK
            if not open_.all():
                done_symbol.append(symbol[~open_])
                done_word.append(word[~open_])
                symbol, word, rank, best = symbol[open_], word[open_], rank[open_], best[open_]
                if not len(symbol):
                    break
            at = self._leftmost(rank, best)
            new = self.pair(symbol[at], symbol[at + 1])[1]
            at, new = self._undisturbed(symbol, word, best, at, new)
            symbol[at] = new
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            symbol, word, rank = symbol[keep], word[keep], rank[keep]
            changed = np.zeros(len(symbol), bool)
            changed[place[at]] = True
            changed[np.maximum(place[at] - 1, 0)] = True
            touched = np.flatnonzero(changed)
            rank[touched] = self._ranks(symbol, word, touched)
        if not done_word:
            return [[] for _ in words]
        symbol, word = np.concatenate(done_symbol), np.concatenate(done_word)
        order = np.argsort(word, kind="stable")
        return self._spelled(symbol[order], np.searchsorted(word[order], np.arange(len(words) + 1)))

    def _ranks(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        at = np.arange(len(symbol)) if at is None else at
        after = np.minimum(at + 1, len(symbol) - 1)
        rank = self.pair(symbol[at], symbol[after])[0]
        return np.where((after > at) & (word[after] == word[at]), rank, NO_RANK)

    @staticmethod
    def _leftmost(rank: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Places of the best pairs; of pairs that share a symbol, every other one from the left."""
        hit = np.flatnonzero(rank == best)
        fresh = np.append(True, hit[1:] != hit[:-1] + 1)
        run = hit[fresh][np.cumsum(fresh) - 1]
        return hit[(hit - run) % 2 == 0]

    def _undisturbed(self, symbol, word, best, at, new):
        """Drop merges that come after one whose result merges on at once.

        A merge may form a pair that ranks at or before the present one. That
        pair is next in turn, so the later merges of its word wait.
        """
        last = len(symbol) - 1
        right = np.minimum(at + 2, last)
        after = self.pair(new, symbol[right])[0]
        after = np.where((at + 2 <= last) & (word[right] == word[at]), after, NO_RANK)
        left = np.maximum(at - 1, 0)
        before_symbol = symbol[left]
        joined = np.append(False, at[1:] == at[:-1] + 2)
        before_symbol[joined] = new[:-1][joined[1:]]
        before = np.where((at > 0) & (word[left] == word[at]), self.pair(before_symbol, new)[0], NO_RANK)
        early = np.minimum(after, before) <= best[at]
        if not early.any():
            return at, new
        fresh = np.append(True, word[at][1:] != word[at][:-1])
        seen = np.cumsum(early) - early
        keep = seen == seen[fresh][np.cumsum(fresh) - 1]
        return at[keep], new[keep]

    def _spelled(self, symbol: np.ndarray, bounds: np.ndarray) -> list[list[int]]:
        """Ids by word, with the bytes of each character that has no piece."""
        flat, ends = symbol.tolist(), bounds.tolist()
        out = [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]
        strange = np.flatnonzero(symbol >= self.size)
        for i in np.unique(np.searchsorted(bounds, strange, side="right") - 1).tolist():
            out[i] = [piece for s in out[i] for piece in
                      ([s] if s < self.size else self.bytes[list(chr(s - self.size).encode("utf-8"))].tolist())]
        return out

    def decode(self, ids: list[int]) -> str:
        """Text of piece ids, with the space that encoding puts before a text still in front."""
        try:
            return "".join(map(self.whole.__getitem__, ids))
        except KeyError:  # bytes of longer characters have to be put together first
            pass
        out, held = [], bytearray()
        for i in ids:
            if i in self.byte_of:
                held.append(self.byte_of[i])
                continue
            if held:
                out.append(held.decode("utf-8", "replace"))
                held.clear()
            out.append(self.pieces[i])
        return "".join([*out, held.decode("utf-8", "replace")]).replace(SPACE, " ")


SEGMENT = re.compile(" [ ]*[^ ]*")


def text_words(text: str) -> list[str]:
    """Cut a text before each run of spaces, leaving out one space of each run.

    The text is taken with a space in front, so every word begins with one.
    """
    if not text:
        return []
    text = text.replace(SPACE, " ")
    if "  " in text or text[0] == " ":
        return [word[1:] for word in SEGMENT.findall(" " + text)]
    return text.split(" ")


class WordCodec:
    """Encodes and decodes texts word by word, remembering the words it has met."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.ids: dict[str, str] = {}
        self.texts: dict[str, str] = {}

    def learn(self, words: set[str]) -> None:
        if len(self.ids) > REMEMBERED_WORDS:
            self.ids.clear()
            self.texts.clear()
        fresh = [word for word in words if word not in self.ids]
        for word, ids in zip(fresh, self.vocabulary.encode_words([SPACE + w.replace(" ", SPACE) for w in fresh])):
            self.ids[word] = ",".join(map(self.vocabulary.names.__getitem__, ids))
            self.texts[word] = self.vocabulary.decode(ids)


def encode(documents: DataFrame, vocabulary: PieceVocabulary, key: str = "doc_id", ids: bool = True) -> DataFrame:
    """One row per document: key, n_tokens, ids_sha256, decoded_sha256 and, if asked for, the ids.

    The digests are those of the comma-joined ids and of the text decoded
    from them. A null text counts as empty and has no ids.
    """
    kind = documents.schema[key].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    codec: list[WordCodec] = []

    def work(texts: Texts) -> dict:
        if not codec:
            codec.append(WordCodec(shared.value))
        words = [text_words(texts.text(i)) for i in range(len(texts))]
        codec[0].learn(set().union(*words))
        joined = [",".join(map(codec[0].ids.__getitem__, own)) for own in words]
        decoded = ["".join(map(codec[0].texts.__getitem__, own))[1:] for own in words]
        out = {key: texts.batch.column(key),
               "n_tokens": np.array([x.count(",") + bool(x) for x in joined], dtype=np.int64),
               "ids_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in joined],
               "decoded_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in decoded]}
        if ids:
            out["ids"] = [np.array(x.split(","), dtype=np.int32) if x else np.zeros(0, np.int32) for x in joined]
        return out

    schema = f"{key} {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(documents, [key], work, schema + ", ids array<int>" * ids)


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Number and digests of every document's piece ids and of the text they decode to.

    ``model_path`` defaults to the 32,000-piece model in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode(read(spark, data_dir, "documents"), PieceVocabulary(path), ids=False)
