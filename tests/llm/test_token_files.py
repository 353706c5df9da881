"""Token files against the tokenizer's own library and plain lookups, on small rows made up for the tests."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from plinth.llm import token_files, wavelet

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("size, kinds", [(0, 1), (1, 1), (5, 1), (200_000, 3), (70_000, 5000), (65_536, 2)])
def test_lookups_in_a_packed_file(size, kinds):
    draw = np.random.default_rng(size)
    ids = (draw.integers(0, kinds, size) * draw.integers(0, 2, size) + 7).astype(np.uint32)
    about = pa.RecordBatch.from_pydict({"key": ["a", None], "tokens": [size, 0]})
    found = wavelet.TokenFile(wavelet.pack(ids, about))
    assert found.documents.to_pydict() == about.to_pydict()
    assert (found.ids() == ids).all() and found.size == size
    places = draw.integers(0, size, 50 if size else 0)
    assert (found.at(places) == ids[places]).all()
    for token in [7, 8, 7 + kinds // 2, 3, 10**9]:
        assert (found.occurrences(token) == np.flatnonzero(ids == token)).all()
        assert found.count(token) == (ids == token).sum() and found.count(token, size // 3) == (ids[:size // 3] == token).sum()


def test_frequent_ids_take_less_room():
    draw = np.random.default_rng(1)
    ids = np.where(draw.random(300_000) < 0.9, 40_000, draw.integers(0, 49_000, 300_000))
    assert len(wavelet.pack(ids, pa.RecordBatch.from_pydict({"tokens": [len(ids)]}))) < 300_000 * 2 * 0.6


def test_documents_read_back_equal_the_library(spark, scratch):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(PATH)
    draw = random.Random(2)
    texts = [None, "", " ", "\n\n", "a b c", "é ́x É ΑΣ ς", "it's I'LL 'S", "<|endoftext|>x <|startoftext|>",
             "a\x00b\x1cc\x85d", "ÀÖ×ØÞ÷ßÿ Ã\u0303 \xa0", "x1y22--z?É9", "漢字 😀 가각", "x" * 3000, "the river " * 60_000]
    texts += ["".join(draw.choice("ab theringon  'sÉé́漢 😀\n\t.,#1|<>") for _ in range(40)) for _ in range(300)]
    keys = [None, *random.Random(3).sample(range(-500, 500), len(texts) - 1)]
    rows = [(k, t, "clash") for k, t in zip(keys, texts)]
    folder = f"{scratch}/tokens"
    documents = spark.createDataFrame(rows, "doc_id long, text string, key string")
    token_files.write_token_files(documents, token_files.WordEncoder(PATH), 2, folder, file_tokens=2000)
    got = {r.key: r for r in token_files.read_token_files(spark, folder).collect()}
    assert len(got) == len(texts) and len([f for f in os.listdir(folder) if f.startswith("part")]) > 3
    start = 0
    for key, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(got[key]) == (key, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_texts_of_known_words():
    encode = token_files.WordEncoder(PATH)
    part = next(token_files.slices(iter([pa.RecordBatch.from_pydict({"text": ["the river", None, "river"]})]), "text"))
    first, again = encode(part), encode(part)
    assert first[0].tolist() == again[0].tolist() and first[1].tolist() == again[1].tolist() == [0, 2, 2, 3]


def test_no_documents(spark, scratch):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), token_files.WordEncoder(PATH), 2,
                                  f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
