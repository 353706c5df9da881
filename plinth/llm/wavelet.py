"""A sequence of token ids as a wavelet matrix in one compressed file.

Ids are numbered by how often they occur and written bit by bit, the highest
bit first. Each plane holds one bit of every id; for the next plane, the ids
with a 0 move in front of those with a 1 and keep their order. As rare ids are
the only ones with high bits, the upper planes compress well. A plane is cut
into blocks, compressed one by one, and a directory holds the number of ones
before each. So a place, a count or the occurrences of an id can be looked up
by reading only the blocks on the way.

The file is a list of parts, each behind its size: the documents as an Arrow
stream, the ids by frequency, the zeros of each plane, the ones before and the
end of each block, and the blocks themselves.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Ids whose bits are compressed together.
BLOCK = 1 << 16
CODEC = "zstd"


def _join(parts: list[bytes]) -> bytes:
    sizes = np.array([len(parts), *map(len, parts)], "<i8").tobytes()
    return b"".join([sizes, *parts])


def _part(data: memoryview) -> list[memoryview]:
    count = int(np.frombuffer(data, "<i8", 1)[0])
    ends = 8 * (count + 1) + np.cumsum(np.frombuffer(data, "<i8", count, 8))
    return [data[a:b] for a, b in zip([8 * (count + 1), *ends[:-1]], ends)]


def pack(ids: np.ndarray, documents: pa.RecordBatch) -> bytes:
    """The file of a sequence of ids (integers from 0) and a table about its documents."""
    uses = np.bincount(ids)
    alphabet = np.argsort(-uses, kind="stable")[:np.count_nonzero(uses)]
    symbol = np.zeros(len(uses), np.uint32)
    symbol[alphabet] = np.arange(len(alphabet))
    now = symbol[ids]
    zeros, ones, blocks = [], [], []
    for plane in range(int(max(len(alphabet) - 1, 0)).bit_length() - 1, -1, -1):
        bit = (now >> np.uint32(plane)) & np.uint32(1) == 1
        ones.append(np.cumsum([0, *np.add.reduceat(bit, np.arange(0, len(bit), BLOCK), dtype=np.int64)[:-1]]))
        packed = np.packbits(bit)
        for first in range(0, len(packed), BLOCK // 8):
            blocks.append(pa.compress(packed[first:first + BLOCK // 8].tobytes(), CODEC, asbytes=True))
        low = now[~bit]
        zeros.append(len(low))
        now = np.concatenate([low, now[bit]])
    ends = np.cumsum([len(block) for block in blocks])
    table = pa.BufferOutputStream()
    with pa.ipc.new_stream(table, documents.schema) as writer:
        writer.write_batch(documents)
    return _join([table.getvalue().to_pybytes(), np.array([len(ids)], "<i8").tobytes(), alphabet.astype("<u4").tobytes(),
                  np.array(zeros, "<i8").tobytes(), np.array(ones, "<i8").tobytes(), ends.astype("<i8").tobytes(),
                  b"".join(blocks)])


class TokenFile:
    """Reads a packed file, given as bytes or as a memory map; blocks are decompressed when they are needed."""

    def __init__(self, data):
        documents, size, alphabet, zeros, ones, ends, self._blocks = _part(memoryview(data))
        self.documents = pa.ipc.open_stream(documents).read_all()
        self.size = int(np.frombuffer(size, "<i8")[0])
        self.alphabet = np.frombuffer(alphabet, "<u4")
        self.zeros = np.frombuffer(zeros, "<i8")
        self.planes = len(self.zeros)
        self._ones = np.frombuffer(ones, "<i8").reshape(self.planes, -(-self.size // BLOCK))
        self._ends = np.append(0, np.frombuffer(ends, "<i8"))
        self._bits = lru_cache(maxsize=4 * max(self.planes, 1))(self._read_bits)

    def _read_bits(self, plane: int, block: int) -> np.ndarray:
        at = plane * self._ones.shape[1] + block
        count = min(BLOCK, self.size - block * BLOCK)
        raw = pa.decompress(self._blocks[self._ends[at]:self._ends[at + 1]], (count + 7) // 8, CODEC)
        return np.unpackbits(np.frombuffer(raw, np.uint8), count=count).astype(bool)

    def _rank(self, plane: int, places: np.ndarray) -> np.ndarray:
        """Number of ones before each place."""
        out = np.empty(len(places), np.int64)
        block = np.minimum(places, self.size - 1) // BLOCK
        for b in np.unique(block).tolist():
            here = block == b
            before = np.append(0, np.cumsum(self._bits(plane, b)))
            out[here] = self._ones[plane, b] + before[places[here] - b * BLOCK]
        return out

    def _select(self, plane: int, bit: int, turns: np.ndarray) -> np.ndarray:
        """Places of the bits with these numbers (from 0) among all that equal ``bit``."""
        ones = self._ones[plane]
        before = ones if bit else np.arange(len(ones)) * BLOCK - ones
        block = np.searchsorted(before, turns, side="right") - 1
        out = np.empty(len(turns), np.int64)
        for b in np.unique(block).tolist():
            here = block == b
            out[here] = b * BLOCK + np.flatnonzero(self._bits(plane, b) == bool(bit))[turns[here] - before[b]]
        return out

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        now = np.zeros(self.size, np.uint32)
        for plane in range(self.planes - 1, -1, -1):
            bit = np.concatenate([self._read_bits(plane, b) for b in range(self._ones.shape[1])])
            level = np.empty_like(now)
            level[~bit], level[bit] = now[:self.zeros[plane]], now[self.zeros[plane]:]
            now = level | (bit.astype(np.uint32) << np.uint32(self.planes - 1 - plane))
        return self.alphabet[now] if self.size else now

    def at(self, places) -> np.ndarray:
        """Ids at the given places."""
        places = np.asarray(places, np.int64)
        symbol = np.zeros(len(places), np.int64)
        for plane in range(self.planes):
            one = self._rank(plane, places)
            bit = self._rank(plane, places + 1) > one
            symbol = symbol * 2 + bit
            places = np.where(bit, self.zeros[plane] + one, places - one)
        return self.alphabet[symbol]

    def _range(self, token: int, end: int) -> tuple[int, int, int]:
        """Number of the token by frequency, and where its occurrences before ``end`` stand after the last plane."""
        found = np.flatnonzero(self.alphabet == token)
        if not len(found) or not end:
            return 0, 0, 0
        symbol, edge = int(found[0]), np.array([0, end])
        for plane in range(self.planes):
            one = self._rank(plane, edge)
            edge = self.zeros[plane] + one if symbol >> (self.planes - 1 - plane) & 1 else edge - one
        return symbol, int(edge[0]), int(edge[1])

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before place ``end``, or in the whole sequence."""
        _, first, last = self._range(token, self.size if end is None else end)
        return last - first

    def occurrences(self, token: int) -> np.ndarray:
        """All places of a token, in order."""
        symbol, first, last = self._range(token, self.size)
        places = np.arange(first, last)
        for plane in range(self.planes - 1, -1, -1):
            bit = symbol >> (self.planes - 1 - plane) & 1
            places = self._select(plane, bit, places - (self.zeros[plane] if bit else 0))
        return places
