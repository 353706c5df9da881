"""Result comparison for tests: order-free, with a float tolerance.

Floating-point sums depend on the order rows are added in, which a
distributed plan does not fix, so doubles compare with a relative tolerance.
"""

from __future__ import annotations

import math


def _key(v):
    if isinstance(v, float):
        return ("f", "NaN" if math.isnan(v) else round(v, 3))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_key(x) for x in v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    return ("v", repr(v))


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (bytes, bytearray, memoryview)) or isinstance(b, (bytes, bytearray, memoryview)):
        return bytes(a) == bytes(b)
    return a == b


def same_rows(got, want, rel: float = 1e-9) -> bool:
    """True when both row lists hold the same rows, in any order."""
    if len(got) != len(want):
        return False
    a = sorted((tuple(r) for r in got), key=lambda r: tuple(_key(x) for x in r))
    b = sorted((tuple(r) for r in want), key=lambda r: tuple(_key(x) for x in r))
    return all(len(x) == len(y) and all(_same(p, q, rel) for p, q in zip(x, y)) for x, y in zip(a, b))
