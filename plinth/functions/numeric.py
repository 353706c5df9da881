"""64-bit integer arithmetic that wraps on overflow instead of failing.

With ANSI mode on, a ``bigint`` overflow aborts the query; counters parsed
from dirty text can be large enough to overflow a difference. These helpers
compute exactly in ``decimal(38,0)`` and fold the result back into the
signed 64-bit range, two's-complement style.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _const(v: int) -> Column:
    return F.lit(str(v)).cast("decimal(38,0)")


def exact(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def wrap_long(d: Column) -> Column:
    """Fold an exact integer (decimal) into a signed 64-bit value."""
    two_64 = _const(2 ** 64)
    m = F.pmod(d, two_64)
    return F.when(m >= _const(2 ** 63), m - two_64).otherwise(m).cast("bigint")


def growth_expr(likes1: Column, dislikes1: Column, likes2: Column, dislikes2: Column) -> Column:
    """(dislikes2 - dislikes1) - (likes2 - likes1) in wrapping 64-bit arithmetic."""
    return wrap_long((exact(dislikes2) - exact(dislikes1)) - (exact(likes2) - exact(likes1)))


def diff_long(a: Column, b: Column) -> Column:
    """a - b in wrapping 64-bit arithmetic."""
    return wrap_long(exact(a) - exact(b))
