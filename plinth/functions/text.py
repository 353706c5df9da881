"""Field splitting and strict value parsing for unquoted delimited lines.

Lines are cut at every separator with no quoting, and empty fields at the end
of a line are dropped, the way ``String.split`` behaves on the JVM. Spark's
``split`` keeps trailing empty fields, so the trailing separators are removed
first. Value parsers are strict: a field that is not exactly of the expected
form becomes null instead of being coerced (``try_cast`` alone would accept
``' 12 '``, ``inf`` or ``+12`` where the formats do not allow them).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number: optional sign, digits with an optional fraction (or a point
# and digits), optional exponent.
DECIMAL_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# The two special values, with an optional sign.
SPECIAL_NUMBER = r"[+-]?(NaN|Infinity)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing(line, sep: str = ",") -> Column:
    """The line without the separators at its very end (a character trim, no regex)."""
    return F.rtrim(_col(line), F.lit(sep))


def split_fields(line, sep: str = ",") -> Column:
    """Array of fields: cut at every ``sep``, trailing empty fields dropped."""
    return F.split(strip_trailing(line, sep), re.escape(sep))


def field_count(line, sep: str = ",") -> Column:
    """Number of fields that remain: 0 for a line of only separators, 1 (an empty one) for an empty line."""
    stripped = strip_trailing(line, sep)
    return F.when((stripped == "") & (_col(line) != ""), F.lit(0)).otherwise(
        F.size(F.split(stripped, re.escape(sep))))


def with_fields(lines, sep: str = ",", line: str = "line"):
    """Add ``fields`` (the split line) and ``n_fields`` (its count as in :func:`field_count`).

    The split is produced by a generator (``explode`` of a one-element
    array), so it is computed once per line: filters on the fields cannot be
    pushed beneath it and re-evaluate the split in every condition.
    """
    t = lines.withColumn("fields", F.explode(F.array(split_fields(line, sep))))
    separators = (F.size("fields") == 1) & (F.get("fields", 0) == "") & (F.col(line) != "")
    return t.withColumn("n_fields", F.when(separators, F.lit(0)).otherwise(F.size("fields")))


def field(fields, i: int) -> Column:
    """Field ``i`` (0-based) of a split array, null past the end."""
    return F.get(_col(fields), i)


def is_number(c, spaces: bool = False) -> Column:
    """True when ``c`` is a decimal number or NaN/Infinity (with optional sign).

    With ``spaces`` the value may be surrounded by space characters.
    """
    pad = " *" if spaces else ""
    pattern = rf"\A{pad}({DECIMAL_NUMBER}|{SPECIAL_NUMBER}){pad}\z"
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def parse_number(c, spaces: bool = False) -> Column:
    """The double value of a field accepted by :func:`is_number`, else null."""
    v = F.trim(_col(c), F.lit(" ")) if spaces else _col(c)
    unsigned = F.regexp_replace(v, r"^[+-]", "")
    negative = v.startswith("-")
    special = (F.when(unsigned == "NaN", F.lit(float("nan")))
               .when(unsigned == "Infinity",
                     F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf")))))
    return F.when(is_number(c, spaces), F.coalesce(special, v.try_cast("double")))


def parse_integer(c, dtype: str = "bigint", plus_sign: bool = False) -> Column:
    """Integer of optional sign and decimal digits, null when malformed or out of range."""
    sign = "[+-]?" if plus_sign else "-?"
    return F.when(_col(c).rlike(rf"\A{sign}[0-9]+\z"), _col(c).try_cast(dtype))


def parse_flag(c) -> Column:
    """``true``/``false`` in any letter case, else null."""
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def parse_day_first_date(c) -> Column:
    """Date written ``yy.dd.MM`` (year 20yy, day, month; one or two digits each).

    Impossible calendar dates are null.
    """
    return F.when(_col(c).rlike(r"^[0-9]{2}\.[0-9]{1,2}\.[0-9]{1,2}\z"),
                  F.try_to_date(_col(c), "yy.d.M"))


def char_count(c) -> Column:
    """Number of Unicode code points."""
    return F.char_length(_col(c)).cast("bigint")


def byte_count(c) -> Column:
    """UTF-8 byte length."""
    return F.octet_length(_col(c)).cast("bigint")
