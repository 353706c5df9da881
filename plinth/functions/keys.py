"""Row-key expressions for the keyed sensor table and the sequential-key table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sensor data names and the metric codes stored in row keys; any other name
# is stored unchanged.
METRIC_CODES = {
    "温度": "TEM",  # temperature
    "湿度": "HUM",  # humidity
    "照度": "LIG",  # illuminance
    "电量": "ELC",  # battery charge
}

# Sequential keys: number i maps to the letter with code 65 + i div 250000
# (skipping 'Z' and the punctuation after it by adding 7 from code 90 on)
# followed by i + 1 zero-padded to 8 digits.
SEQ_KEYS_PER_LETTER = 250000
SEQ_LETTER_BASE = 65
SEQ_LETTER_SKIP_FROM = 90
SEQ_LETTER_SKIP = 7
SEQ_DIGITS = 8
# Keys end where their letter would be past the last character; surrogates (D800-DFFF) are no characters.
SEQ_LETTER_END = 0x110000


def metric_code(data_name: Column) -> Column:
    """Metric code for a data name; unknown names pass through."""
    mapping = F.create_map(*[F.lit(x) for kv in METRIC_CODES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, data_name), data_name)


def padded_id(id_col: Column, width: int = 7) -> Column:
    """Zero-padded decimal id; longer ids are unchanged (no truncation)."""
    return F.format_string(f"%0{width}d", id_col)


def sensor_row_key(id_col: Column, metric: Column, time_text: Column) -> Column:
    """``id#metric#time``: the composite key of a sensor reading."""
    return F.concat_ws("#", padded_id(id_col), metric, time_text)


def sequential_letter_code(i: Column) -> Column:
    code = F.lit(SEQ_LETTER_BASE) + F.floor(i / SEQ_KEYS_PER_LETTER).cast("bigint")
    return F.when(code >= SEQ_LETTER_SKIP_FROM, code + SEQ_LETTER_SKIP).otherwise(code)


def sequential_key(i: Column) -> Column:
    """Key of sequential number ``i`` (from 0), e.g. 0 -> A00000001."""
    # (chr() wraps at 256, so the character is decoded from its UTF-32 bytes.)
    code = F.lpad(F.hex(sequential_letter_code(i).cast("bigint")), 8, "0")
    return F.concat(F.decode(F.unhex(code), "UTF-32"),
                    F.format_string(f"%0{SEQ_DIGITS}d", (i + 1).cast("bigint")))


def sequential_number(key: Column) -> Column:
    """Inverse of :func:`sequential_key`: the number i, or null when ``key``
    is not exactly the key of any i."""
    digits = F.substr(key, F.lit(2))
    end = (SEQ_LETTER_END - SEQ_LETTER_BASE - SEQ_LETTER_SKIP) * SEQ_KEYS_PER_LETTER
    i = F.when(digits.rlike(f"^[0-9]{{{SEQ_DIGITS},}}\\z"), digits.try_cast("bigint") - 1)
    i = F.when((i >= 0) & (i < end) & ~sequential_letter_code(i).between(0xD800, 0xDFFF), i)
    return F.when(sequential_key(i) == key, i)


def sequential_key_text(i: int) -> str:
    """Python form of :func:`sequential_key`, for literal bounds."""
    code = SEQ_LETTER_BASE + i // SEQ_KEYS_PER_LETTER
    if code >= SEQ_LETTER_SKIP_FROM:
        code += SEQ_LETTER_SKIP
    return f"{chr(code)}{i + 1:0{SEQ_DIGITS}d}"
