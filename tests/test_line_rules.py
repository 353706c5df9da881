"""Field rules at the edges: line terminators and keys far beyond the stored ones."""

from pyspark.sql import functions as F

from plinth.functions.keys import sequential_key, sequential_key_text, sequential_number
from plinth.functions.text import is_number, parse_day_first_date, parse_integer


def test_a_trailing_line_terminator_is_not_part_of_a_value(spark):
    row = spark.createDataFrame([("3\r", "3\n", "18.01.02\r")], "a string, b string, d string").select(
        is_number("a"), is_number("b"), parse_integer("a"), parse_integer("b"), parse_day_first_date("d")).first()
    assert tuple(row) == (False, False, None, None, None)


def test_sequential_keys_beyond_the_first_256_characters(spark):
    numbers = [0, 6_249_999, 6_250_000, 62_250_000]
    keys = spark.createDataFrame([(n,) for n in numbers], "i long").select("i", sequential_key(F.col("i")).alias("key"))
    rows = keys.select("i", "key", sequential_number(F.col("key")).alias("back")).collect()
    assert [r["key"] for r in rows] == [sequential_key_text(n) for n in numbers]
    assert [r["back"] for r in rows] == numbers
    assert spark.range(1).select(sequential_number(F.lit("A62250001"))).first()[0] is None
