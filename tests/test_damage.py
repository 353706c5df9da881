"""Damaged stretches of text files against a plain search, on files made up for the tests."""

import os
import random

from pyspark.sql import functions as F

from plinth.operators.sequence import fill_forward
from plinth.plans.damage import damage_spans


def plain_span(data: bytes):
    """Best run of lines by trying all of them."""
    lines = data.split(b"\n")[:-1]
    sizes = [len(line.decode()) for line in lines]
    usual = 2 * (sum(sizes) // len(sizes))
    best = None
    for first in range(len(lines)):
        total = 0
        for last in range(first, len(lines)):
            total += sizes[last] - usual
            if best is None or total > best[0]:
                best = (total, first, last)
    total, first, last = best
    start = sum(len(line) + 1 for line in lines[:first])
    return first + 1, last + 1, start, sum(len(line) + 1 for line in lines[first:last + 1]), total


def test_spans_equal_a_plain_search(spark, scratch):
    # Made-up logs; some lines are far too long, as if their line breaks were lost.
    draw = random.Random(3)
    want = {}
    os.mkdir(f"{scratch}/logs")
    for i in range(12):
        lines = [draw.choice(["", "a\r", "é漢😀", "plain text"]) * draw.randrange(4) for _ in range(draw.choice([1, 5, 90]))]
        for _ in range(i % 4):
            lines[draw.randrange(len(lines))] = "\x00" * draw.randrange(20, 900)
        data = "".join(line + "\n" for line in lines).encode()
        with open(f"{scratch}/logs/{i}.log", "wb") as f:
            f.write(data)
        want[f"{i}.log"] = plain_span(data)
    for split in (64, 700, None):
        profile = f"{scratch}/profile-{split}"
        got = {os.path.basename(r.path): tuple(r)[1:] for r in damage_spans(spark, f"{scratch}/logs", profile, split).collect()}
        assert got == want
        ranges = spark.read.parquet(profile)
        assert ranges.agg(F.sum("bytes")).first()[0] == sum(os.path.getsize(f"{scratch}/logs/{name}") for name in want)
    assert ranges.count() == len(want) and spark.read.parquet(f"{scratch}/profile-64").count() > 2 * len(want)


def test_fill_forward_across_partitions(spark):
    draw = random.Random(5)
    rows = [(key, at, draw.choice([None, None, None, at]), draw.choice([None] * 9 + [str(at)]))
            for key in ("a", "b", "b" * 9, None) for at in range(1 if key == "a" else 40)]
    want, last = set(), {}
    for key, at, one, two in rows:
        seen = last.get(key, (None, None))
        last[key] = (seen[0] if one is None else one, seen[1] if two is None else two)
        want.add((key, at, *last[key]))
    df = spark.createDataFrame(rows, "key string, at int, one int, two string").repartition(3)
    for partitions in (None, 1, 25):
        got = [tuple(r) for r in fill_forward(df, ["key"], ["at"], ["one", "two"], partitions).collect()]
        assert len(got) == len(rows) and set(got) == want
