"""Backup audits and shared blocks against plain versions, on files made up for the tests."""

import os
import random

import pytest

from plinth.plans import backup


def plain_audit(files, size):
    side = [{p[len(f):]: c for p, c in files.items() if p.startswith(f)} for f in (backup.ORIGINALS, backup.COPIES)]
    out = set()
    for name in side[0].keys() | side[1].keys():
        one, two = side[0].get(name), side[1].get(name)
        status = "missing" if two is None else "extra" if one is None else "same" if one == two else "changed"
        bad = [one[i:i + size] for i in range(0, len(one or b""), size) if two is None or one[i:i + size] != two[i:i + size]]
        out.add((name, status, len(bad), sum(map(len, bad))))
    return out


def plain_relatives(files, size):
    sets = {p: {c[i:i + size] for i in range(0, len(c), size)} for p, c in files.items()}
    out = set()
    for path, own in sets.items():
        found = [(-sum(map(len, own & sets[o])), o.encode(), len(own & sets[o])) for o in files
                 if files[o] != files[path] and own & sets[o]]
        if found:
            less, related, blocks = min(found)
            out.add((path, len(files[path]), related.decode(), blocks, -less))
    return out


def made_up_files(count):
    draw = random.Random(count)
    parts = [bytes([i]) * 4 for i in range(3)] + [draw.randbytes(4) for _ in range(count)]
    files = {}
    for i in range(count):
        own = [parts[0]] * (i % 3 > 0) + draw.choices(parts, weights=[9, 5, 5] + [1] * count, k=draw.randrange(6))
        content = b"".join(own) + draw.choice([b"", b"", b"xy", b"\0"])
        files[f"{backup.ORIGINALS}é{i % 50}/{i}"] = content
        if i % 5:
            copy = content if i % 2 else content[:draw.randrange(len(content) + 1)] + draw.choice([b"", b"\0\0\0\0"])
            files[f"{backup.COPIES}é{i % 50}/{i if i % 7 else -i}"] = copy
    return files | {"/elsewhere/a": parts[0], f"{backup.ORIGINALS}empty": b""}


@pytest.mark.parametrize("count, common", [(60, 100), (60, 3), (120, 10), (1, 1)])
def test_small_files_equal_plain_versions(spark, scratch, count, common):
    files = made_up_files(count)
    df = spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary").repartition(3)
    got = [tuple(r) for r in backup.block_copies(df, 4, common).collect()]
    want = plain_relatives(files, 4)
    assert len(got) == len(want) and set(got) == want
    if common != 3:
        got = [tuple(r) for r in backup.backup_audit(df, f"{scratch}/again", 4).collect()]
        want = plain_audit(files, 4)
        assert len(got) == len(want) and set(got) == want
        assert spark.read.parquet(f"{scratch}/again").count() == sum(r[2] for r in want)


def test_stored_files_equal_plain_versions(spark, data_root):
    folder = os.path.join(data_root, "odd")
    files = {r.path: bytes(r.content) for r in spark.read.parquet(f"{folder}/backup_files.parquet").collect()}
    assert {tuple(r) for r in backup.backup_audit_job(spark, folder).collect()} == plain_audit(files, 8192)
    assert {tuple(r) for r in backup.block_copies_job(spark, folder).collect()} == plain_relatives(files, 8192)
