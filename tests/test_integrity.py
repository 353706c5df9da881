"""Damaged-region location and block checksums against brute-force versions."""

import hashlib
import os
import random
import zlib

import pytest

from plinth.functions.checksum import CRC32C_POLY, chunk_crcs
from plinth.plans import integrity as I
from plinth.sources.blobs import file_block_digests
from tests.conftest import lines_df


def damaged_file_lines():
    # Made-up log file for the test: the NUL run stands in for a region
    # that lost its line breaks.
    return ["abcdefghi"] * 12 + ["\x00" * 249] + ["abcdefghi"] * 13


def test_split_profile_damaged_file(spark):
    df = lines_df(spark, damaged_file_lines(), "/logs/a/app.log")
    got = sorted((r["start"], r["length"], r["lines"], r["chars"], r["avg_len"])
                 for r in I.split_profile(df, 100).collect())
    assert got == [(0, 100, 11, 99, 9), (100, 100, 2, 258, 129), (300, 100, 4, 36, 9), (400, 100, 9, 81, 9)]
    s = I.suspect_splits(I.split_profile(df, 100)).first()
    assert (s["name"], s["start"], s["length"], s["max_avg_len"], s["min_avg_len"]) == ("app.log", 100, 100, 129, 9)


def test_same_base_name_in_two_folders_stays_apart(spark):
    a = lines_df(spark, ["x" * 10] * 3, "/a/app.log")
    b = lines_df(spark, ["y" * 50] * 3, "/b/app.log")
    rows = I.suspect_splits(I.split_profile(a.unionByName(b), 16384)).collect()
    assert sorted((r["path"], r["max_avg_len"]) for r in rows) == [("/a/app.log", 10), ("/b/app.log", 50)]


def test_split_profile_brute_force(spark):
    rnd = random.Random(3)
    lines = ["".join(rnd.choice("ab😀é中 ") for _ in range(rnd.randint(0, 60))) for _ in range(400)]
    lines[150] = "\x00" * 3000
    S = 512
    df = lines_df(spark, lines, "/f")
    got = {(r["start"]): (r["length"], r["lines"], r["chars"], r["avg_len"]) for r in I.split_profile(df, S).collect()}
    offs, o = [], 0
    for line in lines:
        offs.append(o)
        o += len(line.encode()) + 1
    size = o
    want = {}
    for off, line in zip(offs, lines):
        start = S * (max(off - 1, 0) // S)
        n, c = want.get(start, (0, 0))
        want[start] = (n + 1, c + len(line))
    want = {s: (min(S, size - s), n, c, c // n) for s, (n, c) in want.items()}
    assert got == want
    longest = I.longest_line_per_file(df).first()
    assert (longest["lines"], longest["bytes"], longest["longest_offset"], longest["longest_chars"]) == (
        400, size, offs[150], 3000)


def _brute_force_checksum(data, bytes_per_crc, crcs_per_block, crc):
    crcs = [crc(data[i:i + bytes_per_crc]).to_bytes(4, "big") for i in range(0, len(data), bytes_per_crc)]
    digests = b"".join(hashlib.md5(b"".join(crcs[i:i + crcs_per_block])).digest()
                       for i in range(0, len(crcs), crcs_per_block))
    size = 32
    while size < len(digests):
        size *= 2
    return len(crcs[::crcs_per_block]), hashlib.md5(digests.ljust(size, b"\0")).hexdigest()


def _crc32c(b):
    return int.from_bytes(chunk_crcs(b, max(len(b), 1), CRC32C_POLY) or b"\0\0\0\0", "big") if b else 0


def test_crc32c_kernel_known_value():
    assert chunk_crcs(b"123456789", 512).hex() == "e3069283"
    # Cross-check the batch kernel with a plain bitwise CRC-32C.
    def bitwise(data):
        crc = 0xFFFFFFFF
        for byte in data:
            crc ^= byte
            for _ in range(8):
                crc = (crc >> 1) ^ (CRC32C_POLY if crc & 1 else 0)
        return crc ^ 0xFFFFFFFF
    data = os.urandom(1500)
    want = b"".join(bitwise(data[i:i + 512]).to_bytes(4, "big") for i in range(0, 1500, 512))
    assert chunk_crcs(data, 512) == want


KNOWN_DIGESTS = [
    (b"", 512, 134217728, "70bc8f4b72a86921468bf8e8441dce51", "70bc8f4b72a86921468bf8e8441dce51"),
    (b"123456789", 512, 134217728, "e4c69cad4c112c69593dc389c4c6cdf6", "2faa18fc1637e6b4bad7e0e91b200a4d"),
    (b"123456789", 2, 2, "661d89fdb82c4cf5595e2d5137569775", "550ea8ce09d6ec80d0dcb7d0fe3b1fad"),
]


@pytest.mark.parametrize("content,bpc,cpb,want32,want32c", KNOWN_DIGESTS)
def test_checksum_known_digests(spark, content, bpc, cpb, want32, want32c):
    df = spark.createDataFrame([("/f", bytearray(content))], "path string, content binary")
    assert I.file_checksums(df, bpc, cpb, "crc32").first()["checksum"] == want32
    assert I.file_checksums(df, bpc, cpb, "crc32c").first()["checksum"] == want32c


def test_checksums_brute_force_at_boundaries(spark):
    sizes = [0, 1, 511, 512, 513, 1024, 8191, 8192, 8193, 16384, 40000]
    rows = [(f"/b/{n}", bytearray(os.urandom(n))) for n in sizes]
    rows.append(("/b/copy", rows[-1][1]))
    df = spark.createDataFrame(rows, "path string, content binary")
    for crc_name, crc in (("crc32", zlib.crc32), ("crc32c", lambda b: int.from_bytes(chunk_crcs(b, len(b)), "big"))):
        got = {r["path"]: (r["length"], r["blocks"], r["checksum"])
               for r in I.file_checksums(df, 512, 16, crc_name).collect()}
        for path, data in rows:
            blocks, digest = _brute_force_checksum(bytes(data), 512, 16, crc)
            assert got[path] == (len(data), blocks, digest), (crc_name, path)
    digests = I.block_digests(df, 512, 16, "crc32c").collect()
    assert {r["path"] for r in digests} == {p for p, d in rows if len(d)}
    r = [d for d in digests if d["path"] == "/b/8193"]
    assert sorted((d["block"], d["block_start"], d["block_bytes"]) for d in r) == [(0, 0, 8192), (1, 8192, 1)]


def test_ranged_file_reads_match_in_memory_blocks(spark, scratch):
    data = os.urandom(20000)
    path = os.path.join(scratch, "blob.bin")
    with open(path, "wb") as f:
        f.write(data)
    files = spark.createDataFrame([(path, len(data))], "path string, length bigint")
    blocks = file_block_digests(files, 8192)
    got = I.checksums_from_digests(blocks).first()["checksum"]
    mem = spark.createDataFrame([(path, bytearray(data))], "path string, content binary")
    assert got == I.file_checksums(mem, 512, 16).first()["checksum"]


def test_duplicate_files(spark):
    a, b = bytearray(b"same bytes"), bytearray(b"other")
    df = spark.createDataFrame([("/z", a), ("/a", a), ("/m", b), ("/e1", bytearray()), ("/e2", bytearray()),
                                ("/u", bytearray(b"unique"))], "path string, content binary")
    got = {r["path"]: (r["length"], r["copies"], r["original"]) for r in I.duplicate_files(df).collect()}
    assert got == {"/z": (10, 2, "/a"), "/a": (10, 2, "/a"), "/e1": (0, 2, "/e1"), "/e2": (0, 2, "/e1")}


def test_files_with_equal_keys_are_compared_by_their_bytes(spark):
    rows = [("/a", b"xy"), ("/b", b"xy"), ("/c", b"zz"), ("/d", b"one"), ("/e", b"one")]
    df = spark.createDataFrame([(p, bytearray(c), len(c)) for p, c in rows], "path string, content binary, length int")
    got = {(r["path"], r["copies"], r["original"]) for r in I.equal_files(df, ["length"]).collect()}
    assert got == {("/a", 2, "/a"), ("/b", 2, "/a"), ("/d", 2, "/d"), ("/e", 2, "/d")}


def test_split_profile_from_real_file_splits(spark, scratch):
    path = os.path.join(scratch, "damaged.log")
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in damaged_file_lines()))
    got = sorted((r["start"], r["length"], r["lines"], r["chars"], r["avg_len"])
                 for r in I.split_profile_of_files(spark, path, 100).collect())
    assert got == [(0, 100, 11, 99, 9), (100, 100, 2, 258, 129), (300, 100, 4, 36, 9), (400, 100, 9, 81, 9)]


def test_checksums_of_files_on_disk_include_empty_files(spark, scratch):
    root = os.path.join(scratch, "files")
    os.makedirs(os.path.join(root, "sub"))
    contents = {"empty.bin": b"", "sub/one.bin": os.urandom(700), "big.bin": os.urandom(9000)}
    for name, data in contents.items():
        with open(os.path.join(root, name), "wb") as f:
            f.write(data)
    got = {os.path.relpath(r["path"], root): (r["length"], r["blocks"], r["checksum"])
           for r in I.file_checksums_of_files(spark, root, 512, 4).collect()}
    for name, data in contents.items():
        blocks, digest = _brute_force_checksum(data, 512, 4, lambda b: int.from_bytes(chunk_crcs(b, len(b)), "big"))
        assert got[name] == (len(data), blocks, digest)


def test_text_lines_offsets_across_many_splits(spark, scratch):
    from plinth.sources.lines import read_text_lines
    rnd = random.Random(11)
    files = {}
    for name in ("a.log", "b.log"):
        lines = ["".join(rnd.choice("xyz é中😀") for _ in range(rnd.randint(0, 90))) for _ in range(300)]
        lines[40] = "\x00" * 2500  # made-up damaged region longer than several splits
        files[name] = lines
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))
    got = {(os.path.basename(r["path"]), r["offset"]): r["line"]
           for r in read_text_lines(spark, scratch, split_bytes=700).collect()}
    want = {}
    for name, lines in files.items():
        o = 0
        for line in lines:
            want[(name, o)] = line
            o += len(line.encode("utf-8")) + 1
    assert got == want
