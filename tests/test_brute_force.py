"""Queries without expected-result SQL, checked against plain Python versions
on the smallest data folder."""

import hashlib
import os
import zlib

import numpy as np
import pyarrow.parquet as pq

from plinth.functions.checksum import chunk_crcs
from plinth.plans import integrity, trending, vectors


def _blobs(small_dir):
    t = pq.read_table(os.path.join(small_dir, "blob_files.parquet"), columns=["path", "content"])
    return list(zip(t.column("path").to_pylist(), t.column("content").to_pylist()))


def _checksum(data, bytes_per_crc, crcs_per_block, crc):
    crcs = [crc(data[i:i + bytes_per_crc]).to_bytes(4, "big") for i in range(0, len(data), bytes_per_crc)]
    blocks = [b"".join(crcs[i:i + crcs_per_block]) for i in range(0, len(crcs), crcs_per_block)]
    digests = b"".join(hashlib.md5(b).digest() for b in blocks)
    size = 32
    while size < len(digests):
        size *= 2
    return len(blocks), hashlib.md5(digests.ljust(size, b"\0")).hexdigest()


def _crc32c(chunk):
    return int.from_bytes(chunk_crcs(chunk, len(chunk)), "big")


def test_file_checksums_on_stored_files(spark, small_dir):
    files = _blobs(small_dir)
    for job, crc in ((integrity.file_checksums_job, _crc32c), (integrity.file_checksums_crc32_job, zlib.crc32)):
        got = {r["path"]: (r["length"], r["blocks"], r["checksum"]) for r in job(spark, small_dir).collect()}
        assert got == {p: (len(c), *_checksum(c, 512, 262144, crc)) for p, c in files}


def test_block_digests_on_stored_files(spark, small_dir):
    want = {}
    for path, content in _blobs(small_dir):
        for b, start in enumerate(range(0, len(content), 8192)):
            block = content[start:start + 8192]
            crcs = b"".join(_crc32c(block[i:i + 512]).to_bytes(4, "big") for i in range(0, len(block), 512))
            want[(path, b)] = (start, len(block), hashlib.md5(crcs).hexdigest())
    got = {(r["path"], r["block"]): (r["block_start"], r["block_bytes"], r["digest"])
           for r in integrity.block_digests_job(spark, small_dir).collect()}
    assert got == want


def test_vector_kmeans_on_prepared_vectors(spark, small_dir):
    prepared = sorted(vectors.prepare_vectors_job(spark, small_dir).collect(), key=lambda r: r["id"])
    finite = [(r["id"], r["features"]) for r in prepared if all(np.isfinite(r["features"]))]
    ids = np.array([i for i, _ in finite])
    x = np.array([f for _, f in finite])
    centers = x[:5].copy()
    prev = None
    for _ in range(50):
        assign = ((x[:, None, :] - centers[None]) ** 2).sum(axis=2).argmin(axis=1)
        for c in range(5):
            if (assign == c).any():
                centers[c] = x[assign == c].mean(axis=0)
        if prev is not None and (prev == assign).all():
            break
        prev = assign
    d = ((x[:, None, :] - centers[None]) ** 2).sum(axis=2)
    got = {r["id"]: (r["cluster"], r["distance"]) for r in vectors.vector_kmeans_job(spark, small_dir).collect()}
    assert set(got) == set(ids.tolist())
    agree = np.mean([got[i][0] == a for i, a in zip(ids.tolist(), d.argmin(axis=1))])
    assert agree == 1.0
    assert np.allclose([got[i][1] for i in ids.tolist()], np.sqrt(d.min(axis=1)))


def test_typed_job_ranks_like_the_top10(spark, small_dir):
    typed = trending.controversial_trend_typed_job(spark, small_dir).orderBy("rank").collect()
    top = trending.controversial_top10_job(spark, small_dir).orderBy("rank").collect()
    assert [(r["video_id"], r["category"], r["country"], r["growth"]) for r in typed] == \
        [(r["video_id"], r["category"], r["country"], r["growth"]) for r in top]
    assert all(r["growth"] == r["dislikes_change"] - r["likes_change"] for r in typed)
