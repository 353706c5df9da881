"""Vector preparation and k-means against brute-force versions."""

import numpy as np

from plinth.operators.kmeans import kmeans
from plinth.plans import vectors as V
from plinth.sources.vectors import vector_rejects
from tests.conftest import lines_df


def test_prepare_and_rejects(spark):
    rows = ["1 2 3", "4 5", "-0.5 1e2 0", "6  7 8", "", " 1 2 3", "1 2 3 ", "1\t2 3", "inf 1 2",
            "NaN -Infinity +.5", "1,5 2 3", "x 1 2"]
    df = lines_df(spark, rows, "/v/a.txt")
    got = [(r["id"], r["features"]) for r in V.prepare_vectors(df, partitions=3).orderBy("id").collect()]
    assert got[:3] == [(0, [1.0, 2.0, 3.0]), (1, [-0.5, 100.0, 0.0]), (2, [1.0, 2.0, 3.0])]
    assert got[3][0] == 3 and np.isnan(got[3][1][0]) and got[3][1][1:] == [float("-inf"), 0.5]
    rej = {r["line"]: r["reason"] for r in vector_rejects(df).collect()}
    assert rej == {"4 5": "fields", "6  7 8": "fields", "": "fields", " 1 2 3": "fields",
                   "1\t2 3": "fields", "inf 1 2": "number", "1,5 2 3": "number", "x 1 2": "number"}


def test_dense_ids_follow_path_then_offset_without_gaps(spark):
    a = lines_df(spark, [f"{i} 0 0" for i in range(50)], "/v/b.txt")
    b = lines_df(spark, [f"{i} 1 1" for i in range(30)], "/v/a.txt")
    df = a.unionByName(b).repartition(7)
    got = V.prepare_vectors(df, partitions=5).orderBy("id").collect()
    assert [r["id"] for r in got] == list(range(80))
    assert [r["features"][1] for r in got] == [1.0] * 30 + [0.0] * 50
    assert [r["features"][0] for r in got[:30]] == [float(i) for i in range(30)]


def _brute_kmeans(x, centers, rounds=50):
    prev = None
    for _ in range(rounds):
        d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        new = centers.copy()
        for c in range(len(centers)):
            if (assign == c).any():
                new[c] = x[assign == c].mean(axis=0)
        centers = new
        if prev is not None and (prev == assign).all():
            break
        prev = assign
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1), np.sqrt(d.min(axis=1))


def test_kmeans_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    pts = np.concatenate([rng.normal(c, 0.5, size=(40, 3)) for c in ([0, 0, 0], [5, 5, 5], [-5, 3, 0])])
    rng.shuffle(pts)
    df = spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(pts)],
                               "id bigint, features array<double>")
    init = pts[:3].copy()
    result, _, _ = kmeans(df, init.tolist(), 50)
    got = {r["id"]: (r["cluster"], r["distance"]) for r in result.collect()}
    assign, dist = _brute_kmeans(pts, init.copy())
    assert all(got[i][0] == assign[i] for i in range(len(pts)))
    assert np.allclose([got[i][1] for i in range(len(pts))], dist)


def test_kmeans_of_coordinates_near_the_largest_double(spark):
    rows = [(0, [1.7e308, 0.0]), (1, [-1.7e308, 0.0]), (2, [1.5e308, 0.0]), (3, [-1.7e308, 0.0])]
    df = spark.createDataFrame(rows, "id bigint, features array<double>")
    result, centers, _ = kmeans(df, [rows[0][1], rows[1][1]])
    got = {r["id"]: (r["cluster"], r["distance"]) for r in result.collect()}
    assert [got[i][0] for i in range(4)] == [0, 1, 0, 1] and np.allclose(centers[0][0] / 1.6e308, 1)
    assert np.allclose([got[i][1] / 1e307 for i in range(4)], [1, 0, 1, 0])


def test_vector_kmeans_skips_non_finite(spark):
    rows = ["0 0 0", "NaN 0 0", "10 10 10", "0 1 0", "10 11 10", "Infinity 1 1", "5 5 5", "1 0 0",
            "9 9 9"]
    vecs = V.prepare_vectors(lines_df(spark, rows))
    out = V.vector_kmeans(vecs, k=2).collect()
    assert sorted(r["id"] for r in out) == [0, 2, 3, 4, 6, 7, 8]


def test_ml_vectors_and_raw_text(spark, scratch):
    import os
    from pyspark.ml.linalg import DenseVector
    from plinth.sources.vectors import read_vectors
    path = os.path.join(scratch, "v.txt")
    with open(path, "w") as f:
        f.write("1 2 3\nbad\n4 5 6\n")
    recs = read_vectors(spark, path).orderBy("offset").collect()
    assert [(r["offset"], r["features"]) for r in recs] == [(0, [1.0, 2.0, 3.0]), (10, [4.0, 5.0, 6.0])]
    out = V.prepare_vectors(lines_df(spark, ["1 2 3"]), ml_vectors=True).first()
    assert out["features"] == DenseVector([1.0, 2.0, 3.0])


def test_write_vectors_reports_count_and_round_trips(spark, scratch):
    vecs = V.prepare_vectors(lines_df(spark, ["1 2 3", "x", "4 5 6", "7 8 9"]))
    n = V.write_vectors(vecs, f"{scratch}/vectors")
    back = spark.read.parquet(f"{scratch}/vectors").orderBy("id").collect()
    assert n == 3 and [(r["id"], r["features"]) for r in back] == [
        (0, [1.0, 2.0, 3.0]), (1, [4.0, 5.0, 6.0]), (2, [7.0, 8.0, 9.0])]


def test_kmeans_stopped_by_round_limit_reports_last_assignment(spark):
    rng = np.random.default_rng(9)
    pts = rng.normal(0, 1, size=(60, 3))
    df = spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(pts)],
                               "id bigint, features array<double>")
    init = pts[:4].copy()
    centers = init.copy()
    for _ in range(2):
        assign = ((pts[:, None, :] - centers[None]) ** 2).sum(axis=2).argmin(axis=1)
        for c in range(4):
            if (assign == c).any():
                centers[c] = pts[assign == c].mean(axis=0)
    result, final, rounds = kmeans(df, init.tolist(), max_rounds=2)
    got = {r["id"]: (r["cluster"], r["distance"]) for r in result.collect()}
    assert rounds == 2 and np.allclose(final, centers)
    assert all(got[i][0] == assign[i] for i in range(60))
    assert np.allclose([got[i][1] for i in range(60)],
                       np.sqrt(((pts - centers[assign]) ** 2).sum(axis=1)))
