"""Nearest neighbours against a comparison of all pairs, on small vectors made up for the tests."""

import collections

import numpy as np
import pytest

from plinth.operators.neighbours import Cells, nearest


def _check(spark, points, k, cell):
    frame = spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(points)],
                                  "id bigint, features array<double>")
    got = collections.defaultdict(dict)
    for r in nearest(frame, k, cell).collect():
        assert r["rank"] not in got[r["id"]]
        got[r["id"]][r["rank"]] = (r["neighbour"], r["distance"])
    n = min(k, len(points) - 1)
    assert len(got) == (len(points) if n else 0)
    points = np.asarray(points, float)
    for i, ranks in got.items():
        far = np.zeros(len(points))
        for axis in range(points.shape[1]):
            far = np.hypot(far, points[i, axis] - points[:, axis])
        chosen = [ranks[r][0] for r in range(1, n + 1)]
        assert len(ranks) == n == len(set(chosen)) and i not in chosen
        assert [ranks[r][1] for r in range(1, n + 1)] == pytest.approx(list(far[chosen]), rel=1e-12, abs=0)
        assert list(far[chosen]) == pytest.approx(sorted(np.delete(far, i))[:n], rel=1e-12, abs=0)


def test_clusters_copies_and_outliers(spark):
    draw = np.random.default_rng(3)
    points = np.concatenate([draw.normal(c, 1, (120, 3)) for c in (0, 8, 40)]
                            + [np.full((150, 3), 2.5), np.repeat(draw.normal(0, 1, (20, 3)), 3, axis=0),
                               [[1e4, 0, 0], [-3e5, 7, 1], [1e200, 0, 0], [1e200, 1e190, 0], [1e-200, 0, 0], [0, 0, 0]]])
    _check(spark, draw.permutation(points), 5, 20)


def test_equal_distances_on_a_plane(spark):
    _check(spark, [(0, y, z) for y in range(15) for z in range(15)], 4, 10)


@pytest.mark.parametrize("points", [[(1, 2, 3)], [(1, 2, 3)] * 3, [(0, 0, 0), (0, 0, 1), (0, 5, 0)]])
def test_fewer_vectors_than_neighbours(spark, points):
    _check(spark, points, 5, 500)


def test_no_vectors(spark):
    assert nearest(spark.createDataFrame([], "id bigint, features array<double>"), 5).count() == 0


def test_cells_cut_equal_values_apart():
    places = np.array([[0.0, 1], [0, 1], [0, 2], [0, 2], [0, 2], [0, 2]])
    cell = Cells(places, 1).of(places)
    assert len(set(cell[:2])) == len(set(cell[2:])) == 1 and cell[0] != cell[2]
