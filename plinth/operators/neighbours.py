"""Exact nearest neighbours among all vectors of a table.

Space is cut into cells with about equally many places by a tree of median
cuts, fitted on a bounded sample. Every place is compared with its own cell
first. The distance of its last neighbour found there is a radius beyond which
nothing is needed, so only the other cells that this radius reaches are
searched as well. The sample decides how even the cells are, never the result.

Copies of a vector share one place, which keeps only as many ids as can be
neighbours. So a vector that fills a third of the table is searched once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plinth.session import work_path

#: Places per cell, and the most cuts on the way to a cell: beyond 2 ** 17 cells, cells get larger.
CELL, DEPTH = 500, 17
#: Sampled places per cell.
SAMPLE = 16
#: Distances that a task holds at a time.
BLOCK = 1 << 20
#: A vector with more than one in so many rows is frequent; there are fewer such vectors than this.
FREQUENT = 1000

_FOUND = "array<struct<distance: double, neighbour: bigint>>"


class Cells:
    """A tree of cuts; cell numbers run from 0 to 2 ** depth - 1."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.axis = np.zeros(2 ** depth - 1, np.int64)
        self.cut = np.full(2 ** depth - 1, np.inf)
        parts = [sample]
        for node in range(len(self.cut)):
            part, parts[node] = parts[node], None
            low, high = part, part[:0]
            if len(part) > 1:
                # Halves first: the width of very large values must not overflow.
                axis = int(np.argmax(part.max(axis=0) / 2 - part.min(axis=0) / 2))
                values = np.sort(part[:, axis])
                cut = values[(len(values) - 1) // 2]
                if cut == values[-1]:
                    cut = values[max(0, np.searchsorted(values, cut) - 1)]
                if cut < values[-1]:
                    self.axis[node], self.cut[node] = axis, cut
                    below = part[:, axis] <= cut
                    low, high = part[below], part[~below]
            parts += [low, high]

    def of(self, places: np.ndarray) -> np.ndarray:
        """The cell of each place."""
        node, row = np.zeros(len(places), np.int64), np.arange(len(places))
        for _ in range(self.depth):
            node = 2 * node + 1 + (places[row, self.axis[node]] > self.cut[node])
        return node - len(self.cut)

    def reached(self, places: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (row, cell) for which the cell may hold something within ``radius`` of the place."""
        radius = radius * (1 + 1e-12)  # distances are rounded
        row, node = np.arange(len(places)), np.zeros(len(places), np.int64)
        for _ in range(self.depth):
            beyond = places[row, self.axis[node]] - self.cut[node]
            low, high = beyond <= radius[row], -beyond <= radius[row]
            row, node = np.concatenate([row[low], row[high]]), np.concatenate([2 * node[low] + 1, 2 * node[high] + 2])
        return row, node - len(self.cut)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search(places: np.ndarray, cell: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distances and ids of the ``n`` nearest vectors of a cell, or of all if it has fewer, for each place."""
    ids = cell.column("ids").combine_chunks()
    points = np.repeat(_matrix(cell.column("features")), ids.value_lengths().to_numpy(), axis=0)
    ids = ids.flatten().to_numpy()
    n = min(n, len(ids))
    distances, found = np.empty((len(places), n)), np.empty((len(places), n), np.int64)
    step = max(1, BLOCK // len(ids))
    for at in range(0, len(places), step):
        part = places[at:at + step]
        far = np.zeros((len(part), len(ids)))
        for axis in range(points.shape[1]):
            np.hypot(far, part[:, axis, None] - points[None, :, axis], out=far)
        best = np.argpartition(far, n - 1, axis=1)[:, :n]
        distances[at:at + step], found[at:at + step] = np.take_along_axis(far, best, axis=1), ids[best]
    return distances, found


def _lists(distances: np.ndarray, found: np.ndarray) -> pa.Array:
    pairs = pa.StructArray.from_arrays([pa.array(distances.ravel()), pa.array(found.ravel())], ["distance", "neighbour"])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pairs)


def nearest(vectors: DataFrame, k: int, cell: int = CELL) -> DataFrame:
    """The ``k`` nearest other vectors of every vector: id, rank (from 1), neighbour, distance.

    ``vectors`` has unique ids and ``features``, finite doubles, equally many
    in each row. Copies are neighbours at distance 0. Of vectors at equal
    distance any may be taken. With fewer than ``k`` others all are listed; a
    table of one vector or none gives no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("id", "features")
    copies = Window.partitionBy("features").orderBy("id")
    folder = work_path(spark, "neighbours")
    # The limit on the row number also holds before the shuffle, so a frequent vector sends few rows.
    (vectors.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
     .groupBy("features").agg(F.collect_list("id").alias("ids")).write.parquet(f"{folder}/places"))
    places = spark.read.parquet(f"{folder}/places")

    count = places.count()
    depth = min(DEPTH, max(0, int(np.ceil(np.log2(max(1, count) / cell)))))
    share = min(1.0, SAMPLE * 2 ** depth / max(1, count))
    sample = places.where(F.pmod(F.xxhash64("features"), F.lit(1 << 30)) < int(share * (1 << 30))).select("features")
    cells = Cells(_matrix(sample.toArrow().column("features")) if count else np.zeros((0, 1)), depth)

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("cell", pa.array(cells.of(_matrix(batch.column("features")))))

    def own(table: pa.Table) -> pa.Table:
        here = _matrix(table.column("features"))
        distances, found = _search(here, table, k + 1)
        radius = distances.max(axis=1) if found.shape[1] > k else np.full(len(here), np.inf)
        row, reached = cells.reached(here, radius)
        other = reached != table.column("cell")[0].as_py()
        row, reached = row[other], reached[other]
        order = np.argsort(row, kind="stable")
        edges = pa.array(np.searchsorted(row[order], np.arange(len(here) + 1)), pa.int32())
        return pa.table({"features": table.column("features"), "found": _lists(distances, found),
                         "others": pa.ListArray.from_arrays(edges, pa.array(reached[order]))})

    def visit(visitors: pa.Table, table: pa.Table) -> pa.Table:
        if not visitors.num_rows or not table.num_rows:
            return pa.table({"features": visitors.column("features")[:0], "found": _lists(np.zeros((0, 1)), np.zeros((0, 1), np.int64))})
        return pa.table({"features": visitors.column("features"),
                         "found": _lists(*_search(_matrix(visitors.column("features")), table, k + 1))})

    placed = places.mapInArrow(place, "features array<double>, ids array<bigint>, cell bigint")
    (placed.groupBy("cell").applyInArrow(own, f"features array<double>, found {_FOUND}, others array<bigint>")
     .write.parquet(f"{folder}/own"))
    first = spark.read.parquet(f"{folder}/own")
    visitors = first.select("features", F.explode("others").alias("cell"))
    second = visitors.groupBy("cell").cogroup(placed.groupBy("cell")).applyInArrow(visit, f"features array<double>, found {_FOUND}")
    found = (first.select("features", "found").unionByName(second).groupBy("features")
             .agg(F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k + 1).alias("found")))

    # Frequent vectors have copies enough; their few places are sent to every task instead of their rows to one.
    total = vectors.count()
    frequent = (vectors.groupBy("features").count().where((F.col("count") > k) & (F.col("count") > total / FREQUENT))
                .join(places, "features").select("features", F.transform("ids", lambda i: F.struct(
                    F.lit(0.0).alias("distance"), i.alias("neighbour"))).alias("copies")))
    marked = vectors.join(F.broadcast(frequent), "features", "left")
    rows = (marked.where("copies is null").select("id", "features").join(found, "features").select("id", "found")
            .unionByName(marked.where("copies is not null").select("id", F.col("copies").alias("found"))))
    others = F.slice(F.filter("found", lambda f: f["neighbour"] != F.col("id")), 1, k)
    return (rows.select("id", F.posexplode(others).alias("at", "near"))
            .select("id", (F.col("at") + 1).alias("rank"), "near.neighbour", "near.distance"))
