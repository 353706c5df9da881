"""Lloyd's k-means over an array column, with caller-chosen initial centers.

Each round is one distributed pass: every vector is assigned to its nearest
center (the k centers travel inside the expression, k is small and fixed),
and per-cluster sums and counts are aggregated partially on each task, so
only k rows per task are shuffled. The same pass also assigns with the
previous centers to count changed assignments, the stopping rule.
"""

from __future__ import annotations

from math import frexp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Squares of coordinates below two to this power can be summed without overflow.
SAFE_EXPONENT = 480


def _dists_sql(features: str, centers: list[list[float]]) -> str:
    """SQL text of the array of squared distances to each center (exact double literals)."""
    def dist(center):
        return " + ".join(f"pow(`{features}`[{j}] - ({float(v)!r}D), 2)" for j, v in enumerate(center))
    return "array(" + ", ".join(dist(c) for c in centers) + ")"


def _nearest(features: str, centers: list[list[float]]) -> tuple[Column, Column]:
    """(cluster, squared distance) of the nearest center; ties to the lower index.

    The k squared distances form one array; its minimum and the first
    position holding it give the answer with each distance computed once.
    The expression is written as one SQL text, so a round costs one call to
    build instead of one per arithmetic step.
    """
    dists = _dists_sql(features, centers)
    return (F.expr(f"CAST(array_position({dists}, array_min({dists})) - 1 AS INT)"),
            F.expr(f"array_min({dists})"))


def kmeans(vectors: DataFrame, initial: list[list[float]], max_rounds: int = 50,
           features: str = "features", id_col: str = "id") -> tuple[DataFrame, list[list[float]], int]:
    """Run k-means; returns (assignments: id, cluster, distance), final centers, rounds.

    A round assigns every vector to the nearest current center and moves
    each center to the mean of its vectors (a center with none stays). It
    stops when no assignment changed from the previous round, or after
    ``max_rounds``. ``vectors`` should be cached or checkpointed by the caller.

    Coordinates so large that their squares or sums could overflow are scaled
    down by a power of two, which keeps every digit.
    """
    dim = len(initial[0])
    largest = vectors.agg(F.max(F.array_max(F.transform(features, F.abs)))).first()[0] or 0.0
    scale = 2.0 ** -max(0, frexp(largest)[1] - SAFE_EXPONENT)
    if scale < 1:
        vectors = vectors.select(id_col, F.transform(features, lambda x: x * scale).alias(features))
    centers = [[float(v) * scale for v in c] for c in initial]
    prev_centers = None
    rounds = 0
    f = F.col(features)
    while rounds < max_rounds:
        rounds += 1
        cluster, _ = _nearest(features, centers)
        if prev_centers is not None:
            prev_cluster, _ = _nearest(features, prev_centers)
            changed = (prev_cluster != cluster).cast("int")
        else:
            changed = F.lit(1)
        t = vectors.select(cluster.alias("c"), changed.alias("changed"),
                           *[f[j].alias(f"x{j}") for j in range(dim)])
        stats = t.groupBy("c").agg(F.count(F.lit(1)).alias("n"), F.sum("changed").alias("moved"),
                                   *[F.sum(f"x{j}").alias(f"s{j}") for j in range(dim)]).collect()
        moved = sum(int(r["moved"]) for r in stats)
        new_centers = [list(c) for c in centers]
        for r in stats:
            new_centers[int(r["c"])] = [r[f"s{j}"] / r["n"] for j in range(dim)]
        prev_centers, centers = centers, new_centers
        if moved == 0:
            break
    # The last round's assignment was made with the centers before the final
    # move (equal to the final ones once nothing moved); each vector reports
    # its distance to the final position of its own center.
    cluster, _ = _nearest(features, prev_centers)
    to_final = F.expr(_dists_sql(features, centers))
    result = vectors.select(id_col, cluster.alias("cluster"),
                            (F.sqrt(F.element_at(to_final, cluster + 1)) / scale).alias("distance"))
    return result, [[v / scale for v in c] for c in centers], rounds
