"""Gap-free row numbering in a global order, and predecessor lookup.

``monotonically_increasing_id`` has gaps and a ``row_number`` over an
unpartitioned window runs in one task. Instead the rows are range-partitioned
on the order (the range partitioner samples the keys, so even one huge group
is spread over many partitions), sorted within partitions and checkpointed so
that partition contents are fixed. Within a checkpointed partition the
position is the low bits of ``monotonically_increasing_id``; adding the
running total of earlier partitions' counts (one row per partition, so a
bounded broadcast) gives consecutive ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.session import checkpoint_dir

_POSITION_BITS = 33


def with_dense_ids(df: DataFrame, order: Sequence[Column | str], id_col: str = "id",
                   partitions: int | None = None) -> DataFrame:
    """Add ``id_col``: 0, 1, 2, ... in ``order`` (ascending), without gaps.

    Rows tied on ``order`` get distinct ids in an arbitrary order between them.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    checkpoint_dir(df.sparkSession)
    # Without a fixed count, adaptive execution sizes the range partitions;
    # the checkpoint then fixes them for the numbering.
    ranged = (df.repartitionByRange(partitions, *order_cols) if partitions
              else df.repartitionByRange(*order_cols))
    ranged = ranged.sortWithinPartitions(*order_cols).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    local = (ranged.withColumn("_mid", mid)
                   .withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
                   .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1)))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is taken over at most n rows.
    starts = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"))
    return (local.join(F.broadcast(starts), "_part")
                 .withColumn(id_col, (F.col("_start") + F.col("_pos")).cast("bigint"))
                 .drop("_mid", "_part", "_pos", "_start"))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                  partitions: int | None = None) -> DataFrame:
    """Number each group's rows in ``order`` and attach the previous row's ``values``.

    Adds ``appearance`` (1 for a group's first row) and ``prev_<v>`` for each
    value (null on appearance 1).

    Rows are range-partitioned on (keys, order), so a huge group is spread
    over many tasks, and numbered within its part of each partition. What a
    partition's first group needs from earlier partitions (its count and last
    values) comes from their last rows: one row per partition, broadcast.
    """
    checkpoint_dir(df.sparkSession)
    by = [F.col(c) for c in (*keys, *order)]
    ranged = df.repartitionByRange(partitions, *by) if partitions else df.repartitionByRange(*by)
    placed = (ranged.sortWithinPartitions(*by).checkpoint()
              .withColumn("_part", F.shiftright(F.monotonically_increasing_id(), _POSITION_BITS)))
    piece = Window.partitionBy("_part", *keys).orderBy(*order)
    local = placed.select("*", F.row_number().over(piece).alias("_n"),
                          *[F.lag(v).over(piece).alias(f"_lag_{v}") for v in values])
    last = F.max_by(F.struct(*keys, "_n", *[F.col(v).alias(f"_carried_{v}") for v in values]),
                    F.struct(*keys, *order, "_n"))
    tails = local.groupBy("_part").agg(last.alias("t")).select("_part", "t.*")
    carried = tails.select(
        F.lead("_part").over(Window.orderBy("_part")).alias("_part"), *keys,
        F.sum("_n").over(Window.partitionBy(*keys).orderBy("_part")).alias("_before"),
        *[f"_carried_{v}" for v in values])
    out = local.join(F.broadcast(carried), ["_part", *keys], "left")
    return out.select(
        *df.columns, (F.col("_n") + F.coalesce("_before", F.lit(0))).cast("int").alias("appearance"),
        *[F.when(F.col("_n") > 1, F.col(f"_lag_{v}")).otherwise(F.col(f"_carried_{v}")).alias(f"prev_{v}")
          for v in values])


def fill_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                 partitions: int | None = None) -> DataFrame:
    """Replace nulls in ``values`` by the group's last earlier value in ``order``; nulls before the first stay.

    Works like :func:`with_previous`: a huge group lies on many range
    partitions, and each one gets the last values of those before it.
    """
    checkpoint_dir(df.sparkSession)
    by = [F.col(c) for c in (*keys, *order)]
    ranged = df.repartitionByRange(partitions, *by) if partitions else df.repartitionByRange(*by)
    placed = (ranged.sortWithinPartitions(*by).checkpoint()
              .withColumn("_part", F.shiftright(F.monotonically_increasing_id(), _POSITION_BITS)))
    so_far = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    filled = placed.select("_part", *[F.last(c, ignorenulls=True).over(so_far).alias(c) if c in values else F.col(c)
                                      for c in df.columns])
    # Only the last group of a partition can go on in the next one.
    tails = filled.groupBy("_part").agg(F.max_by(
        F.struct(*keys, *values), F.struct(*keys, *order)).alias("t")).select("_part", "t.*")
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    carried = tails.select(F.lead("_part").over(Window.orderBy("_part")).alias("_part"), *keys,
                           *[F.last(v, ignorenulls=True).over(earlier).alias(f"_carried_{v}") for v in values])
    same = [F.col(f"f.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys]
    joined = filled.alias("f").join(F.broadcast(carried).alias("c"), [F.col("f._part") == F.col("c._part"), *same], "left")
    return joined.select(*[F.coalesce(f"f.{c}", f"_carried_{c}").alias(c) if c in values else F.col(f"f.{c}")
                           for c in df.columns])
