"""Dense, deterministic ids without a single-partition window.

A global ``row_number()`` moves every row into one task.  Instead the rows are
range-partitioned on the ordering columns and sorted within each partition;
each row's position inside its partition is read from
``monotonically_increasing_id`` (partition index in the high bits, record
number in the low 33).  The per-partition counts form a table with one row per
partition, whose running sum gives each partition's offset.  That table is
bounded by the partition count, so it is broadcast.  The numbered rows are
checkpointed first, so the counts and the ids come from the same partitioning
even if a stage is recomputed after an executor is lost.

Because the ordering columns are unique, the result is the global rank and so
does not depend on how many partitions or splits the input had.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renta.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def dense_ids(
    df: DataFrame,
    order: Sequence[str | Column],
    id_col: str,
    start: int | Column = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows start+1, start+2, ... in ``order``.

    ``order`` must be unique over ``df``.  ``start`` may be a literal or a
    column holding the same value on every row.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Without a given number, adaptive execution joins small neighbouring ranges: few rows make few tasks and files.
    placed = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = (
        placed
        .sortWithinPartitions(*order)
        .withColumn("_rank_mid", F.monotonically_increasing_id())
        .withColumn("_rank_pid", F.shiftright(F.col("_rank_mid"), 33).cast("int"))
        .withColumn("_rank_pos", F.col("_rank_mid").bitwiseAND(F.lit(_LOW_BITS)))
        .drop("_rank_mid")
    ).checkpoint(eager=True)
    counts = ranged.groupBy("_rank_pid").agg(F.count(F.lit(1)).alias("_rank_n"))
    before = Window.orderBy("_rank_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_rank_pid", F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_off")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), "_rank_pid")
        .withColumn(id_col, (start_col + F.col("_rank_off") + F.col("_rank_pos") + 1).cast("bigint"))
        .drop("_rank_pid", "_rank_pos", "_rank_off")
    )


def ranged_ids(df: DataFrame, key: str, id_col: str, start: int = 0, ties: Sequence[str] = (), width: int = 1_000_000) -> DataFrame:
    """As ``dense_ids`` for one unique integer column, lazily and without writing the rows.

    The ranges are fixed: range r holds the keys from r * width, so at most
    ``width`` rows are ranked in one task.  Rows are counted per range from the
    key alone, and a query that does not use other columns never reads them.
    Meant for keys that are themselves dense, such as stored ids: the counts
    are one row per range in use.  Rows that repeat a key follow each other in
    order of ``ties``.
    """
    placed = df.withColumn("_range", F.expr(f"`{key}` div {width}"))
    counts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_range").orderBy(key, *ties))
    return (placed.join(F.broadcast(offsets), "_range")
            .withColumn(id_col, (F.lit(start) + F.col("_before") + rank).cast("bigint")).drop("_range", "_before"))
