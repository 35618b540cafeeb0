"""Gapless surrogate keys computed without a single-partition window.

``DENSE_RANK() OVER (ORDER BY k)`` with no partition moves every row to one task. Here the keys
are range-partitioned, the partitioned result is pinned with a reliable checkpoint (range bounds
come from a sample, so a recomputation could otherwise cut differently), each partition numbers
its own rows in order, and a small per-partition count turns local numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toonlake.session import checkpointed


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rank_rows(df: DataFrame, order_cols: list[str], rank_col: str, base: int = 1) -> DataFrame:
    """Number rows ``base, base+1, ...`` in ``order_cols`` order (ascending, nulls first).

    Rows must be unique on ``order_cols`` for the numbers to be a dense rank; use
    :func:`dense_rank_keys` otherwise.
    """
    ranged = checkpointed(df.repartitionByRange(_partitions(df), *order_cols).sortWithinPartitions(*order_cols))
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a tiny table, so an unpartitioned running sum is cheap.
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.col("_offset") + F.col("_local") + F.lit(base)).cast("long"))
        .drop("_pid", "_local", "_offset")
    )


def dense_rank_keys(df: DataFrame, order_cols: list[str], rank_col: str, base: int = 1) -> DataFrame:
    """Distinct values of ``order_cols`` with their dense rank, starting at ``base``."""
    return rank_rows(df.select(*order_cols).distinct(), order_cols, rank_col, base)


def attach_dense_rank(df: DataFrame, order_cols: list[str], rank_col: str, base: int = 1) -> DataFrame:
    """``df`` with the dense rank of ``order_cols`` added; equal values share a rank."""
    keys = dense_rank_keys(df, order_cols, rank_col, base)
    cond = [df[c].eqNullSafe(keys[c]) for c in order_cols]
    return df.join(keys, cond, "inner").select(df["*"], keys[rank_col])
