"""Nearest vectors by tiles of 8-bit products, with the survivors computed exactly."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toonlake.sources.tables import read_table

# Queries and candidates of a tile, about; a task holds one tile.
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 16384
# Queries multiplied, and pairs computed exactly, at once.
QUERY_ROWS, EXACT_PAIRS = 256, 1 << 17


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest cosine to each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Takes ``vec_id`` (unique) and ``embedding``; other columns are ignored. ``is_query`` marks the rows
    to search for; all other rows are the candidates of each, and it is not its own. Ties go to the
    smaller id, and fewer candidates give a shorter list. Vectors that are null, zero or hold a null
    or non-finite component take no part, and vectors of different lengths never meet.

    Both sides are cut into blocks, and each pair of blocks is one task's tile. Unit vectors are
    rounded to 8 bits, and the length of what rounding leaves over bounds the error of a product. A
    pair survives if its cosine may still be among the ``k`` largest of its tile; survivors are
    computed from the original vectors, so the result is exact.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>")).where(
        F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )
    n, n_queries = usable.agg(F.count("*"), F.count_if(is_query)).first()
    rows, columns = math.ceil(max(n_queries, 1) / QUERY_BLOCK), math.ceil(max(n, 1) / CANDIDATE_BLOCK)
    usable = usable.withColumn("size", F.size("embedding"))

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.expr(f"sequence(0L, {count - 1}L)"))

    queries = usable.where(is_query).withColumn("row", block(rows)).withColumn("column", every(columns))
    candidates = usable.withColumn("column", block(columns)).withColumn("row", every(rows))

    def tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _tile(queries, candidates, k)

    tiles = ["row", "column", "size"]
    found = (
        queries.groupBy(*tiles)
        .cogroup(candidates.groupBy(*tiles))
        .applyInArrow(tile, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    column = table.column("embedding").combine_chunks()
    return np.asarray(table.column("vec_id")), np.asarray(column.flatten()).reshape(len(column), -1)


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values, the scale that restores unit vectors, what they miss by, and the vectors' norms."""
    # Dividing by the largest component first keeps squares in range.
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    unit = vectors / largest
    norms = np.sqrt((unit * unit).sum(axis=1, keepdims=True))
    unit = unit / norms
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    values = np.rint(unit / scale)
    missed = np.sqrt(((unit - values * scale) ** 2).sum(axis=1)) + 1e-6
    return values.astype(np.int8), scale[:, 0], missed, (largest * norms)[:, 0]


def _tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if queries.num_rows and candidates.num_rows:
        query_ids, a = _matrix(queries)
        ids, b = _matrix(candidates)
        values_a, scale_a, missed_a, norms_a = _rounded(a)
        values_b, scale_b, missed_b, norms_b = _rounded(b)
        # Floats hold sums of 8-bit products exactly: up to 1,040 of them in single precision.
        exact = np.float32 if a.shape[1] <= 1040 else np.float64
        values_b = values_b.astype(exact).T
        for start in range(0, len(query_ids), QUERY_ROWS):
            some = slice(start, start + QUERY_ROWS)
            near = (values_a[some].astype(exact) @ values_b) * scale_a[some, None] * scale_b
            error = missed_a[some, None] + missed_b * (1 + missed_a[some, None])
            own = query_ids[some, None] == ids
            least = np.where(own, -np.inf, near - error)
            floor = np.partition(least, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(near), -np.inf)
            row, column = np.nonzero((near + error >= floor[:, None]) & ~own)
            row += start
            scores = np.empty(len(row))
            for i in range(0, len(row), EXACT_PAIRS):
                r, c = row[i : i + EXACT_PAIRS], column[i : i + EXACT_PAIRS]
                scores[i : i + EXACT_PAIRS] = (a[r] * b[c]).sum(axis=1) / (norms_a[r] * norms_b[c])
            order = np.lexsort((ids[column], -scores, row))
            row, column, scores = row[order], column[order], scores[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            found.append((query_ids[row[best]], ids[column[best]], scores[best]))
    query_id, vec_id, score = (np.concatenate(x) for x in zip(*found))
    return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of the table ``embeddings`` to each whose id is divisible by 50."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
