"""Hard negatives: near rows of another label, found by exact scores from tables of partial sums."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toonlake.session import checkpointed

# Anchors and candidates of a tile, about; a task holds one tile.
ANCHOR_BLOCK, CANDIDATE_BLOCK = 1024, 8192
# Anchors and candidates scored at once, so that their scores stay in a core's cache.
ANCHOR_ROWS, CANDIDATE_ROWS = 256, 1024
# Below every score that takes part.
NO_SCORE = np.iinfo(np.int64).min

_PAIRS = "anchor_id long, vec_id long, score long"


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the nearest rows of other labels that are not too near.

    Takes ``vec_id``, ``embedding`` and ``label``; other columns are ignored. A component x counts as
    floor(``scale`` * x), and the score of two rows is the whole-number inner product of these. An
    anchor's positives are the ``n_positives`` other rows of its label with the highest scores. Its
    negatives for a positive are the ``n_negatives`` rows with the highest scores among those of another label whose
    score lies between ``band`` per cent of the positive's, ends included. Ties go to the smaller
    id; where fewer rows qualify, all are returned. Columns: ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without a label or vector, or with a null or non-finite component, take no part. Vectors of
    different lengths never meet. Of rows that share an id, the one with the least label, then the
    least vector counts. Scores are 64-bit numbers, which bounds the components.

    Each pair of blocks of anchors and candidates is one task's tile. A tile holds the sums of every
    subset of eight neighbouring components of its anchors. A candidate's components are cut into
    planes of one bit; eight neighbouring bits are a byte that selects one such sum. Added up and
    shifted plane by plane, the sums give full scores without a multiplication. Positives are found
    first, since they set the band; then the tiles are scored again for the negatives.
    """
    usable = (
        vectors.select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
            F.col("embedding").cast("array<double>").alias("embedding"),
        )
        .where("label is not null and embedding is not null and size(embedding) > 0")
        .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        .withColumn("size", F.size("embedding"))
        .withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * scale).cast("long")))
    )
    n, n_anchors = usable.agg(F.count("*"), F.count_if(is_anchor)).first()
    rows, columns = math.ceil(max(n_anchors, 1) / ANCHOR_BLOCK), math.ceil(max(n, 1) / CANDIDATE_BLOCK)

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.expr(f"sequence(0L, {count - 1}L)"))

    tile = ["row", "column", "size"]
    anchors = usable.where(is_anchor)
    candidates = usable.withColumn("column", block(columns)).withColumn("row", every(rows)).groupBy(*tile)

    def scored(anchors: DataFrame, select: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        spread = anchors.withColumn("row", block(rows)).withColumn("column", every(columns))
        spread = spread.select([F.col(c).alias(c) for c in spread.columns])  # columns of its own, not the candidates'
        return spread.groupBy(*tile).cogroup(candidates).applyInArrow(select, schema)

    def best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def same_label(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        return _same_label(anchors, candidates, n_positives)

    def other_label(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        return _other_label(anchors, candidates, n_negatives, band)

    positives = checkpointed(best(scored(anchors, same_label, _PAIRS), ["anchor_id"], n_positives))
    positives = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score"))).alias("positives")
    )
    anchors = anchors.join(positives, "vec_id").select(
        "*", F.col("positives.id").alias("positive_ids"), F.col("positives.score").alias("positive_scores")
    )
    negatives = scored(anchors.drop("positives"), other_label, f"{_PAIRS}, positive_id long, positive_score long")
    return best(negatives, ["anchor_id", "positive_id"], n_negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight neighbouring columns, the rows' sums over every subset: (groups, 256, rows)."""
    groups = anchors.reshape(len(anchors), -1, 8)
    sums = np.zeros((groups.shape[1], 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, :, bit].T[:, None]
    return sums


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Two's complement bits of whole numbers, lowest plane first, eight columns to a byte: (planes, groups, rows)."""
    top = max(int(values.max(initial=0)), -1 - int(values.min(initial=0))).bit_length()
    planes = [np.packbits((values >> k & 1).astype(np.uint8), axis=1, bitorder="little").T for k in range(top + 1)]
    return np.stack(planes)


def score(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of the candidates behind ``planes`` with the anchors behind ``sums``: (candidates, anchors)."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    for k in range(len(planes) - 1, -1, -1):
        for table, chosen in zip(sums, planes[k]):
            total += table[chosen]
        # The highest plane is the sign, which counts against the others.
        total = -total if k == len(planes) - 1 else total
        if k:
            total <<= 1
    return total


def _values(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels, components padded to a multiple of eight, and the rows of the table they come from."""
    ids, labels = np.asarray(table.column("vec_id")), np.asarray(table.column("label"))
    column = table.column("embedding").combine_chunks()
    values = np.asarray(column.flatten()).reshape(len(column), -1)
    rows = np.unique(ids, return_index=True)[1]
    if len(rows) < len(ids):
        order = np.lexsort((*values.T[::-1], labels, ids))
        rows = order[np.unique(ids[order], return_index=True)[1]]
    return ids[rows], labels[rows], np.pad(values[rows], ((0, 0), (0, -values.shape[1] % 8))), rows


def _tiles(anchors: tuple[np.ndarray, ...], candidates: tuple[np.ndarray, ...]):
    """Scores of some anchors (columns) and some candidates (rows) at once, with their places in the tile."""
    a, c = anchors[2], candidates[2]
    most = a.shape[1] * float(np.abs(a).max(initial=0)) * 2 * float(np.abs(c).max(initial=0) + 1)
    a = a.astype(np.int32 if most < 2**31 else np.int64)
    planes = bit_planes(c)
    for i in range(0, len(a), ANCHOR_ROWS):
        sums = subset_sums(a[i : i + ANCHOR_ROWS])
        for j in range(0, len(c), CANDIDATE_ROWS):
            yield i, j, score(sums, planes[:, :, j : j + CANDIDATE_ROWS]).astype(np.int64)


def _highest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each column's ``k`` highest scores; rows are in order of ids, so ties go to the first."""
    if len(scores) > k:
        floor = np.partition(scores, -k, axis=0)[-k]
        row, column = np.nonzero((scores >= floor) & (scores > NO_SCORE))
    else:
        row, column = np.nonzero(scores > NO_SCORE)
    order = np.lexsort((row, -scores[row, column], column))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(column, column) < k
    return row[kept], column[kept]


def _table(found: list[dict[str, np.ndarray]], names: list[str]) -> pa.Table:
    return pa.table({n: np.concatenate([np.zeros(0, np.int64), *(f[n] for f in found)]) for n in names})


def _same_label(anchors: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    found = []
    if anchors.num_rows and candidates.num_rows:
        a, c = _values(anchors), _values(candidates)
        for i, j, scores in _tiles(a, c):
            some, other = slice(i, i + scores.shape[1]), slice(j, j + len(scores))
            fits = (c[1][other, None] == a[1][some]) & (c[0][other, None] != a[0][some])
            row, column = _highest(np.where(fits, scores, NO_SCORE), k)
            found.append({"anchor_id": a[0][i + column], "vec_id": c[0][j + row], "score": scores[row, column]})
    return _table(found, ["anchor_id", "vec_id", "score"])


def _other_label(anchors: pa.Table, candidates: pa.Table, k: int, band: tuple[int, int]) -> pa.Table:
    found = []
    if anchors.num_rows and candidates.num_rows:
        a, c = _values(anchors), _values(candidates)
        ids = [anchors.column("positive_ids")[int(r)].as_py() for r in a[3]]
        given = [anchors.column("positive_scores")[int(r)].as_py() for r in a[3]]
        for i, j, scores in _tiles(a, c):
            some, other = slice(i, i + scores.shape[1]), slice(j, j + len(scores))
            differs = c[1][other, None] != a[1][some]
            for p in range(max(map(len, ids[some]))):
                has = np.array([len(x) > p for x in ids[some]])
                positive = np.array([x[p] if len(x) > p else 0 for x in given[some]], np.int64)
                positive_id = np.array([x[p] if len(x) > p else 0 for x in ids[some]], np.int64)
                inside = (band[0] * positive <= 100 * scores) & (100 * scores <= band[1] * positive)
                row, column = _highest(np.where(differs & inside & has, scores, NO_SCORE), k)
                found.append(
                    {
                        "anchor_id": a[0][i + column],
                        "vec_id": c[0][j + row],
                        "score": scores[row, column],
                        "positive_id": positive_id[column],
                        "positive_score": positive[column],
                    }
                )
    return _table(found, ["anchor_id", "vec_id", "score", "positive_id", "positive_score"])
