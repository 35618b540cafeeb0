"""Hard negatives against a plain ranking of all rows, on small vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from toonlake.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double, row long"


def _rows(seed: int = 2, dims: int = 12) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centre = rng.normal(size=dims)
    rows = [(i, (centre + rng.normal(size=dims)).round(2).tolist(), int(rng.integers(3))) for i in range(230)]
    rows += [(230 + i, rows[i][1], rows[i][2]) for i in range(20)]  # equal scores
    odd = [(300, None, 1), (310, [1.0] * dims, None), (320, [float("nan")] * dims, 1), (330, [None] * dims, 1), (340, [], 1)]
    odd += [(350, [1.0, 2.0], 1), (360, [0.0] * dims, 2), rows[10]]
    return [(*r, 0.5, 1) for r in rows + odd]


def _ranked(rows: list[tuple], step: int) -> set[tuple]:
    rows = {r[0]: r for r in rows if r[1] and r[2] is not None and len(r[1]) == 12 and np.isfinite(np.array(r[1], float)).all()}
    ids = np.array(sorted(rows))
    values = np.floor(256 * np.array([rows[i][1] for i in ids], np.float32).astype(float)).astype(np.int64)
    labels = np.array([rows[i][2] for i in ids])
    out = set()
    for a in np.flatnonzero(ids % step == 0):
        scores = values @ values[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            near = [j for j in order if labels[j] != labels[a] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            out |= {(ids[a], ids[p], r + 1, ids[j], scores[p], scores[j]) for r, j in enumerate(near[:10])}
    return out


def test_negatives_equal_a_plain_ranking_in_one_tile_and_in_many(spark, monkeypatch):
    rows = _rows()
    vectors = spark.createDataFrame(rows, SCHEMA)
    expected = _ranked(rows, 10)
    assert len(expected) > 500
    for sizes in ((1024, 8192), (10, 60)):
        monkeypatch.setattr(negatives, "ANCHOR_BLOCK", sizes[0])
        monkeypatch.setattr(negatives, "CANDIDATE_BLOCK", sizes[1])
        found = negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_sums_of_bit_planes_are_inner_products():
    rng = np.random.default_rng(4)
    for low, high in ((-256, 256), (0, 1), (-1, 0), (-(2**20), 2**20)):
        a, c = rng.integers(low, high + 1, (7, 16)), rng.integers(low, high + 1, (33, 16))
        assert (negatives.score(negatives.subset_sums(a), negatives.bit_planes(c)) == c @ a.T).all()


@pytest.mark.parametrize("kept", ["false", "vec_id = 0", "label = 1"])
def test_tables_without_anchors_positives_or_other_labels_give_no_rows(spark, kept):
    vectors = spark.createDataFrame(_rows(), SCHEMA).where(kept)
    assert negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect() == []
