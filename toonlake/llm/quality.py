"""Text quality from positive and unlabelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toonlake.llm import text
from toonlake.session import stored
from toonlake.sources.tables import read_table

# Kinds of bytes whose shares describe a text; all others, ASCII control bytes and symbols, are one kind more.
BYTE_KINDS = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" ",
    b"\n\r\t",
    b".",
    b",;:",
    b"!?",
    b"|",
    b"%$#*&@^~_=+<>/\\{}[]",
    b"'\"()-",
    bytes(range(128, 256)),
)
STEPS = 15
RIDGE = 1e-4
# Words, and runs of so many bytes, are hashed into this many places, each with a weight of its own.
TERM_BITS = 16
RUN_BYTES = 4
# Documents whose wording is learned, at most: as many positives, and as many of all. A hash of their ids picks them.
WORDING_SAMPLE = 20_000
# Documents added to both sides of a term's odds, so that rare terms say little.
SMOOTHING = 5.0


def _terms(data: np.ndarray, offsets: np.ndarray, found: text.Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Place and row of every word, then of every run of bytes within a row."""
    yield (found.hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64), np.repeat(np.arange(len(found.counts)), found.counts)
    runs = np.zeros(0, np.uint64)
    if len(data) >= RUN_BYTES:
        runs = text.gram_hashes(text.ASCII_LOWER[data], RUN_BYTES)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = rows[: len(runs)] == rows[RUN_BYTES - 1 :][: len(runs)]
    yield (runs[whole] >> np.uint64(64 - TERM_BITS)).astype(np.int64), rows[: len(runs)][whole]


def _term_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of a task that hold each term, by half and class; one row more for each half and class counts them all."""
    width = (2 << TERM_BITS) + 1
    counts = np.zeros((4, width), np.int64)
    for batch in text.slices(batches, "text"):
        data, offsets = text.utf8(batch.column("text"))
        group = np.asarray(batch.column("half")) * 2 + np.asarray(batch.column("positive"))
        counts[:, -1] += np.bincount(group, minlength=4)
        for kind, (places, rows) in enumerate(_terms(data, offsets, text.words(data, offsets, text.NOT_SPACE))):
            keys = np.sort((rows << TERM_BITS) | places)
            keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
            cells = group[keys >> TERM_BITS] * width + (kind << TERM_BITS) + (keys & ((1 << TERM_BITS) - 1))
            counts += np.bincount(cells, minlength=4 * width).reshape(4, width)
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts.ravel()[cells])], names=["cell", "documents"])


def learn_wording(docs: DataFrame, marks: DataFrame, sample: int = WORDING_SAMPLE) -> np.ndarray:
    """How much more often positives hold a term than other documents do, as log odds by half of the texts.

    ``docs`` are the documents to learn from and ``marks`` their positives' ids. A text belongs to a half by its
    own hash, and its score uses the odds of the other half: no text, nor an exact copy, is scored by odds that
    it helped to make. The size of the result does not depend on the corpus.
    """
    ids = docs.select("doc_id")
    positives = _sample(ids.join(marks, "doc_id", "left_semi"), sample).withColumn("positive", F.lit(1))
    others = _sample(ids, sample).withColumn("positive", F.lit(0))
    chosen = F.broadcast(positives.unionAll(others))  # at most twice ``sample`` ids
    counts = (
        docs.join(chosen, "doc_id")
        .select("text", _half().alias("half"), "positive")
        .mapInArrow(_term_documents, "cell long, documents long")
        .groupBy("cell")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    width = (2 << TERM_BITS) + 1
    table = np.zeros(4 * width)
    table[np.asarray(counts.column("cell"))] = np.asarray(counts.column("documents"))
    table = table.reshape(2, 2, width)
    totals = np.maximum(table[:, :, -1:], 1)
    rates = table[:, :, :-1] / totals + SMOOTHING / totals.min(axis=1, keepdims=True)
    return np.log(rates[:, 1] / rates[:, 0]).astype(np.float32)


def _sample(ids: DataFrame, size: int) -> DataFrame:
    """The ``size`` ids with the least hashes; a first cut by hash leaves about twice as many to sort in one task."""
    span = 1 << 31
    place = F.pmod(F.xxhash64("doc_id"), F.lit(span))
    cut = span * min(1.0, 2 * size / max(ids.count(), 1))
    return ids.where(place < F.lit(cut)).orderBy(place, "doc_id").limit(size)


def _half() -> Column:
    return F.xxhash64("text").bitwiseAND(1).cast("int")


def text_features(docs: DataFrame, wording: np.ndarray) -> DataFrame:
    """Measures of each whole text's form and wording: adds ``features`` to ``doc_id``; all are 0 without words.

    They are shares of kinds of bytes, the length, the mean word length, how much of the text repeats
    (words equal to the one before, distinct words, distinct runs of three words), and the mean odds
    of its words and of its runs of bytes, from ``learn_wording``.
    """
    odds = docs.sparkSession.sparkContext.broadcast(wording)
    return docs.select("doc_id", "text", _half().alias("half")).mapInArrow(
        partial(_features, wording=odds), "doc_id long, features array<double>"
    )


def _features(batches: Iterator[pa.RecordBatch], wording: Broadcast) -> Iterator[pa.RecordBatch]:
    kinds = np.full(256, len(BYTE_KINDS))
    for kind, members in enumerate(BYTE_KINDS):
        kinds[np.frombuffer(members, np.uint8)] = kind
    width = len(BYTE_KINDS) + 1
    for batch in text.slices(batches, "text"):
        data, offsets = text.utf8(batch.column("text"))
        n, sizes = batch.num_rows, np.diff(offsets)
        cells = np.repeat(np.arange(n) * width, sizes) + kinds[data]
        shares = np.bincount(cells, minlength=n * width).reshape(n, width) / np.maximum(sizes, 1)[:, None]
        found = text.words(data, offsets, text.NOT_SPACE)
        rows = np.repeat(np.arange(n), found.counts)
        count = np.maximum(found.counts, 1)
        repeated = np.append(False, (found.hashes[1:] == found.hashes[:-1]) & (rows[1:] == rows[:-1]))[: len(rows)]
        runs, _, run_rows = text.windows(found, 3)
        measures = [
            np.log1p(found.counts),
            np.log1p(sizes / count),
            np.bincount(rows, weights=repeated, minlength=n) / count,
            _distinct(found.hashes, rows, n) / count,
            _distinct(runs, run_rows, n) / np.maximum(np.bincount(run_rows, minlength=n), 1),
        ]
        other = 1 - np.asarray(batch.column("half"))
        for kind, (places, owners) in enumerate(_terms(data, offsets, found)):
            odds = wording.value[other[owners], (kind << TERM_BITS) + places]
            measures.append(np.bincount(owners, weights=odds, minlength=n) / np.maximum(np.bincount(owners, minlength=n), 1))
        table = np.column_stack([np.sqrt(shares), *measures]) * (found.counts > 0)[:, None]
        ends = (np.arange(n + 1) * table.shape[1]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(ends, table.ravel())], names=["doc_id", "features"]
        )


def _distinct(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(text.split_keys(text.distinct_per_row(hashes, rows))[0], minlength=n)


def _expand(column: pa.ListArray) -> np.ndarray:
    """A constant, the features, and their squares, so that the best value may lie between extremes."""
    x = np.asarray(column.flatten()).reshape(len(column), -1)
    return np.column_stack([np.ones(len(x)), x, x * x])


def _sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Sums over rows for one step: count, loss as a negative, gradient and curvature; by ``positive``."""
    for batch in batches:
        x, positive = _expand(batch.column("features")), np.asarray(batch.column("positive"))
        z = x @ (np.zeros(x.shape[1]) if weights is None else weights)
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        parts = []
        for rows, curved in ((positive, False), (np.ones(len(x), bool), True)):
            some = x[rows]
            parts += [[len(some), np.logaddexp(0, z[rows]).sum()], (some * (p[rows, None] if curved else 1)).sum(axis=0)]
        parts.append(((x * (p * (1 - p))[:, None]).T @ x).ravel())
        sums = np.concatenate(parts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["place", "value"])


def fit_positive_unlabelled(rows: DataFrame, prior: float) -> np.ndarray:
    """Weights of a logistic score, from all ``rows`` (``features``, ``positive``) and the share of positives.

    Minimises the unbiased risk of positive-unlabelled learning. Unlabelled rows stand for both
    classes, so the risk of the negatives is that of all rows less that of the positives, weighted by
    the prior. Where a step would take that difference below zero, which only overfitting can do, it
    is halved until it does not. Every step sums gradient and curvature over all rows in Spark.
    """
    weights, step = None, None
    for _ in range(STEPS):
        sums = rows.mapInArrow(partial(_sums, weights=weights), "place long, value double")
        sums = np.array([v for _, v in sorted(sums.groupBy("place").agg(F.sum("value")).collect())])
        if not len(sums):
            return np.zeros(0)
        width = int((-2 + np.sqrt(4 + 4 * (len(sums) - 4))) / 2)
        (n, loss), positive = sums[:2], sums[2 : 2 + width]
        (total, all_loss), gradient = sums[2 + width : 4 + width], sums[4 + width : 4 + 2 * width]
        curvature = sums[4 + 2 * width :].reshape(width, width)
        weights = np.zeros(width) if weights is None else weights
        if step is not None and all_loss / total < prior * loss / max(n, 1):
            weights, step = weights - step / 2, step / 2
            continue
        slope = gradient / total - prior * positive / max(n, 1) + RIDGE * weights
        step = -np.linalg.solve(curvature / total + RIDGE * np.eye(width), slope)
        step *= min(1.0, 8 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-3:
            break
        weights = weights + step
    return weights


def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        z = _expand(batch.column("features")) @ weights if len(weights) else np.zeros(batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))], names=["doc_id", "score"]
        )


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, threshold: float = 0.3) -> DataFrame:
    """Probability that each whole text is of good quality: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    Takes ``doc_id`` and ``text``, and labels as ``doc_id`` and ``quality`` (1 good, 0 bad); other
    columns are ignored. Documents whose id's CRC-32 is divisible by ``folds`` are held out: neither
    their texts nor their labels are learned from. Of the others, all texts are the unlabelled
    sample, those labelled 1 the trusted positives, and their share of the labels the class prior.
    Null and empty texts score like any text without words. Without labels every score is 0.5.
    A text is never cut; one task holds it whole, with about forty times its size in memory.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    wording = learn_wording(docs.where(~held_out), marks.where("quality = 1"))
    features = stored(text_features(docs, wording).withColumn("held_out", held_out), "quality-features")
    rows = stored(
        features.where("not held_out")
        .join(marks, "doc_id", "left")
        .select("features", "quality", (F.coalesce("quality", F.lit(0)) == 1).alias("positive")),
        "quality-training",
    )
    prior = rows.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    weights = np.zeros(0) if not prior else fit_positive_unlabelled(rows.select("features", "positive"), prior)
    scores = features.mapInArrow(partial(_score, weights=weights), "doc_id long, score double")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the whole table ``documents``, learned with the table ``labels``."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
