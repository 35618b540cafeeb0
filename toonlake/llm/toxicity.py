"""Toxic text found by a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toonlake.llm import text
from toonlake.sources.tables import read_table

# Terms share this many weights, so the model has one size whatever the corpus.
BUCKET_BITS = 18
FACTORS = 4
# Labelled documents that the model is fitted on at most, chosen by a hash of their ids.
SAMPLE = 20_000
# Bytes at the start of a word that are terms too, so that forms of a word share weights.
STEMS = (5, 8)
# Documents in which a term occurs at least to be learned.
LEAST_DOCUMENTS = 3
# Steps that find the terms with a weight, those that find pairs, and steps that then fit both.
FINDING_STEPS, PAIR_STEPS = 60, 20
STEPS = 150
# Chance effects, in standard deviations, that a weight and a term's part in pairs must exceed to be kept.
WEIGHT_CHANCE, PAIR_CHANCE = 4.0, 5.0
RATE = 0.05
PENALTY = 1e-4


@dataclass
class FactorizationMachine:
    """Logistic score with a weight for each term and, from the terms' factors, for each pair of terms."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probabilities of rows, given as their terms one after another."""
        single, pairs, _ = _margins(self.weights[terms], self.factors[terms], sizes)
        return 1 / (1 + np.exp(-np.clip(self.bias + single + pairs, -30, 30)))


def _row_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    out = np.zeros((len(sizes), *values.shape[1:]))
    filled = np.flatnonzero(sizes)
    if len(filled):
        out[filled] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[filled], axis=0)
    return out


def _margins(weights: np.ndarray, factors: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sums = _row_sums(factors, sizes)
    pairs = (sums**2 - _row_sums(factors**2, sizes)).sum(axis=1) / 2
    return _row_sums(weights, sizes), pairs, sums


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words and stems of each text, one row after another, and their numbers."""
    data, offsets = text.utf8(column)
    data = text.ASCII_LOWER[data]
    found = text.words(data, offsets, text.LETTERS_AND_DIGITS)
    hashes, rows = [found.hashes], np.repeat(np.arange(len(column)), found.counts)
    owners = [rows]
    for size in STEMS:
        long = found.ends - found.starts > size
        starts = found.starts[long]
        hashes.append(text.mix(text.span_hashes(data, starts, starts + size)))
        owners.append(rows[long])
    terms = (np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    keys = np.sort((np.concatenate(owners) << BUCKET_BITS) | terms)
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    return keys & ((1 << BUCKET_BITS) - 1), np.bincount(keys >> BUCKET_BITS, minlength=len(column))


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text.slices(batches, "text"):
        terms, sizes = _terms(batch.column("text"))
        ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.ListArray.from_arrays(ends, terms.astype(np.int32))], names=["label", "terms"]
        )


class _Rows:
    """Rows of terms, numbered from 0 without gaps, that sum values by row or by term."""

    def __init__(self, places: np.ndarray, sizes: np.ndarray):
        order = np.argsort(places, kind="stable")
        self.places, self.sizes = places, sizes
        self.owners = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
        self.counts = np.bincount(places)
        self.heads = np.cumsum(self.counts) - self.counts

    def by_row(self, values: np.ndarray) -> np.ndarray:
        """Sums over the terms of each row; one line of ``values`` for each kind of value."""
        return np.array([_row_sums(line[self.places], self.sizes) for line in values], np.float32)

    def by_term(self, values: np.ndarray) -> np.ndarray:
        """Sums over the rows of each term."""
        return np.array([np.add.reduceat(line[self.owners], self.heads) for line in values], np.float32)


def _descend(
    labels: np.ndarray, rows: _Rows, factors: np.ndarray, steps: int, chance: float = 0.0
) -> tuple[float, np.ndarray, np.ndarray]:
    """Gradient steps from ``factors`` on: the bias, a line of weights above those of the factors, and the rows' errors.

    Weights shrink by ``chance`` standard deviations of what a term without effect would get.
    """
    share = labels.mean()
    least = chance * np.sqrt(rows.counts * share * (1 - share)) / len(labels)
    values = np.vstack([np.zeros((1, len(rows.counts))), factors]).astype(np.float32)
    bias = float(np.log(share / (1 - share)))
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    bias_mean = bias_spread = 0.0
    for step in range(1, steps + 1):
        single, *sums = rows.by_row(values)
        margin = bias + single
        if len(factors):
            sums = np.array(sums)
            margin += ((sums**2).sum(axis=0) - rows.by_row((values[1:] ** 2).sum(axis=0)[None])[0]) / 2
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels).astype(np.float32)
        gradient = rows.by_term(np.vstack([error[None], *(error * s for s in sums)]))
        gradient[1:] -= gradient[0] * values[1:]
        gradient = gradient / len(labels) + PENALTY * values
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        fade = 1 - 0.9**step, 1 - 0.99**step
        pace = RATE / (np.sqrt(spread / fade[1]) + 1e-6)
        values -= pace * (mean / fade[0])
        if chance:
            values[0] = np.sign(values[0]) * np.maximum(np.abs(values[0]) - pace[0] * least, 0)
        slope = error.mean()
        bias_mean, bias_spread = 0.9 * bias_mean + 0.1 * slope, 0.99 * bias_spread + 0.01 * slope**2
        bias -= RATE * (bias_mean / fade[0]) / (np.sqrt(bias_spread / fade[1]) + 1e-6)
    return bias, values, error


def _find_pairs(rows: _Rows, error: np.ndarray) -> np.ndarray:
    """Factors of terms that explain together what their weights leave unexplained; zero for all others.

    Each step sees another half of the rows, so that only what holds in both halves grows.
    """
    rng = np.random.default_rng(11)
    factors = rng.normal(0, 1, (FACTORS, len(rows.counts))).astype(np.float32)
    half = rng.random(len(error)) < 0.5
    for step in range(PAIR_STEPS):
        left = np.where(half == step % 2, -error, 0).astype(np.float32)
        sums = rows.by_row(factors)
        pull = rows.by_term(left * sums) - rows.by_term(left[None]) * factors
        scores = pull / (np.sqrt(rows.by_term((left * sums) ** 2)) + 1e-6)
        # The last step counts as much, which ends pairs that pull against each other.
        before = factors / (np.abs(factors).max(axis=1, keepdims=True) + 1e-6)
        factors = scores + before * np.abs(scores).max(axis=1, keepdims=True)
        for i in range(1, FACTORS):
            for other in factors[:i]:
                factors[i] -= other * (other @ factors[i]) / (other @ other + 1e-6)
        least = PAIR_CHANCE * (step + 1) / PAIR_STEPS
        factors = np.sign(factors) * np.maximum(np.abs(factors) - least, 0)
    factors[np.abs(scores) < PAIR_CHANCE] = 0
    return factors / (np.abs(factors).max(axis=1, keepdims=True) + 1e-6)


def fit(labels: np.ndarray, terms: np.ndarray, sizes: np.ndarray) -> FactorizationMachine:
    """Fit weights and factors of all terms but the rarest; labels are 0 or 1.

    A first fit shrinks the weights that chance explains to zero. What it leaves unexplained shows the pairs of
    terms with an effect, which may tell nothing alone. Both are then fitted together without that loss.
    """
    width = 1 << BUCKET_BITS
    model = FactorizationMachine(0.0, np.zeros(width, np.float32), np.zeros((width, FACTORS), np.float32))
    model.bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    owners = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)

    def only(kept: np.ndarray) -> _Rows:
        chosen = kept[terms]
        return _Rows((np.cumsum(kept) - 1)[terms[chosen]], np.bincount(owners[chosen], minlength=len(labels)))

    kept = np.bincount(terms, minlength=width) >= LEAST_DOCUMENTS
    if not kept.any() or labels.min() == labels.max():
        return model
    rows = only(kept)
    _, values, error = _descend(labels, rows, np.zeros((0, len(rows.counts))), FINDING_STEPS, WEIGHT_CHANCE)
    factors = _find_pairs(rows, error)
    telling = (values[0] != 0) | factors.any(axis=0)
    if not telling.any():
        return model
    kept[np.flatnonzero(kept)[~telling]] = False
    model.bias, values, _ = _descend(labels, only(kept), 0.3 * factors[:, telling], STEPS)
    model.weights[kept], model.factors[kept] = values[0], values[1:].T
    return model


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in text.slices(batches, "text"):
        scores = model.value.score(*_terms(batch.column("text")))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])


def score_toxicity(
    docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1, threshold: float = 0.7, sample: int = SAMPLE
) -> DataFrame:
    """Probability that each whole text is toxic: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    Takes ``doc_id`` and ``text``, and labels as ``doc_id`` and ``toxic`` (1 toxic, 0 not); other
    columns are ignored. Documents whose id's CRC-32 leaves the remainder ``fold`` by ``folds`` are
    held out of learning. The model is fitted on at most ``sample`` of the other labelled documents
    and then scores every text. Null and empty texts get the score of a text without known terms;
    without labels that is 0.5.

    Pairs of terms have weights of their own, so an insult that counts for little alone can count for
    much beside the mention of a group.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == fold
    marks = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    chosen = marks.where(~held_out).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = (
        docs.select("doc_id", "text")
        .join(chosen, "doc_id")
        .select(F.col("label").cast("double").alias("label"), "text")
        .mapInArrow(_term_lists, "label double, terms array<int>")
        .toArrow()
    )
    terms = np.concatenate([np.zeros(0, np.int32), *(np.asarray(c.flatten()) for c in rows.column("terms").chunks)])
    sizes = np.array([len(t) for c in rows.column("terms").chunks for t in c], np.int64)
    target = np.asarray(rows.column("label"))
    empty = FactorizationMachine(0.0, np.zeros(1 << BUCKET_BITS), np.zeros((1 << BUCKET_BITS, FACTORS)))
    model = docs.sparkSession.sparkContext.broadcast(fit(target, terms, sizes) if len(target) else empty)
    scores = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_score, model=model), "doc_id long, score double"
    )
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole table ``documents``, learned with the table ``labels``."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
