"""Search by meaning: words that keep the same company get close vectors, and texts are sums of their words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toonlake.operators.similarity import TOKEN_PATTERN, english_stop_words
from toonlake.session import checkpointed

# Directions beyond the wanted ones, and rounds of multiplication, that make the random subspace settle.
SPARE_DIMS, ROUNDS = 16, 6
# Pairs of neighbouring terms that a task holds before it counts them.
PAIRS_HELD = 1 << 22


class TermSpace(NamedTuple):
    """Numbers of the known terms and their vectors, which are longer for rarer terms."""

    numbers: dict[str, int]
    vectors: np.ndarray

    def text_vectors(self, tokens: Iterator) -> np.ndarray:
        """Unit vectors of texts given as lists of tokens; zero for one without a known term."""
        out = np.zeros((len(tokens), self.vectors.shape[1]))
        for row, words in enumerate(tokens):
            known = [self.numbers[w] for w in words if w in self.numbers]
            out[row] = self.vectors[known].sum(axis=0)
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, norms, out=np.zeros_like(out), where=norms > 1e-12)


def tokens(text: Column, stop_words: list[str]) -> Column:
    """Lower-case words of a text in order, without stop words; none for a null text."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    return F.filter(found, lambda w: ~w.isin(stop_words)) if stop_words else found


def cooccurrence(texts: DataFrame, numbers: dict[str, int], window: int) -> DataFrame:
    """How often two terms stand within ``window`` words of each other: ``a``, ``b``, ``n``, in both orders."""
    size = len(numbers)

    def counted(keys: list[np.ndarray]) -> pd.DataFrame:
        pairs, n = np.unique(np.concatenate(keys), return_counts=True)
        return pd.DataFrame({"a": pairs // size, "b": pairs % size, "n": n})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, held = [np.zeros(0, np.int64)], 0
            for words in batch["tokens"]:
                at = np.fromiter((numbers.get(w, -1) for w in words), np.int64, len(words))
                for gap in range(1, min(window, len(at) - 1) + 1):
                    a, b = at[:-gap], at[gap:]
                    near = (a >= 0) & (b >= 0) & (a != b)
                    keys += [a[near] * size + b[near], b[near] * size + a[near]]
                    held += 2 * len(keys[-1])
                if held > PAIRS_HELD:
                    yield counted(keys)
                    keys, held = [np.zeros(0, np.int64)], 0
            yield counted(keys)

    return texts.select("tokens").mapInPandas(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def term_space(texts: DataFrame, dims: int = 64, max_terms: int = 5000, window: int = 8) -> TermSpace:
    """Vectors of the ``max_terms`` most widespread terms of ``texts`` (a column ``tokens``).

    Counts how often terms stand near each other, keeps by how much that exceeds chance (positive
    pointwise mutual information), and takes the ``dims`` leading eigenvectors of that matrix. So two
    terms are close if they have the same neighbours, even if they never meet. The texts are read
    once for the terms and once for the counts; the matrix has a row per term, however many texts
    there are, and is multiplied in Spark with a random subspace until that settles.
    """
    spread = texts.select(F.explode(F.array_distinct("tokens")).alias("term")).groupBy("term").agg(F.count("*").alias("texts"))
    chosen = spread.orderBy(F.col("texts").desc(), "term").limit(max_terms).toPandas()
    numbers = {term: i for i, term in enumerate(chosen["term"])}
    pairs = checkpointed(cooccurrence(texts, numbers, window))
    sums = pairs.groupBy("a").agg(F.sum("n").alias("n")).toPandas()
    total = float(sums["n"].sum())
    if not total:
        return TermSpace(numbers, np.zeros((len(numbers), 1)))
    of_term = pairs.sparkSession.createDataFrame(sums)
    by_chance = of_term.select("a", F.col("n").alias("na")), of_term.select(F.col("a").alias("b"), F.col("n").alias("nb"))
    excess = F.log(F.col("n") * total / (F.col("na") * F.col("nb")))
    matrix = checkpointed(
        pairs.join(F.broadcast(by_chance[0]), "a").join(F.broadcast(by_chance[1]), "b")
        .select("a", "b", excess.alias("x")).where("x > 0")
        .groupBy("a").agg(F.collect_list(F.struct("b", "x")).alias("row")).select("a", "row.b", "row.x")
    )
    values, directions = _leading(matrix, len(numbers), dims)
    rarity = np.log((1 + texts.count()) / (1 + chosen["texts"].to_numpy())) + 1
    return TermSpace(numbers, directions * np.sqrt(values) * rarity[:, None])


def _leading(matrix: DataFrame, size: int, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues of a symmetric sparse matrix and their eigenvectors."""

    def times(basis: np.ndarray) -> np.ndarray:
        def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [np.asarray(x) @ basis[np.asarray(b)] for b, x in zip(batch["b"], batch["x"])]
                yield pd.DataFrame({"a": batch["a"], "product": rows})

        found = matrix.mapInPandas(multiply, "a int, product array<double>").toPandas()
        out = np.zeros_like(basis)
        if len(found):
            out[found["a"].to_numpy()] = np.stack(found["product"])
        return out

    basis = np.linalg.qr(np.random.default_rng(11).standard_normal((size, min(size, dims + SPARE_DIMS))))[0]
    for _ in range(ROUNDS):
        product = times(basis)
        basis = np.linalg.qr(product)[0]
    small = basis.T @ times(basis)
    values, vectors = np.linalg.eigh((small + small.T) / 2)
    largest = np.argsort(-values)[:dims]
    largest = largest[values[largest] > 1e-9]
    return values[largest], basis @ vectors[:, largest]


def semantic_search(titles: DataFrame, requests: DataFrame, k: int = 10, stop_words: list[str] | None = None, **space) -> DataFrame:
    """The ``k`` titles whose synopsis is closest in meaning to each free-text request.

    ``requests`` holds ``request_id`` and ``request``; all of them go to every task, so they should be few. Returns ``request_id``, ``request``,
    ``position``, ``mal_id``, ``title`` and ``closeness``, the cosine of the two texts' vectors; ties
    go to the smaller id. A synopsis need not share a word with the request. A request without a word that the
    synopses know gives no rows, nor is a title without such a word found. ``space`` goes to :func:`term_space`.
    """
    stop = english_stop_words() if stop_words is None else stop_words
    texts = checkpointed(titles.select("mal_id", "title", tokens(F.col("synopsis"), stop).alias("tokens")))
    terms = term_space(texts, **space)
    asked = requests.select("request_id", "request", tokens(F.col("request"), stop).alias("tokens")).toPandas()
    wanted = terms.text_vectors(asked["tokens"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            close = np.round(wanted @ terms.text_vectors(batch["tokens"]).T, 9)
            order = np.lexsort((np.broadcast_to(batch["mal_id"], close.shape), -close), axis=1)[:, :k]
            row = np.repeat(np.arange(len(asked)), order.shape[1])
            found = batch.iloc[order.ravel()][["mal_id", "title"]].reset_index(drop=True)
            yield found.assign(row=row, closeness=close[row, order.ravel()])

    best = Window.partitionBy("row").orderBy(F.col("closeness").desc(), "mal_id")
    found = texts.mapInPandas(search, "mal_id long, title string, row int, closeness double").where("closeness > 0")
    names = requests.sparkSession.createDataFrame(
        [(i, *r) for i, r in enumerate(asked[["request_id", "request"]].itertuples(index=False))],
        "row int, request_id long, request string",
    )
    return (
        found.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
        .join(F.broadcast(names), "row")
        .select("request_id", "request", "position", "mal_id", "title", "closeness")
    )
