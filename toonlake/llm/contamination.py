"""Benchmark text inside training documents, found by an FM-index over each shard of documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toonlake.llm import text
from toonlake.sources.tables import read_table

# Every n-th suffix position of a shard is kept; others are found by stepping back to one.
SAMPLE = 8
# Bytes of benchmark text searched for in one pass over the documents, so what tasks receive is bounded.
BLOCK_BYTES = 8 << 20

SPANS = "array<struct<start:int,end:int>>"


@dataclass
class Phrases:
    """Distinct word windows of benchmark items, as rows of word numbers (0 ends a shorter one)."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    # Items of window w: items[first[w] : first[w + 1]].
    first: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str | None], size: int) -> Phrases:
        found = text.words(*text.utf8(pa.array(texts, pa.string())), text.LETTERS_AND_DIGITS)
        vocabulary = np.unique(found.hashes)
        _, starts, rows = text.windows(found, size)
        lengths = np.minimum(found.counts[rows], size)
        numbers = np.append(np.searchsorted(vocabulary, found.hashes) + 1, np.zeros(size, np.int64))
        steps = np.arange(size)
        table = np.where(steps < lengths[:, None], numbers[starts[:, None] + steps], 0).astype(np.int32)
        windows, owner = np.unique(table, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([owner.ravel(), np.array(ids, np.int64)[rows]], axis=1), axis=0)
        first = np.searchsorted(pairs[:, 0], np.arange(len(windows) + 1))
        return cls(vocabulary, windows, (windows > 0).sum(axis=1), first, pairs[:, 1])


class ShardIndex:
    """FM-index of number sequences that 0 separates: counts and places of any phrase without 0.

    The last column of the sorted suffixes is held as a wavelet tree, one level for each bit.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        order = _suffix_order(symbols)
        last = symbols[order - 1]
        self.levels = max(1, int(symbols.max()).bit_length())
        self.before = np.searchsorted(symbols[order], np.arange((1 << self.levels) + 1))
        self.ones, self.zeros, level = [], [], last
        for bit in range(self.levels - 1, -1, -1):
            flags = (level >> bit) & 1
            self.ones.append(np.append(0, np.cumsum(flags, dtype=np.int32)))
            self.zeros.append(len(level) - int(self.ones[-1][-1]))
            level = np.concatenate([level[flags == 0], level[flags == 1]])
        self.last = last
        starts = np.append(True, symbols[:-1] == 0)
        self.sampled = (starts | (np.arange(len(symbols)) % SAMPLE == 0))[order]
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """First row of the suffixes that start with ``symbol``, moved on by its count above ``row``."""
        start = np.zeros_like(row)
        for k in range(self.levels):
            bit = (symbol >> (self.levels - 1 - k)) & 1
            ones = self.ones[k]
            start, row = (
                np.where(bit, self.zeros[k] + ones[i], i - ones[i]) for i in (start, row)
            )
        return self.before[symbol] + row - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffix rows that start with each phrase, by backward search."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for k in range(phrases.shape[1] - 1, -1, -1):
            on = np.flatnonzero((k < lengths) & (low < high))
            symbol = phrases[on, k]
            known = symbol < (1 << self.levels)
            high[on[~known]] = low[on[~known]]
            on, symbol = on[known], symbol[known]
            low[on], high[on] = self.step(symbol, low[on]), self.step(symbol, high[on])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffix rows, stepping back to the nearest sampled one."""
        rows, moved = rows.copy(), np.zeros(len(rows), np.int64)
        while len(on := np.flatnonzero(~self.sampled[rows])):
            rows[on] = self.step(self.last[rows[on]], rows[on])
            moved[on] += 1
        return self.positions[self.sample_rank[rows]] + moved


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the compared length; each separator counts as a symbol of its own."""
    n = len(symbols)
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends), symbols.astype(np.int64) + n)
    width, key = 1, rank
    while True:
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.append(0, np.cumsum(ranked[1:] != ranked[:-1]))
        if rank[order[-1]] == n - 1:
            return order
        following = np.zeros(n, np.int64)
        following[: n - width] = rank[width:] + 1
        key = rank * (n + 1) + following
        width *= 2


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, words: int = 13, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where documents repeat benchmark text: ``doc_id``, ``n_words``, ``spans`` and ``items``.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text`` of the benchmark; other columns are
    ignored. Words are runs of letters and digits, any character beyond ASCII included, with A-Z
    lower-cased. A match is a run of ``words`` words of an item; an item of fewer is matched whole.
    ``spans`` are the maximal ranges of word numbers inside matches, ``items`` the distinct ids whose
    text is found, ascending. A null or empty text has no words and no spans, and a benchmark
    without words matches nothing.

    The documents never move: each task indexes its share in shards of a few megabytes. The
    benchmark goes to the tasks in blocks of ``block_bytes``, one pass over the documents for each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = [_search(docs, phrases) for phrases in _blocks(benchmark, words, block_bytes)]
    if len(found) == 1:
        return found[0]
    spans = F.array_sort(F.flatten(F.collect_list("spans")))
    return (
        reduce(DataFrame.union, found)
        .groupBy("doc_id", "n_words")
        .agg(spans.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        .withColumn("spans", F.aggregate("spans", F.expr(f"cast(array() as {SPANS})"), _merge))
    )


def _merge(done, span):
    """Add a span to sorted disjoint ones, joining it to the last if they touch."""
    last = F.element_at(done, -1)
    joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
    touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"])
    return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
        F.concat(done, F.array(span))
    )


def _blocks(benchmark: DataFrame, words: int, block_bytes: int) -> Iterator[Phrases]:
    ids, texts, size = [], [], 0
    for item in benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").toLocalIterator():
        ids.append(item[0])
        texts.append(item[1])
        size += len(item[1].encode())
        if size >= block_bytes:
            yield Phrases.of(ids, texts, words)
            ids, texts, size = [], [], 0
    if ids or not size:
        yield Phrases.of(ids, texts, words)


def _search(docs: DataFrame, phrases: Phrases) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(phrases)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, "text"):
            yield _search_shard(batch, shared.value)

    return docs.mapInArrow(search, f"doc_id long, n_words long, spans {SPANS}, items array<long>")


def _shard(found: text.Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all runs of benchmark words that can hold a phrase, and each one's place."""
    place = np.minimum(np.searchsorted(phrases.vocabulary, found.hashes), len(phrases.vocabulary) - 1)
    numbers = np.where(phrases.vocabulary[place] == found.hashes, place + 1, 0).astype(np.int32)
    known = np.append(numbers > 0, False)
    breaks = np.zeros(len(known), bool)
    breaks[found.first] = True
    previous = np.append(False, known[:-1])
    starts = np.flatnonzero(known & (~previous | breaks))
    lengths = np.flatnonzero(previous & (~known | breaks)) - starts
    long = lengths >= phrases.lengths.min()
    starts, lengths = starts[long], lengths[long]
    places = text.ranges(starts, lengths + 1)
    symbols = np.append(numbers, 0)[places]
    symbols[np.cumsum(lengths + 1) - 1] = 0
    return symbols.astype(np.int64), places


def _search_shard(batch: pa.RecordBatch, phrases: Phrases) -> pa.RecordBatch:
    found = text.words(*text.utf8(batch.column("text")), text.LETTERS_AND_DIGITS)
    n, n_words = batch.num_rows, len(found.hashes)
    hit = np.zeros(n_words + 1, np.int64)
    pairs = np.zeros((0, 2), np.int64)
    symbols, places = _shard(found, phrases) if n_words and len(phrases.windows) else (np.zeros(0, np.int64),) * 2
    if len(symbols):
        index = ShardIndex(symbols)
        low, high = index.search(phrases.windows, phrases.lengths)
        counts = high - low
        window = np.repeat(np.arange(len(counts)), counts)
        starts = places[index.locate(text.ranges(low, counts))]
        np.add.at(hit, starts, 1)
        np.add.at(hit, starts + phrases.lengths[window], -1)
        rows = np.searchsorted(found.first, starts, side="right") - 1
        owners = phrases.first[window + 1] - phrases.first[window]
        items = phrases.items[text.ranges(phrases.first[window], owners)]
        pairs = np.unique(np.stack([np.repeat(rows, owners), items], axis=1), axis=0)
    inside = np.append(np.cumsum(hit[:-1]) > 0, False)
    breaks = np.zeros(n_words + 1, bool)
    breaks[found.first] = True
    previous = np.append(False, inside[:-1])
    starts = np.flatnonzero(inside & (~previous | breaks))
    ends = np.flatnonzero(previous & (~inside | breaks))
    rows = np.searchsorted(found.first, starts, side="right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array((x - found.first[rows]).astype(np.int32)) for x in (starts, ends)], names=["start", "end"]
    )
    every = np.arange(n + 1)
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id"),
            pa.array(found.counts.astype(np.int64)),
            pa.ListArray.from_arrays(np.searchsorted(rows, every).astype(np.int32), spans),
            pa.ListArray.from_arrays(np.searchsorted(pairs[:, 0], every).astype(np.int32), pairs[:, 1]),
        ],
        names=["doc_id", "n_words", "spans", "items"],
    )


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents are contaminated: at least a twentieth of their words lie in benchmark matches.

    Adds to each ``doc_id`` its ``n_words``, ``n_hit`` words inside matches, ``n_items`` and a SHA-256
    digest of the matched item ids, sorted as strings and joined by commas.
    """
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return benchmark_matches(docs, benchmark).select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        ((hits > 0) & (20 * hits >= F.col("n_words"))).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of the whole table ``documents`` with the table ``benchmark``."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
