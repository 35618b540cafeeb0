"""Near-duplicate documents: one-permutation MinHash, banded buckets and star-shaped candidates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toonlake.llm import text
from toonlake.llm.components import connected_components
from toonlake.session import stored
from toonlake.sources.tables import read_table

# At a similarity of 0.85, 20 bands of 4 rows miss a pair in fewer than one of a million cases.
BANDS, ROWS = 20, 4
# 64-bit numbers of a set's parity sketch.
PARITY = 16


def near_duplicates(docs: DataFrame, threshold: int = 80, words: int = 5) -> DataFrame:
    """Groups of documents whose sets of word shingles have a Jaccard similarity of ``threshold`` percent or more.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored. Words are runs of bytes other
    than ASCII white space, with A-Z lower-cased; a text of fewer than ``words`` words is one shingle.
    Returns for each document ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (whether that is its own). Null, empty and blank texts have no
    shingles and are linked with nothing. An empty table gives an empty result.

    Documents of equal sets are one class from the start, so copies never meet in a bucket. Classes
    that share a band are candidates. In each bucket all members are compared with one centre, the
    member found in the fullest buckets: in a group of edited copies that is their common original.
    Only members left in different components are compared with others, and only if their parity
    sketches allow a link. Every link is confirmed on the full sets.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(
        docs.mapInArrow(
            partial(_sketch, words=words),
            "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, parity array<long>",
        ),
        "sketches",
    )
    by_set = ["set_a", "set_b", "n_shingles"]
    classes = stored(
        sketches.where("n_shingles > 0")
        .groupBy(*by_set)
        .agg(F.min("doc_id").alias("class"), F.any_value("bands").alias("bands"), F.any_value("parity").alias("parity")),
        "classes",
    )
    components = connected_components(_links(docs, classes, threshold, words))
    classes = classes.select("class", *by_set).join(
        components.withColumnRenamed("node", "class"), "class", "left"
    )
    found = classes.select(*by_set, F.coalesce("component", "class").alias("component_id"))
    return sketches.join(found, by_set, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def _links(docs: DataFrame, classes: DataFrame, threshold: int, words: int) -> DataFrame:
    """Confirmed links (``a``, ``b``) between classes, enough to connect all that are linked at all."""
    rows = classes.select("class", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    rows = stored(rows.join(shared, "bucket"), "buckets")
    weights = rows.groupBy("class").agg(F.sum("size").alias("weight"))
    members = stored(classes.select("class", "n_shingles", "parity").join(weights, "class"), "members")
    rows = rows.select("class", "bucket").join(members, "class")
    texts = stored(docs.join(members.select(F.col("class").alias("doc_id")), "doc_id"), "candidate-texts")

    centres = rows.groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("class")).alias("negative"))).alias("best"))
    centres = centres.select("bucket", (-F.col("best.negative")).alias("class")).join(_renamed(members), "class")
    stars = _pairs(rows, centres.withColumnRenamed("class", "other"), F.lit(True), threshold)
    found = stored(_confirmed(stars, texts, threshold, words), "links")
    links = found.where("linked").select("a", "b")

    components = connected_components(links).withColumnRenamed("node", "class")
    rows = rows.join(components, "class", "left").withColumn("component", F.coalesce("component", "class"))
    parts = rows.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
    largest = largest.where("parts > 1").select("bucket", F.col("main.component").alias("main"))
    rows = stored(rows.join(largest, "bucket"), "buckets-apart")
    apart = _renamed(rows.where("component <> main").drop("main", "weight")).withColumnsRenamed(
        {"class": "other", "component": "other_component"}
    )
    rest = _pairs(rows, apart, F.col("component") != F.col("other_component"), threshold)
    rest = _confirmed(rest.join(found, ["a", "b"], "left_anti"), texts, threshold, words)
    return links.union(rest.where("linked").select("a", "b"))


def _renamed(members: DataFrame) -> DataFrame:
    return members.drop("weight").withColumnsRenamed({"n_shingles": "other_shingles", "parity": "other_parity"})


def _pairs(rows: DataFrame, others: DataFrame, wanted: Column, threshold: int) -> DataFrame:
    """Distinct pairs of classes that share a bucket and may be similar enough.

    Each shingle flips one bit of a set's parity sketch, so two sketches differ in at most as many
    bits as the sets differ in shingles. That rules pairs out without ever losing a link.
    """
    bits = F.zip_with("parity", "other_parity", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(bits, F.lit(0), lambda n, x: n + x)
    both = F.col("n_shingles") + F.col("other_shingles")
    possible = (100 + threshold) * differing <= (100 - threshold) * both
    return (
        rows.join(others, "bucket")
        .where((F.col("class") != F.col("other")) & wanted & possible)
        .select(F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b"))
        .distinct()
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, threshold: int, words: int) -> DataFrame:
    """Whether the shingle sets of each pair are as similar as asked: ``a``, ``b``, ``linked``."""
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return (
        pairs.join(first, "a")
        .join(second, "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(partial(_compare, threshold=threshold, words=words), "a long, b long, linked boolean")
    )


def _shingles(column: pa.Array, words: int) -> np.ndarray:
    found = text.words(*text.utf8(column), text.NOT_SPACE)
    hashes, _, rows = text.windows(found, words)
    return text.distinct_per_row(hashes, rows)


def _compare(batches: Iterator[pa.RecordBatch], threshold: int, words: int) -> Iterator[pa.RecordBatch]:
    for batch in text.slices(batches, "text_a", text.SLICE_BYTES // 2):
        a, b = (_shingles(batch.column(c), words) for c in ("text_a", "text_b"))
        n = batch.num_rows
        sizes = np.bincount(text.split_keys(a)[0], minlength=n) + np.bincount(text.split_keys(b)[0], minlength=n)
        both = np.bincount(text.split_keys(np.intersect1d(a, b, assume_unique=True))[0], minlength=n)
        linked = 100 * both >= threshold * (sizes - both)
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(linked)], names=["a", "b", "linked"]
        )


def _donors(bins: int) -> np.ndarray:
    """For each bin, all bins in a fixed random order: an empty bin takes the value of the first filled one."""
    order = np.random.default_rng(7)
    return np.stack([order.permutation(bins) for _ in range(bins)])


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    bins = BANDS * ROWS
    donors = _donors(bins)
    for batch in text.slices(batches, "text"):
        n = batch.num_rows
        rows, values = text.split_keys(_shingles(batch.column("text"), words))
        sizes = np.bincount(rows, minlength=n)
        digests = np.zeros((2, n), dtype=np.uint64)
        filled = np.flatnonzero(sizes)
        if len(filled):
            heads = (np.cumsum(sizes) - sizes)[filled]
            for k in (0, 1):
                digests[k, filled] = np.add.reduceat(text.mix(values + np.uint64(k << 60)), heads)
        # One permutation cut into bins: values ascend within a row, so a bin's first one is its minimum.
        place = (values * np.uint64(bins)) >> np.uint64(64 - text.ROW_BITS)
        cell = rows * bins + place.astype(np.int64)
        lowest = np.flatnonzero(np.diff(cell, prepend=-1))
        sketch = np.zeros(n * bins, dtype=np.uint64)
        has = np.zeros(n * bins, dtype=bool)
        sketch[cell[lowest]], has[cell[lowest]] = values[lowest], True
        sketch, has = sketch.reshape(n, bins), has.reshape(n, bins)
        sparse = np.flatnonzero(has.any(axis=1) & ~has.all(axis=1))
        some, dense = has[sparse], sketch[sparse].copy()
        for b in range(bins):
            source = donors[b][some[:, donors[b]].argmax(axis=1)]
            dense[:, b] = np.where(some[:, b], dense[:, b], sketch[sparse, source])
        sketch[sparse] = dense
        bits = np.bincount(
            rows * (64 * PARITY) + (text.mix(values) % np.uint64(64 * PARITY)).astype(np.int64),
            minlength=n * 64 * PARITY,
        )
        parity = np.packbits((bits & 1).astype(np.uint8)).view(np.int64)
        keys = (sketch.reshape(n, BANDS, ROWS) * text.seeds(ROWS)).sum(axis=2, dtype=np.uint64)
        keys = text.mix(keys + text.seeds(BANDS, 500)).view(np.int64)
        counts = np.where(sizes > 0, BANDS, 0)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes.astype(np.int64)),
                *(pa.array(d.view(np.int64)) for d in digests),
                pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), keys[sizes > 0].ravel()
                ),
                pa.ListArray.from_arrays((np.arange(n + 1) * PARITY).astype(np.int32), parity),
            ],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "parity"],
        )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole table ``documents``, at a similarity of 0.85 on five-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), threshold=85)
