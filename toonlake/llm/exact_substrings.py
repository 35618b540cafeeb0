"""Removal of long byte strings that occur earlier in the corpus, found by suffix arrays over shards."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toonlake.llm import text
from toonlake.llm.suffixes import common_prefixes, suffix_array
from toonlake.sources.tables import read_table

# Each string is sent where its anchor leads: the part of this many bytes with the least hash.
ANCHOR = 32
# Bytes sorted in one suffix array.
SHARD_BYTES = 1 << 20
# An anchor with more distinct surroundings than this is split by whole strings, so no group grows with the corpus.
SURROUNDINGS = 20_000

SPANS = "array<struct<start:int,end:int>>"


def remove_repeats(docs: DataFrame, length: int = 100, as_text: bool = False) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier in the corpus.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored. Earlier means in a smaller
    ``doc_id``, or before it in the same text; overlapping copies count, and strings are judged on
    the texts as given. Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte ranges,
    in order) and ``kept`` (the other bytes). With ``as_text``, ``kept`` is a string, without the
    characters that a range cuts through. A null text is empty, and a text shorter than ``length``
    is kept whole.

    Equal strings have equal anchors, so all copies of a string meet in one shard. Only anchors that
    occur more than once are followed, and equal surroundings of an anchor within a block of texts
    travel once. Each shard then sorts its suffixes: strings that share ``length`` bytes stand side
    by side, and all but the earliest of them are removed.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id"), F.lit(math.ceil(size / text.SLICE_BYTES) or 1))
    # Three steps read the texts by block; Spark moves them once and reuses that exchange.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("block", block)

    def name(texts: pa.Table) -> pa.Table:
        return _anchors(texts, length, parts)

    def cut(texts: pa.Table, anchors: pa.Table) -> pa.Table:
        return _surroundings(texts, anchors, length)

    def keep(texts: pa.Table, spans: pa.Table) -> pa.Table:
        return _kept(texts, spans, as_text)

    repeated = (
        texts.groupBy("block")
        .applyInArrow(name, "block long, part int, anchors array<long>, counts array<int>")
        .groupBy("part")
        .applyInArrow(_repeated_anchors, "block long, anchors array<long>, split array<boolean>")
    )
    spans = (
        texts.groupBy("block")
        .cogroup(repeated.groupBy("block"))
        .applyInArrow(cut, "block long, anchor long, doc_id long, start int, end int, piece binary")
        .repartition(parts, "anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(partial(_repeats, length=length), "block long, doc_id long, start int, end int")
    )
    kind = "string" if as_text else "binary"
    return (
        texts.groupBy("block")
        .cogroup(spans.groupBy("block"))
        .applyInArrow(keep, f"doc_id long, n_bytes long, spans {SPANS}, kept {kind}")
    )


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut texts into overlapping pieces that together hold every string of ``length`` bytes once.

    All strings of a piece share an anchor. Returns each piece's start, end, anchor and hash.
    """
    none = (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    n = len(data)
    if n < length:
        return none
    grams = text.gram_hashes(data, ANCHOR)
    bits = np.uint64(max(24, n.bit_length()))
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    choices, width = length - ANCHOR + 1, 1
    while width * 2 <= choices:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if rest := choices - width:
        least = np.minimum(least[:-rest], least[rest:])
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int32 if n < 1 << 31 else np.int64)
    # A string that starts in the last bytes of a text would leave it.
    whole = np.ones(len(place), bool)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        whole[max(start, end - length + 1) : end] = False
    new = whole.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~whole[:-1]
    new = np.flatnonzero(new)
    if not len(new):
        return none
    ends = new + np.add.reduceat(whole, new, dtype=np.int64) + length - 1
    return new, ends, grams[place[new]], text.span_hashes(data, new, ends)


def _in_order(table: pa.Table) -> pa.Table:
    return table.take(pc.sort_indices(table.column("doc_id")))


def _anchors(texts: pa.Table, length: int, parts: int) -> pa.Table:
    """List the anchors of a block of texts, by part, with their numbers of distinct surroundings."""
    _, _, anchors, hashes = _pieces(*text.utf8(_in_order(texts).column("text")), length)
    names, times = np.unique(anchors, return_counts=True)
    distinct = np.searchsorted(names, anchors[np.unique(hashes, return_index=True)[1]])
    counts = np.bincount(distinct, minlength=len(names))
    # An anchor that occurs twice here is repeated, even in equal surroundings.
    counts = np.maximum(counts, np.minimum(times, 2))
    part = (text.mix(names) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    used, starts = np.unique(part[order], return_index=True)
    ends = np.append(starts, len(names)).astype(np.int32)
    return pa.table(
        {
            "block": pa.array([texts.column("block")[0].as_py()] * len(used), pa.int64()),
            "part": used,
            "anchors": pa.ListArray.from_arrays(ends, pa.array(names[order].view(np.int64))),
            "counts": pa.ListArray.from_arrays(ends, pa.array(counts[order].astype(np.int32))),
        }
    )


def _flat(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.asarray(c.flatten()) for c in table.column(column).chunks)])


def _repeated_anchors(table: pa.Table) -> pa.Table:
    """Tell each block which of its anchors occur elsewhere too, and which have very many surroundings."""
    anchors, counts = _flat(table, "anchors", np.int64), _flat(table, "counts", np.int32)
    sizes = np.asarray(pc.list_value_length(table.column("anchors")))
    _, which = np.unique(anchors, return_inverse=True)
    total = np.bincount(which, weights=counts)[which]
    repeated = total > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[repeated]
    ends = np.searchsorted(rows, np.arange(len(sizes) + 1)).astype(np.int32)
    return pa.table(
        {
            "block": table.column("block"),
            "anchors": pa.ListArray.from_arrays(ends, pa.array(anchors[repeated])),
            "split": pa.ListArray.from_arrays(ends, pa.array(total[repeated] > SURROUNDINGS)),
        }
    )


def _surroundings(texts: pa.Table, repeated: pa.Table, length: int) -> pa.Table:
    """The distinct pieces around repeated anchors; later copies within the block are spans to remove."""
    texts = _in_order(texts)
    data, offsets = text.utf8(texts.column("text"))
    starts, ends, anchors, hashes = _pieces(data, offsets, length)
    known, split = _flat(repeated, "anchors", np.int64).view(np.uint64), _flat(repeated, "split", bool)
    order = np.argsort(known)
    known, split = np.append(known[order], np.uint64(0)), np.append(split[order], False).astype(bool)
    place = np.searchsorted(known[:-1], anchors)
    used = np.flatnonzero((known[place] == anchors) & (place < len(known) - 1))
    starts, ends, anchors, hashes, split = starts[used], ends[used], anchors[used], hashes[used], split[place[used]]
    first = np.zeros(len(hashes), bool)
    first[np.unique(hashes, return_index=True)[1]] = True
    large = np.flatnonzero(first & split)
    if len(large):
        # Each string on its own, with itself as its anchor.
        counts = ends[large] - starts[large] - length + 1
        single = text.ranges(starts[large], counts)
        small = ~(first & split)
        starts, ends = np.append(starts[small], single), np.append(ends[small], single + length)
        anchors = np.append(anchors[small], text.span_hashes(data, single, single + length))
        first = np.append(first[small], np.ones(len(single), bool))
    copies = np.flatnonzero(~first)
    if len(copies):
        # Copies that touch become one range.
        reach = np.maximum.accumulate(ends[copies])
        owner = np.searchsorted(offsets, starts[copies], side="right")
        new = np.flatnonzero(np.append(True, (starts[copies][1:] > reach[:-1]) | (owner[1:] != owner[:-1])))
        ends = np.append(ends[first], reach[np.append(new[1:], len(copies)) - 1])
        starts = np.append(starts[first], starts[copies][new])
        anchors = np.append(anchors[first], anchors[copies][new])
        first = np.arange(len(starts)) < first.sum()
    row = np.searchsorted(offsets, starts, side="right") - 1
    sizes = np.where(first, ends - starts, 0)
    pieces = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [
            pa.array(first).buffers()[1],
            pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int64)),
            pa.py_buffer(data[text.ranges(starts, sizes)]),
        ],
    )
    return pa.table(
        {
            "block": np.full(len(starts), texts.column("block")[0].as_py() if texts.num_rows else 0),
            "anchor": anchors.view(np.int64),
            "doc_id": texts.column("doc_id").take(pa.array(row)),
            "start": (starts - offsets[row]).astype(np.int32),
            "end": (ends - offsets[row]).astype(np.int32),
            "piece": pieces.cast(pa.binary()),
        }
    )


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join and cut sorted rows into shards of about equal size that never part the rows of an anchor."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in text.slices(batches, "piece", SHARD_BYTES // 4):
        anchors = np.asarray(batch.column("anchor"))
        if size >= SHARD_BYTES:
            same = int(np.searchsorted(anchors != np.asarray(held[-1].column("anchor"))[-1], True))
            if same < len(anchors):
                yield pa.Table.from_batches([*held, batch.slice(0, same)])
                held, size, batch = [], 0, batch.slice(same)
        held.append(batch)
        size += batch.column("piece").nbytes
    if held:
        yield pa.Table.from_batches(held)


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for shard in _shards(batches):
        done = pc.is_null(shard.column("piece"))
        yield from shard.filter(done).select(["block", "doc_id", "start", "end"]).to_batches()
        shard = shard.filter(pc.invert(done))
        data, offsets = text.utf8(shard.column("piece"))
        sizes = np.diff(offsets)
        hashes = text.span_hashes(data, offsets[:-1], offsets[1:])
        first = np.zeros(len(sizes), bool)
        first[np.unique(hashes, return_index=True)[1]] = True
        rows = np.flatnonzero(first)
        copies = np.flatnonzero(~first)
        starts = np.asarray(shard.column("start")).astype(np.int64)
        found = [(copies, starts[copies], starts[copies] + sizes[copies])]
        if len(rows) < len(sizes) or len(np.unique(np.asarray(shard.column("anchor")))) < len(sizes):
            found.append(_later(data, offsets, rows, starts, length))
        row, start, end = (np.concatenate(x) for x in zip(*found))
        yield pa.RecordBatch.from_arrays(
            [
                shard.column("block").combine_chunks().take(pa.array(row)),
                shard.column("doc_id").combine_chunks().take(pa.array(row)),
                pa.array(start.astype(np.int32)),
                pa.array(end.astype(np.int32)),
            ],
            names=["block", "doc_id", "start", "end"],
        )


def _later(data, offsets, rows, starts, length) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges covered by strings of the given rows' pieces that stand in an earlier piece or place too."""
    sizes = offsets[rows + 1] - offsets[rows]
    joined = data[text.ranges(offsets[rows], sizes)]
    heads = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(rows)), sizes)
    whole = np.arange(len(joined)) - heads[row] + length <= sizes[row]
    order = suffix_array(joined)
    shared = common_prefixes(joined, order)[order] >= length
    shared[:1] = False
    group = np.cumsum(~shared)[whole[order]]
    place = order[whole[order]]
    # Pieces stand in the order of the corpus within an anchor, so the smallest place is the earliest.
    earliest = np.full(len(joined) + 1, len(joined))
    np.minimum.at(earliest, group, place)
    later = np.sort(place[place > earliest[group]])
    new = np.append(True, (later[1:] != later[:-1] + 1) | (row[later[1:]] != row[later[:-1]]))[: len(later)]
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(later)))
    at = later[begin]
    start = starts[rows[row[at]]] + at - heads[row[at]]
    return rows[row[at]], start, start + count + length - 1


def _kept(texts: pa.Table, spans: pa.Table, as_text: bool) -> pa.Table:
    """Merge each text's spans and cut them out."""
    texts = _in_order(texts)
    data, offsets = text.utf8(texts.column("text"))
    row = np.searchsorted(np.asarray(texts.column("doc_id")), np.asarray(spans.column("doc_id")))
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, offsets[row] + np.asarray(spans.column("start")), 1)
    np.add.at(inside, offsets[row] + np.asarray(spans.column("end")), -1)
    gone = np.cumsum(inside)[:-1] > 0
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    before, after = np.append(False, gone), np.append(gone, False)
    starts, ends = np.flatnonzero(after & (~before | breaks)), np.flatnonzero(before & (~after | breaks))
    owner = np.searchsorted(offsets, starts, side="right") - 1
    ranges = pa.StructArray.from_arrays(
        [pa.array((x - offsets[owner]).astype(np.int32)) for x in (starts, ends)], names=["start", "end"]
    )
    left = np.append(0, np.cumsum(~gone))[offsets]
    rest = data[~gone].tobytes()
    kept = [rest[a:b] for a, b in zip(left[:-1], left[1:])]
    if as_text:
        kept = [k.decode("utf-8", "ignore") for k in kept]
    return pa.table(
        {
            "doc_id": texts.column("doc_id"),
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(offsets))).astype(np.int32), ranges),
            "kept": pa.array(kept, pa.string() if as_text else pa.binary()),
        }
    )


def repeated_substrings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each text of the whole table ``documents`` without repeated strings of 100 bytes."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
