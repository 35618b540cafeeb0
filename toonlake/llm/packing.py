"""Packing of tokenised documents into training windows of several lengths, with next to no padding."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toonlake.llm import encoding, text
from toonlake.sources.tables import read_table

# Lengths of windows in tokens, longest first, each half of the one before.
WINDOWS = (1024, 512, 256, 128)
# Tokens of the windows that make one training step.
STEP_TOKENS = 1 << 17
# Tokens that a task gathers before it packs them.
HELD_TOKENS = 4 << 20
# The id that ends a document, and the one string of a text that stands for a token of its own.
END_ID = 0
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

SCHEMA = (
    "doc_id long, start long, length long, tokens binary, doc_tokens long,"
    " sequence_id long, offset long, window int, step_group long"
)


def pack(
    docs: DataFrame, ranks: bytes, windows: tuple[int, ...] = WINDOWS, step_tokens: int = STEP_TOKENS
) -> DataFrame:
    """Pieces of all documents, each at its place in a sequence of at most ``windows[0]`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored, and repeated rows are packed as often
    as they occur. A document is its text's token ids and one ``END_ID``; a null or empty text is
    that id alone. Every id lies in exactly one piece. Returns per piece: ``doc_id``, ``start`` (ids
    of the document before it), ``length``, ``tokens`` (packed little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence), ``window`` (the length the
    sequence is padded to) and ``step_group``.

    Documents are routed by length. One longer than the longest window fills windows of its own,
    and its rest goes on like a short document. The others open windows of the least length that
    holds them, whose gaps take the longest shorter pieces that fit; only where none fits is a piece
    cut. So all windows are full but the last one of each task. Windows of one length are dealt
    to steps of ``step_tokens`` tokens, such that each step has a like share of long and short
    pieces, hence of attention work; the last step of each length in a task may be smaller.

    Each task packs its own partition as a stream: no row moves between tasks, and memory is bounded by
    ``HELD_TOKENS`` and the longest single text. An empty table gives no rows.
    """
    # In a fixed order, so that a partition packed again after the loss of an executor is packed alike.
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").sortWithinPartitions("doc_id", "text")
    return docs.mapInArrow(partial(_pack_partition, ranks=ranks, windows=windows, step_tokens=step_tokens), SCHEMA)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


class Stock:
    """Pieces to be packed, found by their length in constant time."""

    def __init__(self, longest: int):
        self.by_length: list[list[Piece]] = [[] for _ in range(longest + 1)]
        self.lengths = 0  # bit n is set if there is a piece of length n
        self.tokens = 0

    def put(self, piece: Piece) -> None:
        n = len(piece.ids)
        self.by_length[n].append(piece)
        self.lengths |= 1 << n
        self.tokens += n

    def longest(self, most: int) -> int:
        """The largest length of a piece up to ``most``; 0 if there is none."""
        return max((self.lengths & ((2 << most) - 1)).bit_length() - 1, 0)

    def _take(self, n: int) -> Piece:
        piece = self.by_length[n].pop()
        if not self.by_length[n]:
            self.lengths ^= 1 << n
        self.tokens -= n
        return piece

    def fill(self, window: int) -> list[Piece]:
        """Pieces that fill a window: the longest that fit, and a cut one where none does."""
        filled, gap = [], window
        while gap and self.lengths:
            if n := self.longest(gap):
                piece = self._take(n)
            else:
                longer = self.lengths >> gap
                doc_id, start, ids, total = self._take(gap + (longer & -longer).bit_length() - 1)
                self.put(Piece(doc_id, start + gap, ids[gap:], total))
                piece = Piece(doc_id, start, ids[:gap], total)
            filled.append(piece)
            gap -= len(piece.ids)
        return filled


def fill_windows(stock: Stock, windows: tuple[int, ...], last: bool) -> Iterator[tuple[int, list[Piece]]]:
    """Windows filled from the stock, with their lengths; unless these are the ``last``, what fills none stays."""
    for window, shorter in zip(windows, (*windows[1:], 0)):
        while stock.tokens >= window and (last or stock.longest(window) > shorter):
            yield window, stock.fill(window)
    if last and stock.tokens:
        yield windows[-1], stock.fill(windows[-1])


def deal(sequences: list[list[Piece]], groups: int) -> list[int]:
    """A group for each sequence, all of one size, so that the groups' attention work is about equal."""
    work = np.array([sum(len(p.ids) ** 2 for p in s) for s in sequences])
    rank = np.empty(len(work), np.int64)
    rank[np.argsort(-work, kind="stable")] = np.arange(len(work))
    turn, place = np.divmod(rank, groups)
    return np.where(turn % 2, groups - 1 - place, place).tolist()


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> tiktoken.Encoding:
    merges = {token: i for i, token in enumerate(encoding._token_bytes(ranks)) if token}
    return tiktoken.Encoding(
        "packing", pat_str=encoding.SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=SPECIAL_TOKENS
    )


def token_ids(value: str, ranks: bytes) -> np.ndarray:
    """The ids of a text, in which a special token's string stands for that token."""
    try:
        return _encoder(ranks).encode_to_numpy(value, allowed_special="all")
    except ValueError:  # its matcher gives up on white space of about a million characters
        return np.array(_ids_by_word(value, ranks), np.uint32)


def _ids_by_word(value: str, ranks: bytes) -> list[int]:
    encode, special = encoding._word_encoder(ranks).encode_ordinary, "|".join(map(regex.escape, SPECIAL_TOKENS))
    parts = regex.split(f"({special})", value)
    words = [[p] if p in SPECIAL_TOKENS else regex.findall(encoding.SPLIT_PATTERN, p) for p in parts]
    return [i for w in chain(*words) for i in ([SPECIAL_TOKENS[w]] if w in SPECIAL_TOKENS else encode(w))]


def _documents(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in text.slices(batches, "text"):
        for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            yield doc_id, np.append(token_ids(value.as_py() or "", ranks), END_ID).astype("<u4")


def _pack_partition(
    batches: Iterator[pa.RecordBatch], ranks: bytes, windows: tuple[int, ...], step_tokens: int
) -> Iterator[pa.RecordBatch]:
    stock, held = Stock(windows[0]), 0
    ready: dict[int, list[list[Piece]]] = {w: [] for w in windows}
    sequence_id = step_group = TaskContext.get().partitionId() << 33

    def steps(last: bool) -> Iterator[pa.RecordBatch]:
        nonlocal sequence_id, step_group
        for window, pieces in fill_windows(stock, windows, last):
            ready[window].append(pieces)
        for window, sequences in ready.items():
            size = max(step_tokens // window, 1)
            whole = len(sequences) // size
            for some, groups in ((sequences[: whole * size], whole), (sequences[whole * size :] if last else [], 1)):
                if some:
                    yield _rows(some, window, sequence_id, [step_group + g for g in deal(some, groups)])
                    sequence_id += len(some)
                    step_group += groups
            del sequences[: whole * size]

    for doc_id, ids in _documents(batches, ranks):
        whole = len(ids) // windows[0] * windows[0]
        for start in range(0, whole, windows[0]):
            ready[windows[0]].append([Piece(doc_id, start, ids[start : start + windows[0]], len(ids))])
        if whole < len(ids):
            stock.put(Piece(doc_id, whole, ids[whole:].copy(), len(ids)))
        held += len(ids)
        if held >= HELD_TOKENS:
            yield from steps(last=False)
            held = 0
    yield from steps(last=True)


def _rows(sequences: list[list[Piece]], window: int, first_id: int, groups: list[int]) -> pa.RecordBatch:
    pieces = [p for s in sequences for p in s]
    lengths = np.array([len(p.ids) for p in pieces], np.int64)
    counts = np.array([len(s) for s in sequences])
    before = np.cumsum(lengths) - lengths
    firsts = np.cumsum(counts) - counts
    return pa.RecordBatch.from_arrays(
        [
            pa.array([p.doc_id for p in pieces], pa.int64()),
            pa.array([p.start for p in pieces], pa.int64()),
            pa.array(lengths),
            pa.array([p.ids.tobytes() for p in pieces], pa.binary()),
            pa.array([p.doc_tokens for p in pieces], pa.int64()),
            pa.array(np.repeat(first_id + np.arange(len(sequences)), counts)),
            pa.array(before - np.repeat(before[firsts], counts)),
            pa.array(np.full(len(pieces), window, np.int32)),
            pa.array(np.repeat(groups, counts).astype(np.int64)),
        ],
        names=[field.split()[0] for field in SCHEMA.split(",")],
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents`` packed into windows; each piece's ids are given by their CRC-32."""
    ranks = encoding.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    packed = pack(read_table(spark, folder, "documents"), ranks)
    digest = F.crc32("tokens").alias("ids_crc32")
    return packed.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset", "window", "step_group"
    )
