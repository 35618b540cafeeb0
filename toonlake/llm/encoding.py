"""Byte-level BPE: each distinct word is encoded once, whatever the number of its occurrences."""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from toonlake.llm import text
from toonlake.sources.tables import read_table

# How a text is cut into words before merging, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes of text whose words are numbered together.
BLOCK_BYTES = 8 << 20


class _Numbers(dict):
    """Numbers keys from 0 in the order of their first use."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one line per token, its bytes in base 64 and its id."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def _token_bytes(ranks: bytes) -> list[bytes]:
    pairs = [line.split() for line in ranks.splitlines() if line]
    table = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        table[int(rank)] = base64.b64decode(token)
    return table


@lru_cache(maxsize=1)
def _word_encoder(ranks: bytes) -> tiktoken.Encoding:
    """Merges a whole string as one word, since texts are split beforehand."""
    merges = {token: i for i, token in enumerate(_token_bytes(ranks)) if token}
    return tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=merges, special_tokens={})


def encode(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN, decoded: bool = False) -> DataFrame:
    """Token ids of each whole text: ``doc_id`` and ``tokens``, packed little-endian unsigned 32-bit ids.

    With ``decoded``, the bytes that these ids stand for are added under that name, as :func:`decode` gives them.

    Takes ``doc_id`` and ``text``; other columns are ignored, repeated rows stay repeated. Null and
    empty texts have no tokens. Strings of special tokens are ordinary text.

    Texts are cut into words, and each block of texts keeps its words' numbers by position beside
    one list of its distinct words, both compressed. Those lists are shuffled by word, so that every task encodes
    the distinct words of its share once; the ids return to the blocks and take their positions.
    A word that fills a third of the corpus is one entry per block.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # In a fixed order, so that a block read again after the loss of an executor is the same block.
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").sortWithinPartitions("doc_id", "text")
    # Blocks have keys from 0 on, and shares of words negative ones: both move in one exchange.
    pieces = docs.mapInArrow(
        partial(_split, pattern=pattern, parts=parts),
        "key long, block long, packed binary, doc_ids array<long>, sizes array<int>",
    )

    def encode_words(table: pa.Table) -> pa.Table:
        return _encode_words(table, ranks)

    ids = pieces.groupBy("key").applyInArrow(encode_words, "block long, share long, packed binary")

    def assemble(blocks: pa.Table, words: pa.Table) -> pa.Table:
        texts = _assemble(blocks, words)
        # Decoded where they are put together, so that a task needs no second Python process.
        return texts.append_column("decoded", _token_texts(texts.column("tokens"), ranks)) if decoded else texts

    schema = "doc_id long, tokens binary" + ", decoded binary" * decoded
    return pieces.groupBy("key").cogroup(ids.groupBy("block")).applyInArrow(assemble, schema)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The bytes that packed ``tokens`` stand for: adds ``decoded`` to the rows; null has none."""
    schema = StructType([*encoded.schema, StructField("decoded", BinaryType())])
    return encoded.mapInArrow(partial(_decode, ranks=ranks), schema)


def _split(batches: Iterator[pa.RecordBatch], pattern: str, parts: int) -> Iterator[pa.RecordBatch]:
    find = regex.compile(pattern).findall
    block = TaskContext.get().partitionId() << 32
    for batch in text.slices(batches, "text", BLOCK_BYTES):
        numbers, sizes, codes = _Numbers(), [], []
        for value in batch.column("text"):
            found = find(value.as_py() or "")
            sizes.append(len(found))
            codes.append(np.fromiter(map(numbers.__getitem__, found), dtype=np.int32, count=len(found)))
        words = list(numbers)
        part = np.array([zlib.crc32(w.encode()) % parts for w in words], dtype=np.int32)
        order = np.argsort(part, kind="stable")
        used, starts = np.unique(part[order], return_index=True)
        lists = [_pack_words([words[i] for i in some]) for some in np.split(order, starts[1:])] if len(used) else []
        n = len(used)
        yield pa.RecordBatch.from_pydict(
            {
                "key": pa.array([*(-1 - used.astype(np.int64)).tolist(), block], pa.int64()),
                "block": pa.array([block] * (n + 1), pa.int64()),
                "packed": pa.array([*lists, _pack_numbers(np.concatenate([[len(words)], part, *codes]))], pa.binary()),
                "doc_ids": pa.array([None] * n + [batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "sizes": pa.array([None] * n + [np.array(sizes, np.int32)], pa.list_(pa.int32())),
            }
        )
        block += 1


def _pack_words(words: list[str]) -> bytes:
    """Words in one compressed string, parted by a byte that UTF-8 never uses."""
    return zstandard.compress(b"\xff".join(w.encode() for w in words))


def _unpack_words(packed: bytes) -> list[str]:
    return [w.decode() for w in zstandard.decompress(packed).split(b"\xff")]


def _pack_numbers(values: np.ndarray) -> bytes:
    """Numbers compressed with their lowest bytes first, then the next ones, which are mostly alike."""
    return zstandard.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _encode_words(table: pa.Table, ranks: bytes) -> pa.Table:
    """For the words of one share in each block, their numbers of ids and then the ids; a word is encoded once."""
    if table.column("key")[0].as_py() >= 0:
        return pa.schema({"block": pa.int64(), "share": pa.int64(), "packed": pa.binary()}).empty_table()
    encode_word = lru_cache(maxsize=None)(_word_encoder(ranks).encode_ordinary)
    packed = []
    for words in table.column("packed").to_pylist():
        ids = [encode_word(w) for w in _unpack_words(words)]
        sizes = [len(i) for i in ids]
        packed.append(_pack_numbers(np.fromiter(chain([len(ids)], sizes, *ids), np.int64)))
    return pa.table({"block": table.column("block"), "share": table.column("key"), "packed": pa.array(packed, pa.binary())})


def _assemble(blocks: pa.Table, words: pa.Table) -> pa.Table:
    """Put the ids of a block's words at the words' positions."""
    if not blocks.num_rows or blocks.column("key")[0].as_py() < 0:
        return pa.schema({"doc_id": pa.int64(), "tokens": pa.binary()}).empty_table()
    none = np.zeros(0, np.int64)
    shares = [_unpack_numbers(p) for p in words.sort_by([("share", "descending")]).column("packed").to_pylist()]
    lengths = np.concatenate([none, *(s[1 : 1 + s[0]] for s in shares)])
    ids = np.concatenate([none, *(s[1 + s[0] :] for s in shares)]).astype("<u4")
    # Shares come by part; words are numbered by first use, so frequent ones have small numbers.
    codes = _unpack_numbers(blocks.column("packed")[0].as_py())
    parts, codes = codes[1 : 1 + codes[0]], codes[1 + codes[0] :]
    number = np.argsort(parts, kind="stable")
    at, sizes = np.empty_like(lengths), np.empty_like(lengths)
    at[number], sizes[number] = np.cumsum(lengths) - lengths, lengths
    at, sizes = at[codes], sizes[codes]
    tokens = ids[text.ranges(at, sizes)]
    per_text = np.asarray(blocks.column("sizes").combine_chunks().flatten()).astype(np.int64)
    ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(per_text))]
    packed = pa.Array.from_buffers(
        pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64) * 4), pa.py_buffer(tokens)]
    )
    doc_ids = blocks.column("doc_ids").combine_chunks().flatten()
    return pa.table({"doc_id": doc_ids, "tokens": packed.cast(pa.binary())})


def _token_texts(packed: pa.Array | pa.ChunkedArray, ranks: bytes) -> pa.Array:
    table = _token_bytes(ranks)
    decoded = (
        None if t is None else b"".join(map(table.__getitem__, np.frombuffer(t, "<u4").tolist()))
        for t in (value.as_py() for value in packed)
    )
    return pa.array(decoded, pa.binary())


def _decode(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    for batch in text.slices(batches, "tokens"):
        yield batch.append_column("decoded", _token_texts(batch.column("tokens"), ranks))


def encode_with_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Encode ``docs`` and check them by decoding: ``doc_id``, packed ``tokens`` as ``encode`` has them, ``n_tokens``,
    and SHA-256 digests of the ids and of the decoded bytes.

    ``rank_file`` defaults to the many-language vocabulary in the folder that TOKENIZER_DIR names.
    """
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encode(docs, ranks, decoded=True).select(
        "doc_id",
        "tokens",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the whole table ``documents``."""
    return encode_with_digests(read_table(spark, folder, "documents")).drop("tokens")
