"""Packing into windows: every token once, full windows, and the ids of the published tokenizer."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from toonlake.llm import encoding, packing

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, tokens string, window double"


@pytest.fixture(scope="module")
def ranks():
    return encoding.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def _texts() -> list[str | None]:
    rng = random.Random(3)
    words = "stone river été ñandú 42 quick-amber <|endoftext|> I'm   field\n".split(" ")
    texts = [" ".join(rng.choices(words, k=int(rng.paretovariate(0.7) * 20) % 4000)) for _ in range(300)]
    return [*texts, None, "", " \n ", texts[0], "a" * 5000, "word " * 9000]


def _check(pieces, texts: dict, ids_of) -> dict:
    """All laws of a packing; returns the tokens of each sequence with its window."""
    documents, sequences = {}, {}
    for p in pieces:
        assert len(p.tokens) == 4 * p.length > 0
        documents.setdefault(p.doc_id, []).append(p)
        sequences.setdefault((p.sequence_id, p.window, p.step_group), []).append(p)
    assert set(documents) == set(texts)
    for doc_id, own in documents.items():
        own.sort(key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.tokens) for p in own), "<u4").tolist()
        assert ids == [*ids_of(texts[doc_id] or ""), packing.END_ID]
        assert {p.doc_tokens for p in own} == {len(ids)}
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
    assert len({s for s, _, _ in sequences}) == len(sequences)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
    return {key: sum(p.length for p in own) for key, own in sequences.items()}


def test_every_token_has_one_place_and_windows_are_full(spark, ranks, tokenizer):
    texts = dict(enumerate(_texts()))
    docs = spark.createDataFrame([(i, t, "clash", 1.0) for i, t in texts.items()], SCHEMA).repartition(3)
    filled = _check(packing.pack(docs, ranks, step_tokens=8192).collect(), texts, lambda t: tokenizer.encode(t, add_special_tokens=False).ids)
    assert all(tokens <= window for (_, window, _), tokens in filled.items())
    assert sum(tokens < window for (_, window, _), tokens in filled.items()) <= 3  # one for each task
    assert 1024 in {window for _, window, _ in filled} and len({window for _, window, _ in filled}) > 1


def test_steps_hold_as_many_tokens_and_like_shares_of_long_pieces():
    rng = random.Random(1)

    def sequence(n: int) -> list[packing.Piece]:
        return [packing.Piece(0, 0, np.zeros(1024 // n, "<u4"), 1024)] * n

    sequences = [sequence(rng.choice([1, 2, 4, 64])) for _ in range(800)]
    groups = np.array(packing.deal(sequences, 8))
    work = np.array([sum(len(p.ids) ** 2 for p in s) for s in sequences])
    assert np.bincount(groups).tolist() == [100] * 8
    shares = np.bincount(groups, weights=work)
    assert shares.max() < 1.05 * shares.min()


def test_one_document_more_than_fits_a_window_is_cut_and_tiny_tables_work(spark, ranks):
    docs = spark.createDataFrame([(1, "stone " * 1100, "", 0.0)], SCHEMA).coalesce(1)
    windows = {(p.window, p.length) for p in packing.pack(docs, ranks).collect()}
    assert (1024, 1024) in windows and len(windows) > 1
    assert packing.pack(docs.limit(0), ranks).collect() == []


def test_repeated_rows_are_packed_as_often_as_they_occur(spark, ranks):
    docs = spark.createDataFrame([(1, "stone river", "", 0.0)] * 3, SCHEMA).coalesce(1)
    pieces = packing.pack(docs, ranks).collect()
    assert sum(p.length for p in pieces) == 3 * pieces[0].doc_tokens


def test_long_white_space_gets_the_ids_of_shorter_runs_and_special_strings_one_id(ranks, tokenizer):
    for value in ("a" + " " * 3000 + "b", "x<|endoftext|>\n\n  y's", "<|endoftext|>", ""):
        assert packing._ids_by_word(value, ranks) == tokenizer.encode(value, add_special_tokens=False).ids
        assert packing.token_ids(value, ranks).tolist() == packing._ids_by_word(value, ranks)
    assert len(packing.token_ids(" " * 1_500_000, ranks))
