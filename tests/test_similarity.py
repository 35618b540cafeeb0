"""Content vectors, exact and approximate neighbours, and genre similarity against brute force."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import regex

from toonlake.operators import similarity


def test_tfidf_worked_case(spark):
    docs = spark.createDataFrame([(1, "space bounty space"), (2, "space ninja"), (3, "ninja village"), (4, "pirate")],
                                 "mal_id long, content_text string")
    vec = similarity.tfidf_vectors(docs, stop_words=[])
    top = similarity.content_similarity_topk(vec, 50).collect()
    cos = {(r.anime_id, r.recommended_anime_id): r.cosine for r in top}
    assert cos[(1, 2)] == 0.5971 and cos[(2, 1)] == 0.5971
    assert cos[(2, 3)] == 0.4378
    assert (1, 3) not in cos and (1, 4) not in cos


def _brute_vectors(spark, folder):
    titles = spark.read.parquet(f"{folder}/anime_titles.parquet")
    texts = {r.mal_id: r.content_text for r in similarity.content_text(titles).collect()}
    stop = set(similarity.english_stop_words())
    tokens = {i: [t for t in regex.findall(r"[\p{L}\p{N}_]{2,}", (s or "").lower()) if t not in stop] for i, s in texts.items()}
    total = Counter(t for ts in tokens.values() for t in ts)
    vocab = [t for t, _ in sorted(total.items(), key=lambda kv: (-kv[1], kv[0]))[:5000]]
    index = {t: j for j, t in enumerate(vocab)}
    df = Counter(t for ts in tokens.values() for t in set(ts) if t in index)
    n = len(texts)
    ids = sorted(texts)
    m = np.zeros((len(ids), len(vocab)))
    for row, i in enumerate(ids):
        for t, c in Counter(tokens[i]).items():
            if t in index:
                m[row, index[t]] = c * (math.log((1 + n) / (1 + df[t])) + 1)
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    m = np.divide(m, norms, out=np.zeros_like(m), where=norms > 0)
    return ids, vocab, m


@pytest.fixture(scope="module")
def brute(spark, sf001):
    return _brute_vectors(spark, sf001)


def test_tfidf_matches_brute_force(spark, sf001, brute):
    ids, vocab, m = brute
    got = similarity.tfidf_vectors(similarity.content_text(spark.read.parquet(f"{sf001}/anime_titles.parquet")))
    rows = got.collect()
    pos = {i: r for r, i in enumerate(ids)}
    col = {t: j for j, t in enumerate(vocab)}
    assert len(rows) == int((m > 0).sum())
    for r in rows:
        assert abs(m[pos[r.mal_id], col[r.term]] - r.weight) < 1e-9


def _ranked(sim_row, ids, self_id, k, include_zero):
    cand = [(round(v, 9), j) for v, j in zip(sim_row, ids) if j != self_id and (include_zero or v > 0)]
    cand.sort(key=lambda x: (-x[0], x[1]))
    return [j for _, j in cand[:k]]


def test_approximate_neighbours_meet_their_error_bounds(spark, sf001, brute):
    ids, _, m = brute
    sim = m @ m.T
    vec = similarity.tfidf_vectors(similarity.content_text(spark.read.parquet(f"{sf001}/anime_titles.parquet"))).checkpoint()
    got = {}
    pos = {i: r for r, i in enumerate(ids)}
    for r in similarity.approx_content_neighbours(vec, 10).collect():
        assert r.anime_id != r.recommended_anime_id
        assert abs(sim[pos[r.anime_id], pos[r.recommended_anime_id]] - r.cosine) <= 0.001
        got.setdefault(r.anime_id, set()).add(r.recommended_anime_id)
    recalls = []
    for row, a in enumerate(ids):
        exact = set(_ranked(sim[row], ids, a, 10, include_zero=False))
        if exact:
            recalls.append(len(exact & got.get(a, set())) / len(exact))
    assert sum(recalls) / len(recalls) >= 0.9


def test_a_title_is_compared_with_a_bounded_number_of_others(spark, sf001):
    vec = similarity.tfidf_vectors(similarity.content_text(spark.read.parquet(f"{sf001}/anime_titles.parquet"))).checkpoint()
    rows, _ = similarity.sparse_rows(vec)
    index = similarity.content_index(rows.checkpoint(), listed=3, hubs_factor=0.5)
    n = rows.count()
    for row in rows.collect():
        found = index.candidates(row.mal_id, np.array(row.idx), np.array(row.val), heavy=4)
        assert 0 < len(found) <= 4 * 3 + math.ceil(0.5 * math.sqrt(n))
        assert row.mal_id not in index.ids[found]


def test_an_index_that_would_grow_too_large_has_shorter_lists(spark, monkeypatch):
    rows = spark.createDataFrame([(i, [0, 1 + i % 5], [0.6, 0.8]) for i in range(400)], "mal_id long, idx array<int>, val array<double>")
    monkeypatch.setattr(similarity, "INDEX_ENTRIES", 60)
    index = similarity.content_index(rows, listed=24)
    assert 0 < len(index.idx) <= 60
    assert set(index.lists) == set(range(6))


def test_genre_score_similarity_matches_brute_force(spark, sf001):
    titles = spark.read.parquet(f"{sf001}/anime_titles.parquet")
    got = similarity.genre_score_similarity(titles, 50).collect()
    items = [(r.mal_id, round(r.score * 100), {g.name for g in (r.genres or []) if g.name is not None})
             for r in titles.select("mal_id", "score", "genres").collect() if r.score is not None]
    want = {}
    for a, ra, ga in items:
        cands = []
        for b, rb, gb in items:
            shared = ga & gb
            if a == b or not shared:
                continue
            raw = Fraction(4, 10) * Fraction(len(shared), len(ga | gb)) + Fraction(6, 10) * (1 - Fraction(abs(ra - rb), 1000))
            cands.append((raw, b, sorted(shared)[:2]))
        cands.sort(key=lambda x: (-x[0], x[1]))
        for raw, b, names in cands[:50]:
            score = math.floor(raw * 100 + Fraction(1, 2)) / 100
            want[(a, b)] = (score, f"Genre overlap ({', '.join(names)}) & rating match")
    assert {(r.anime_id, r.recommended_anime_id): (r.similarity_score, r.explanation) for r in got} == want


def test_genre_similarity_worked_case(spark):
    rows = [(1, 8.0, ["A", "B"]), (2, 7.0, ["B", "C"]), (3, 8.0, ["D"])]
    titles = spark.createDataFrame(
        [(i, s, [(0, g, "genre") for g in gs]) for i, s, gs in rows],
        "mal_id long, score double, genres array<struct<mal_id:int,name:string,type:string>>",
    )
    got = {(r.anime_id, r.recommended_anime_id): r.similarity_score for r in similarity.genre_score_similarity(titles).collect()}
    assert got == {(1, 2): 0.67, (2, 1): 0.67}
