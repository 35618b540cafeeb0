"""Search by meaning on small synopses, made up such that some words never meet."""

from __future__ import annotations

import random

import pytest

from toonlake.operators import semantics

COMPANY = {
    "space": "orbit galaxy planet asteroid captain crew engine comet".split(),
    "food": "kitchen recipe noodles soup taste knife oven spice".split(),
}
# Of each pair only one stands in a synopsis, so nothing but their company says that they are alike.
PAIRS = {"space": ("starship", "rocket"), "food": ("chef", "baker")}


@pytest.fixture(scope="module")
def titles(spark):
    rng, rows = random.Random(1), [(900, "empty", ""), (901, "null", None), (902, "foreign", "zzz qqq")]
    for topic, company in COMPANY.items():
        for i in range(60):
            words = rng.choices(company, k=12) + [PAIRS[topic][i % 2]] * 2
            rng.shuffle(words)
            rows.append((len(rows), f"{topic} {PAIRS[topic][i % 2]}", " ".join(words)))
    # A few synopses without any word of their topic's usual company but the pair's own.
    rows += [(800, "space only", "Rocket! Rocket?"), (801, "food only", "baker")]
    return spark.createDataFrame(rows, "mal_id long, title string, synopsis string").repartition(3)


def _search(spark, titles, *requests, k=5):
    asked = spark.createDataFrame(list(enumerate(requests)), "request_id long, request string")
    return semantics.semantic_search(titles, asked, k, dims=8).collect()


def test_a_request_finds_a_synopsis_that_shares_no_word_with_it(spark, titles):
    for request, expected, wrong in (("starship", 800, 801), ("the chef", 801, 800)):
        found = {r.mal_id: r.closeness for r in _search(spark, titles, request, k=200)}
        assert found[expected] > 0.6
        assert found.get(wrong, 0) < 0.2


def test_positions_are_ranked_and_unknown_requests_find_nothing(spark, titles):
    found = _search(spark, titles, "starship captain", "nobody writes this", "", "chef")
    assert {r.request_id for r in found} == {0, 3}
    for request in (0, 3):
        rows = sorted((r for r in found if r.request_id == request), key=lambda r: r.position)
        assert [r.position for r in rows] == [1, 2, 3, 4, 5]
        assert [(-r.closeness, r.mal_id) for r in rows] == sorted((-r.closeness, r.mal_id) for r in rows)
        assert all(r.title.startswith("space" if request == 0 else "food") for r in rows)


def test_cooccurrence_counts_every_near_pair_in_both_orders(spark):
    texts = spark.createDataFrame([(["a", "b", "c", "a"],), (["b", "x", "a"],), ([],), (["a"],)], "tokens array<string>")
    found = {(r.a, r.b): r.n for r in semantics.cooccurrence(texts, {"a": 0, "b": 1, "c": 2}, 2).collect()}
    assert found == {(0, 1): 3, (1, 0): 3, (0, 2): 2, (2, 0): 2, (1, 2): 1, (2, 1): 1}


def test_empty_catalogue(spark, titles):
    assert _search(spark, titles.limit(0), "starship") == []


def test_a_task_counts_neighbours_in_small_lots(spark, monkeypatch):
    import pandas as pd

    class Texts:
        """Stands for a table and keeps the function that its tasks would run."""

        def select(self, *_):
            return self

        groupBy = agg = select

        def mapInPandas(self, count, _):
            self.count = count
            return self

    rng = random.Random(3)
    words = [f"w{i}" for i in range(20)]
    batch = pd.DataFrame({"tokens": [rng.choices(words, k=15) for _ in range(200)]})  # made-up texts
    totals = []
    for held in (10**9, 500):
        monkeypatch.setattr(semantics, "PAIRS_HELD", held)
        semantics.cooccurrence(texts := Texts(), {w: i for i, w in enumerate(words)}, 8)
        lots = list(texts.count([batch]))
        # One text has fewer than 2 * 8 * 15 pairs.
        assert max(lot["n"].sum() for lot in lots) <= held + 2 * 8 * 15
        totals.append(pd.concat(lots).groupby(["a", "b"])["n"].sum())
    assert totals[0].equals(totals[1])
