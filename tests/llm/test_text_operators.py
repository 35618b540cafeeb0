"""Text operators against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from toonlake.llm import (
    contamination,
    encoding,
    exact_substrings,
    licenses,
    main_text,
    near_duplicates,
    neighbours,
    quality,
    suffixes,
    toxicity,
    url_rules,
)

WORDS = "the of and river stone cloud quick amber field north seven light paper glass été größer ñandú 42".split()


def _texts(seed: int = 5) -> list[str | None]:
    """Random texts with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(seed)

    def prose(n: int) -> str:
        return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))

    texts: list[str | None] = [prose(rng.randint(1, 90)) for _ in range(40)]
    passage, base = prose(30), prose(120).split(" ")
    texts += [f"{prose(8)} {passage}\n{prose(8)}" for _ in range(6)] + [texts[0], texts[0]]
    for _ in range(8):
        copy = list(base)
        copy[rng.randrange(len(copy))] = "edited"
        texts.append(" ".join(copy))
    return [*texts, " ".join(base), None, "", " \n ", "a" * 700, "\0 odd ﻿ text", prose(6000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1.0) for i, t in enumerate(_texts())]
    # Columns with names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, block string, score double").repartition(3)


def _by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def _empty(docs):
    return docs.where("false")


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(3)
    for _ in range(300):
        data = rng.integers(0, rng.integers(2, 6), rng.integers(1, 50)).astype(np.uint8)
        order, raw = suffixes.suffix_array(data), data.tobytes()
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        shared = suffixes.common_prefixes(data, order)
        for before, at in zip(order, order[1:]):
            assert shared[at] == len(os.path.commonprefix([raw[before:], raw[at:]]))


@pytest.mark.parametrize("surroundings", [exact_substrings.SURROUNDINGS, 1])
def test_repeated_strings_are_removed(docs, monkeypatch, surroundings):
    monkeypatch.setattr(exact_substrings, "SURROUNDINGS", surroundings)
    got, seen = _by_id(exact_substrings.remove_repeats(docs)), set()
    for i, value in enumerate(_texts()):
        raw = (value or "").encode()
        gone = [False] * len(raw)
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = [True] * 100
            seen.add(raw[at : at + 100])
        assert bytes(got[i].kept) == bytes(b for b, g in zip(raw, gone) if not g)
        assert sum(s.end - s.start for s in got[i].spans) == sum(gone)
    assert exact_substrings.remove_repeats(_empty(docs)).count() == 0


def test_near_duplicates_equal_brute_force(docs):
    got, sets = _by_id(near_duplicates.near_duplicates(docs)), {}
    for i, value in enumerate(_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", value or "")
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in sets):
            break
    assert {i: (len(s), component[i]) for i, s in sets.items()} == {
        i: (r.n_shingles, r.component_id) for i, r in got.items()
    }
    assert near_duplicates.near_duplicates(_empty(docs)).count() == 0


@pytest.mark.parametrize("block_bytes", [contamination.BLOCK_BYTES, 50])
def test_contamination_equals_brute_force(spark, docs, block_bytes):
    texts = _texts()
    items = [(1, texts[41]), (2, "north7 Light3"), (3, None), (4, ""), (5, texts[60]), (5, texts[3])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = _by_id(contamination.benchmark_matches(docs, benchmark, block_bytes=block_bytes))

    def split(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").lower())

    for i, value in enumerate(texts):
        words, hit, found = split(value), set(), set()
        for item, phrase in items:
            phrase = split(phrase)
            size = min(13, len(phrase))
            windows = {tuple(phrase[k : k + size]) for k in range(len(phrase) - size + 1)} if size else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(item)
        assert {w for s in got[i].spans for w in range(s.start, s.end)} == hit
        assert (got[i].n_words, got[i]["items"]) == (len(words), sorted(found))
    assert contamination.benchmark_matches(docs, benchmark.where("false")).where("size(spans) > 0").isEmpty()


def test_encoding_makes_the_library_s_ids_and_decodes_to_the_text(docs):
    import tiktoken

    ranks = encoding.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    merges = {token: i for i, token in enumerate(encoding._token_bytes(ranks)) if token}
    library = tiktoken.Encoding("test", pat_str=encoding.SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
    got = _by_id(encoding.decode(encoding.encode(docs, ranks), ranks))
    for i, value in enumerate(_texts()):
        assert np.frombuffer(got[i].tokens, "<u4").tolist() == library.encode_ordinary(value or "")
        assert bytes(got[i].decoded) == (value or "").encode()
    assert encoding.encode(_empty(docs), ranks).count() == 0


def test_the_corpus_pipeline_ends_in_token_ids(spark, docs):
    ranks = encoding.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    last = dict(corpus_pipeline.STAGES)["tokens"]
    got = _by_id(encoding.decode(last(spark, docs, "").select("doc_id", "tokens"), ranks))
    assert {i: bytes(row.decoded) for i, row in got.items()} == {i: (t or "").encode() for i, t in enumerate(_texts())}


def test_the_corpus_pipeline_keeps_clean_documents_and_cuts_the_rest(spark, tmp_path):
    # Made-up documents: clean ones, a worthless kind, copies, a passage that two share, and one with a benchmark item.
    rng = random.Random(12)

    def prose(n: int) -> str:
        return " ".join(rng.choice(WORDS) + str(rng.randrange(900)) for _ in range(n))

    texts: dict[int, str | None] = {i: prose(rng.randint(60, 90)) for i in range(300)}
    poor = range(300, 400)
    texts |= {i: " | ".join("###" for _ in range(rng.randint(20, 60))) for i in poor}
    passage, item = prose(60), prose(20)
    texts |= {400: texts[7], 401: texts[8] + " more", 402: f"{prose(70)} {passage}", 403: f"{prose(70)} {passage}"}
    texts |= {404: f"{prose(30)} {item} {prose(30)}", 405: None, 406: ""}
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, int(i not in poor)) for i in range(400)], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, item), (2, None)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    ranks = encoding.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    got = _by_id(encoding.decode(corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "tokens"), ranks))
    kept = {i: bytes(row.decoded).decode() for i, row in got.items()}
    assert {i: kept.get(i) for i in range(300)} == {i: texts[i] for i in range(300)}
    assert not {*poor, 400, 401, 404} & set(kept)
    assert kept[402] == texts[402] and kept[403].strip() == texts[403].removesuffix(passage).strip()


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 50)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(200, 12)).round(2)
    vectors[50:90] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), (904, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): r for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0).collect()}
    norms = np.sqrt((vectors**2).sum(axis=1))
    for i in range(0, 200, 20):
        cosine = (vectors * vectors[i]).sum(axis=1) / (norms * norms[i])
        cosine[i] = -2
        best = np.lexsort((np.arange(200), -cosine.round(12)))[:5]
        assert np.allclose([got[i, k + 1].score for k in range(5)], cosine[best], atol=1e-12)
        if i not in range(50, 90) and i:
            assert [got[i, k + 1].vec_id for k in range(5)] == best.tolist()
    assert len(got) == 50


def test_longest_url_rule_wins(spark):
    urls = {
        "https://a.Example.NET/en/x?q=/de/": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://x.org/fr/#a": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://net?x": ("net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in [*urls, None]], "url string, verdict string")
    got = url_rules.judge_urls(pages, url_rules.page_rules(spark)).collect()
    assert len(got) == len(urls) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in got)
    unruled = url_rules.judge_urls(pages, url_rules.page_rules(spark).where("false")).collect()
    assert {(r.rule, r.verdict) for r in unruled} == {(None, url_rules.DEFAULT_VERDICT)} and len(unruled) == len(got)


def test_main_text_leaves_out_other_parts(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li>Menu</ul></nav>"
        "<div class='cookie-notice'>Cookies</div><div class=post-12><h1>Big &amp; <i>small</i></h1><p>One\n two<br>three"
        "<script>'<p>no</p>'</script><p>Four</p><form>Name</form><div id=comments><p>Nice post, really nice</p></div></div>"
        "<footer>&copy;</footer></body></html>"
    )
    short = "<body><div class='post-7'><p>Hi</p></div><div class=teaser><p>A much longer text about other things</p></div>"
    rows = [(i, f"http://h.org/{i}", page) for i in range(3)] + [(3, "http://h.org/3", short), (4, None, None), (5, "x", "")]
    got = main_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in got}
    assert texts[0] == "Big & small\nOne two three\nFour"
    assert (texts[3], texts[4], texts[5]) == ("Hi", "", "")


def test_main_text_of_a_page_without_the_end_of_its_head():
    page = main_text.read_page("<html><head><title>T</title><meta name=a><body><p>All of the text</p></body></html>")
    assert page.text(page.best_path()) == "All of the text"


@pytest.mark.parametrize(
    "part",
    [
        "<p class='ad'>Buy this</p>",
        "<p class=ad>Buy this",
        "<ul class='menu'><li>One<ul><li>Inner</ul><li>Two</ul>",
        "<table class='promo'><tr><td><table><tr><td>Deal</table><td>More</table>",
    ],
)
def test_main_text_goes_on_after_another_part_within_the_article(part):
    page = main_text.read_page(f"<body><div><p>Before it</p>{part}<p>After it</p></div><p>At the end</p></body>")
    assert page.text("") == "Before it\nAfter it\nAt the end"


@pytest.mark.parametrize(
    "start",
    [
        "<div class='content with-sidebar'>",
        "<article class='post has-comments'>",
        "<div id='page' class='has-header-image'>",
        "<section id='related-work'>",
        "<div class='sidebar-wrap'>",
        "<form id='main'>",
    ],
)
def test_main_text_is_kept_in_elements_with_misleading_names(start):
    end = f"</{start[1:].split()[0]}>"
    page = main_text.read_page(f"<div class='site-footer'>Imprint</div>{start}<h1>Title</h1><p>The whole text</p>{end}")
    assert page.text(page.best_path()) == "Title\nThe whole text"


def test_main_text_leaves_out_comments_longer_than_the_article():
    comments = f"<div class='comment-list'><p>{'I agree with that. ' * 50}</p></div>"
    page = main_text.read_page(f"<div><h1>Title</h1><p>Short text</p>{comments}</div>")
    assert page.text(page.best_path()) == "Title\nShort text"


def test_main_text_has_the_heading_the_lead_and_all_sections():
    long = "A sentence of the text. " * 30
    for article in (
        f"<article><h1>Title</h1><p>Lead</p><section class=body><p>{long}</p></section></article>",
        f"<div class=story><h1>Title</h1><p>Lead</p><div class=a><p>{long}</p></div><div class=b><p>{long}</p></div></div>",
    ):
        page = main_text.read_page(f"<body>{article}<div class=more><a href=/x>{'Read this too ' * 200}</a></div></body>")
        assert page.text(page.best_path()).split("\n") == ["Title", "Lead", *[long.strip()] * article.count(long)]


def test_main_text_is_read_elsewhere_if_the_host_s_place_has_too_little_of_it():
    long = ("A sentence of the text. " * 30).strip()
    page = main_text.read_page(f"<div class=post>Posted today</div><div class=story><p>{long}</p></div>")
    assert page.text("/div.post") == long


def test_main_text_is_read_elsewhere_if_the_host_s_place_would_lose_much_of_it():
    long, short = ("A sentence of the text. " * 50).strip(), ("A word or two. " * 11).strip()
    page = main_text.read_page(f"<div class=post><p>{short}</p></div><div class=story><p>{long}</p></div>")
    assert page.text("/div.post") == f"{short}\n{long}"


@pytest.mark.parametrize(
    "name",
    """newsletter-signup nav-primary ad-leaderboard ad-300x250 advertisement-label cookie-law-info comments-thread
    related-articles share-this""".split(),
)
def test_main_text_leaves_out_parts_by_the_word_that_says_what_they_are(name):
    page = main_text.read_page(f"<article><h1>Title</h1><p>Start</p><div class='{name}'><p>Other</p></div><p>End</p></article>")
    assert page.text(page.best_path()) == "Title\nStart\nEnd"


def test_license_notices_are_found_in_changed_form(spark):
    notice = licenses.NOTICES["MIT"].replace("free of charge", "entirely free of charge").upper()
    rows = [(1, f"Some text.\n{notice}\nMore."), (2, "Released under a licence"), (3, None), (4, "Released under the MIT License.")]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), licenses.NOTICES).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "MIT"), (4, "MIT line")]
    assert next(r for r in found if r.doc_id == 1).matched == notice.rstrip(".")


def _licenses(text: str) -> list[tuple[str, str]]:
    index = licenses.NoticeIndex.of(licenses.NOTICES)
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})
    rows = licenses._scan(batch, index, 0.8).to_pylist()
    return [(r["license"], r["matched"]) for r in sorted(rows, key=lambda r: r["start"])]


@pytest.mark.parametrize("inserted", [[(60, 20)], [(60, 60)], [(20, 12), (50, 30)]])
def test_a_license_notice_with_many_words_put_in_is_found_as_a_whole(inserted):
    words = licenses.NOTICES["MIT"].split()
    for place, count in sorted(inserted, reverse=True):
        words[place:place] = [f"new{i}" for i in range(count)]
    assert _licenses(f"Some text. {' '.join(words)} More.") == [("MIT", " ".join(words).rstrip("."))]


def test_a_license_notice_is_not_pieced_together_where_it_stands_whole():
    notice = licenses.NOTICES["MIT"]
    assert _licenses(f"{notice[:300]} {notice}") == [("MIT", notice.rstrip("."))]


def test_license_lines_are_told_apart_by_name_and_version():
    for line, name in {
        "Licensed under CC BY 4.0": "CC-BY-4.0 line",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0 line",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0 line",
        "Released under the BSD 3-Clause License": "BSD-3-Clause line",
        "This work is licensed under the GNU General Public License, version 3": "GPL-3.0 line",
        "Licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1 line",
        "Licensed under the GNU General Public License": "GPL line",
        "Distributed under the Mozilla Public License, version 2.0": "MPL-2.0 line",
        "Available under the ISC License": "ISC line",
        "Licensed under CC0 1.0": "CC0-1.0 line",
        "SPDX-License-Identifier: AGPL-3.0": "AGPL-3.0 line",
    }.items():
        assert _licenses(f"Some text. {line}. More text.") == [(name, line)]
    assert _licenses("Licensed under CC BY-XX 9.0.") == []


def test_long_license_notices_and_texts_have_one_row_each():
    for name, notice in licenses.NOTICES.items():
        if " line" not in name:
            assert [found for found, _ in _licenses(f"Some text.\n{notice}\nMore.")] == [name]


def test_repeated_license_notices_have_a_row_each():
    for name in ("MIT", "Apache-2.0", "MIT line", "CC-BY-NC-4.0 line"):
        assert [found for found, _ in _licenses(f"{licenses.NOTICES[name]}. " * 7)] == [name] * 7


def test_scores_tell_held_out_documents_apart(spark):
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(900):
        words = [rng.choice(WORDS) for _ in range(rng.randint(20, 60))]
        poor, toxic = i % 5 == 0, i % 4 == 0
        if toxic:
            words[rng.randrange(20)] = "insultword"
        rows.append((i, " | ".join(words) if poor else " ".join(words)))
        labels.append((i, int(not poor), int(toxic)))
    rows += [(5000, None), (5001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for score, label in ((quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")):
        result = score(docs, marks)
        assert result.count() == 902 and result.where("score is null or score < 0 or score > 1").isEmpty()
        held = result.join(marks, "doc_id").where("held_out")
        assert held.where(F.col("predicted") == F.col(label)).count() >= 0.95 * held.count()
        assert score(docs, marks.where("false")).where("abs(score - 0.5) < 1e-9").count() == 902
        assert score(docs.where("false"), marks).count() == 0


def test_quality_tells_texts_apart_that_differ_in_wording_only(spark):
    # Made-up texts: words of both kinds are equally long and equally often repeated.
    rng, rows, labels = random.Random(2), [], []
    plain, worthless = ["river", "stone", "cloud", "north", "field"], ["cheap", "click", "bonus", "prize", "deals"]
    for i in range(1500):
        poor = i % 3 == 0
        words = [rng.choice(worthless if poor and rng.random() < 0.5 else plain) for _ in range(rng.randint(20, 60))]
        rows.append((i, " ".join(words)))
        labels.append((i, int(not poor)))
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    result = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string"), marks, threshold=0.5)
    held = result.join(marks, "doc_id").where("held_out")
    assert held.where("predicted = quality").count() >= 0.97 * held.count()


@pytest.mark.parametrize("alone", ["scum", None])
def test_two_words_that_are_toxic_only_together(alone):
    # Made-up texts: each of the two words is as common in clean texts as in toxic ones.
    rng, texts, labels = random.Random(4), [], []
    for i in range(3000):
        words, kind = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(10, 40))], i % 8
        if kind in (0, 1, 2, 3):
            words[1] = "vile"
        if kind in (0, 4, 5, 6):
            words[5] = "folk"
        if kind == 7 and alone:
            words[3] = alone
        texts.append(" ".join(words))
        labels.append(float(kind in (0, 7)))
    model = toxicity.fit(np.array(labels), *toxicity._terms(pa.array(texts)))
    both, one, other = model.score(*toxicity._terms(pa.array(["a vile folk", "a vile day", "a kind folk"])))
    assert both > 0.7 and max(one, other) < 0.3
