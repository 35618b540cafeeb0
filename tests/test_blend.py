"""One catalogue from the flat export and fetched records, and strategies compared on worked lists."""

from __future__ import annotations

import json
from datetime import datetime

from toonlake.operators.blend import blend_sources, blended_catalogue

SHEET = (
    "mal_id long, title string, title_english string, type string, source string, episodes int, status string, score double,"
    " scored_by int, rank int, popularity int, members int, favorites int, synopsis string, genres string, studios string"
)
RESPONSE = "response_id long, endpoint string, fetched_at timestamp, status_code int, body string"


def _row(mal_id: int, title: str, members: int | None, genres: str | None, score: float = 7.0) -> tuple:
    return (mal_id, title, None, "TV", "Manga", 12, "Finished Airing", score, 10, 1, 2, members, 3, "Text", genres, "[{'mal_id': 5, 'name': None}]")


def _response(spark, *documents: dict):
    rows = [(i, "/v4/top/anime", datetime(2026, 1, 1 + i), 200, json.dumps({"data": [d]})) for i, d in enumerate(documents)]
    return spark.createDataFrame(rows, RESPONSE)


def test_each_title_comes_once_with_the_right_source_for_each_value(spark):
    sheet = spark.createDataFrame([
        _row(1, "old", 50, "[]"), _row(1, "One", 90, "[{'mal_id': 2, 'name': 'A'}, {'mal_id': 2, 'name': 'A'}]"), _row(1, "none", None, None),
        _row(2, "b", 5, "N/A"), _row(2, "a", 5, "N/A"), _row(2, "a", 5, "N/A"),
    ], SHEET)
    responses = _response(
        spark, {"mal_id": 2, "title": "late is right", "members": 1, "season": "fall"},
        {"mal_id": 2, "title": "API", "score": 9.5, "members": 7, "year": 2026, "genres": [{"mal_id": 1, "name": "X"}]},
        {"mal_id": 3, "title": "New", "season": "winter", "genres": [{"mal_id": 1, "name": "X", "type": "genre"}, {"mal_id": 4, "name": None}]},
    )
    found = {r.mal_id: r for r in blended_catalogue(blend_sources(sheet, responses)).collect()}
    assert {i: (r.origin, r.title, r.score, r.members, r.season, r.year) for i, r in found.items()} == {
        1: ("bulk", "One", 7.0, 90, None, None),
        2: ("both", "a", 9.5, 7, None, 2026),
        3: ("api", "New", 8.0, 500000, "winter", None),
    }
    assert {i: (r.genres, r.studios) for i, r in found.items()} == {1: (["A", "A"], [None]), 2: ([], [None]), 3: (["X", None], [])}
    again = blended_catalogue(blend_sources(sheet.orderBy("title").unionByName(sheet), responses.orderBy("body")))
    assert {r.mal_id: r for r in again.collect()} == found
