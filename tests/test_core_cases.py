"""Worked cases for keys, cleaning, nested lists, measures and checks, on small made-up rows."""

from __future__ import annotations

import json
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from toonlake.functions.keys import attach_dense_rank, dense_rank_keys
from toonlake.operators import cleaning, explore, marts, measures, nested, quality
from toonlake.operators.star import user_segment
from toonlake.plans.warehouse import Warehouse


def test_distributed_dense_rank_equals_window_rank(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 300), rng.choice(["a", "b", None])) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k long, tag string").repartition(7)
    got = {r.k: r.key for r in dense_rank_keys(df, ["k"], "key").collect()}
    want = {r.k: r.key for r in df.select("k").distinct().select(
        "k", F.dense_rank().over(Window.orderBy("k")).alias("key")).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, len(got) + 1))
    attached = attach_dense_rank(df, ["k"], "key")
    assert attached.count() == df.count()


def test_clean_ratings_keeps_the_current_valid_rating(spark):
    rows = [(101, 1, 10, None), (101, 1, 9, None), (102, 1, 0, None), (103, 2, 11, None)]
    df = spark.createDataFrame(rows, "user_id long, anime_id long, rating int, updated_at timestamp")
    out = cleaning.clean_ratings(df).collect()
    assert len(out) == 1 and out[0].score == 10 and out[0].user_key_hash
    assert out[0].watch_status == "completed" and out[0].episodes_watched == 0


def test_late_row_with_older_time_loses(spark):
    rows = [(1, 5, 7, "completed", 3, "2024-05-01 00:00:00"), (1, 5, 9, "watching", 1, "2023-01-01 00:00:00"),
            (1, 5, 2, None, None, None)]
    df = spark.createDataFrame(rows, "user_id long, anime_id long, rating int, watch_status string, "
                                     "episodes_watched int, updated_at string").withColumn(
        "updated_at", F.col("updated_at").cast("timestamp"))
    assert [r.score for r in cleaning.clean_ratings(df).collect()] == [7]


def test_parse_lists_json_and_python_literals(spark):
    # made-up cells in the shapes a flat export holds
    cells = [
        (1, "[{'mal_id': 24, 'name': \"Girls' Love\"}, {'mal_id': 1, 'name': None}]"),
        (2, '[{"mal_id": 3, "name": "Caf\\u00e9"}]'),
        (3, "None"), (4, "[]"), (5, '[{"mal_id": 3'), (6, "N/A"), (7, '{"mal_id": 1, "name": "x"}'), (8, None),
    ]
    sheet = spark.createDataFrame(cells, "mal_id long, genres string")
    got = sorted(tuple(r) for r in nested.parse_genre_bridge(sheet).collect())
    assert got == [(1, 1, None, False), (1, 24, "Girls' Love", True), (2, 3, "Café", True)]


def test_encode_entity_lists_keeps_null_names(spark, sf001):
    titles = spark.read.parquet(f"{sf001}/anime_titles.parquet")
    rows = nested.encode_entity_lists(titles).collect()
    source = {r.mal_id: r for r in titles.select("mal_id", "genres").collect()}
    for r in rows:
        want = [{"mal_id": g.mal_id, "name": g.name} for g in (source[r.mal_id].genres or [])]
        assert json.loads(r.genres_json) == want


def _scorecard(spark, rows):
    return spark.createDataFrame(
        [(i + 1, f"t{i}", t, s, v, m, p, yr, se) for i, (t, s, v, m, p, yr, se) in enumerate(rows)],
        "mal_id long, title string, type string, mal_score double, scored_by int, members int, popularity_rank int, "
        "season_year int, season string",
    )


def test_dynamic_bayesian_score_worked_case(spark):
    rows = [("A", 9.0, 9000, 1, 1, None, None), ("A", 10.0, 10, 1, 1, None, None), ("B", 5.0, 1000, 1, 1, None, None),
            ("B", 8.0, None, 1, 1, None, None), ("B", 0.0, 1000, 1, 1, None, None), ("B", None, 50, 1, 1, None, None)]
    got = {r.type: r.dynamic_score for r in measures.dynamic_bayesian_score(_scorecard(spark, rows)).collect()}
    # C = 6.4 over all non-null scores; group A: R = 9.5, v = 9010
    assert abs(got["A"] - (9010 / 10010 * 9.5 + 1000 / 10010 * 6.4)) < 1e-9


def test_hidden_gems_and_growth_and_percentiles(spark):
    rows = [("TV", 7.8, 1, 50000, 1, 2000, "w"), ("TV", 7.8, 1, 50001, 2000, 2000, "w"),
            ("TV", 7.8, 1, 50001, 1999, 2001, "w"), ("TV", 7.79, 1, 1, 9000, 2001, "w"),
            ("TV", 8.0, 1, None, 2000, 2001, "w"), ("TV", 5.0, 1, 1, 1, 2003, "w")]
    sc = _scorecard(spark, rows).withColumn("anime_key", F.col("mal_id")).withColumn(
        "bayesian_weighted_score", F.col("mal_score"))
    assert sorted(r.mal_id for r in marts.hidden_gems(sc).collect()) == [1, 2, 5]
    growth = {r.season_year: r.growth for r in measures.yoy_title_growth(sc).collect()}
    assert growth == {2000: 0.0, 2001: 0.5, 2003: 0.0}
    pct = spark.createDataFrame([(1, 5.0), (2, 7.0), (3, 7.0), (4, 9.0)], "mal_id long, mal_score double")
    assert [r.percentile_rank for r in measures.score_percentile_rank(pct).orderBy("mal_id").collect()] == [0, .5, .5, 1]


def test_user_segments(spark):
    df = spark.createDataFrame([(19,), (20,), (99,), (100,)], "n long")
    assert [r.s for r in df.select(user_segment(F.col("n")).alias("s")).collect()] == ["casual", "active", "active", "power"]


def test_cooccurrence_counts_titles_per_pair(spark):
    bridge = spark.createDataFrame([(1, 1), (1, 2), (1, 4), (2, 1), (2, 2), (3, 4), (3, 4)], "anime_key long, genre_key long")
    genres = spark.createDataFrame([(1, "g1"), (2, "g2"), (4, "g4")], "genre_key long, genre_name string")
    got = {(r.genre_a_name, r.genre_b_name): r.cooccurrence_count for r in marts.genre_cooccurrence(bridge, genres).collect()}
    assert got == {("g1", "g2"): 2, ("g1", "g4"): 1, ("g2", "g4"): 1}


def test_quality_report_has_all_checks_and_finds_planted_faults(spark):
    dim = spark.createDataFrame([(1, 10), (2, 11), (2, 12)], "anime_key long, mal_id long")
    bridge = spark.createDataFrame([(1, 5), (9, 5)], "anime_key long, genre_key long")
    tables = {"dim_anime": dim, "bridge_anime_genre": bridge}
    assert quality.check_unique(lambda n: tables[n], [("dim_anime", "anime_key")]).collect()[0].value == "2"
    orphans = quality.check_relationships(lambda n: tables[n], [("bridge_anime_genre", "anime_key", "dim_anime")])
    assert [(r.value, r.rows) for r in orphans.collect()] == [(9, 1)]
    missing = quality.check_titles_have_genre(dim, bridge).collect()
    assert sorted(r.anime_key for r in missing) == [2, 2]


def test_quality_report_over_the_warehouse(spark, sf001):
    from toonlake.plans import catalogue_jobs as jobs

    report = jobs.quality_report(spark, sf001).collect()
    assert len(report) == 28
    by = {(r.kind, r.model, r.column_name): r for r in report}
    assert by[("custom", "dim_anime", "anime_key")].failures > 0
    assert all(r.passed for r in report if r.kind == "not_null")


def test_jobs_refuse_empty_input(spark, tmp_path):
    import pytest

    from toonlake.plans.pipeline_jobs import write_clean_ratings, write_flattened

    empty = spark.createDataFrame([], "user_id long, anime_id long, rating int, updated_at timestamp")
    with pytest.raises(ValueError):
        write_clean_ratings(empty, str(tmp_path / "silver"))
    titles = spark.createDataFrame([], "mal_id long, title string")
    with pytest.raises(ValueError):
        write_flattened(titles, str(tmp_path / "silver2"))


def test_calendar_dimension(spark):
    from toonlake.operators.star import calendar

    months = [(m, ["Winter", "Spring", "Summer", "Fall"][(m - 1) // 3]) for m in range(1, 13)]
    seeds = spark.createDataFrame([*months, (13, "None")], "month_num int, anime_season string")
    days = calendar(seeds)
    assert days.count() == 25933
    first = days.orderBy("date_key").first()
    assert (first.date_key, first.quarter, first.anime_season, len(first.month_name)) == (19600101, 1, "Winter", 9)
    seasons = {r.quarter: r.anime_season for r in days.select("quarter", "anime_season").distinct().collect()}
    assert seasons == {1: "Winter", 2: "Spring", 3: "Summer", 4: "Fall"}
    changed = calendar(seeds.where("month_num <> 2").union(spark.sql("SELECT 5, 'Rainy'")).where(
        "month_num <> 5 OR anime_season = 'Rainy'"))
    by_month = {r.month: r.anime_season for r in changed.select("month", "anime_season").distinct().collect()}
    assert (by_month[2], by_month[5], by_month[6], changed.count()) == (None, "Rainy", "Spring", 25933)


def test_entity_lists_keep_names_and_decode_escapes(spark):
    from toonlake.operators.nested import parse_entity_list

    # Cells made up for this test.
    cells = [r"[{'mal_id': 1, 'name': 'A\xa0B'}]", "[{'mal_id': 2, 'name': 'One, None, Two'}]", "[{'mal_id': 3, 'name': None}]"]
    rows = spark.createDataFrame([(c,) for c in cells], "cell string").select(parse_entity_list(F.col("cell")).alias("e"))
    assert [r.e[0].name for r in rows.collect()] == ["A\xa0B", "One, None, Two", None]


def test_pages_and_list_length_limits(spark):
    import pytest

    from toonlake.operators.explore import enrich_recommendations, paginate

    df = spark.range(1, 251).withColumnRenamed("id", "anime_key")
    assert [r.anime_key for r in paginate(df, "anime_key", 100, 200).collect()] == list(range(201, 251))
    assert paginate(df, "anime_key", 100, 300).count() == 0
    assert {r.total_rows for r in paginate(df, "anime_key", 10, 0).collect()} == {250}
    edges = spark.createDataFrame([(1, 2, 0.5)], "anime_id long, recommended_anime_id long, similarity_score double")
    titles = spark.createDataFrame([(3, "t")], "mal_id long, title string")
    with pytest.raises(ValueError):
        enrich_recommendations(edges, titles, 51)
    assert enrich_recommendations(edges, titles, 1).first().title == "Anime #2"


def test_table_grain_counts_repeated_keys(spark):
    rows = [(1, 1), (1, 1), (1, 1), (1, None), (1, None), (2, 1)]
    table = spark.createDataFrame(rows, "a int, b int")
    got = quality.check_table_grain(lambda _: table, {"pairs": ["a", "b"], "whole": ["a"]}).collect()
    assert {tuple(r) for r in got} == {("pairs", 2, 3), ("whole", 1, 4)}
    empty = quality.check_table_grain(lambda _: table.limit(0), {"pairs": ["a", "b"]}).first()
    assert tuple(empty) == ("pairs", 0, 0)


def test_table_sizes_list_only_tables_that_exist(spark):
    explore.register_tables(spark, {"two_rows": spark.range(2), "no_rows": spark.range(0)})
    sizes = explore.table_sizes(spark, ["two_rows", "no_rows", "never_registered"])
    assert [tuple(r) for r in sizes.collect()] == [("no_rows", 0), ("two_rows", 2)]
    assert explore.table_sizes(spark, ["never_registered"]).collect() == []


def test_text_lists_end_with_their_bracket_and_decode_every_escape(spark):
    """Cells made up for this test, written as a script would print them."""
    cells = {
        "[{'mal_id': 1, 'name': 'A'}] junk": None, "[{'mal_id': 1, 'name': 'A'}]]": None, "[{'mal_id': 1, 'name': 'A'}]} ]": None,
        "[{'mal_id': 1, 'name': 'x\\U000e0001\\U0001F600'}]": ["x\U000e0001\U0001F600"], "[{'mal_id': 1, 'name': '\\U00000041\\xe9'}]": ["A\xe9"],
        "[{'mal_id': 1, 'name': 'A', 'url': None, 'new': True}, {'name': None}]": ["A", None],
    }
    rows = spark.createDataFrame([(c,) for c in cells], "cell string").select("cell", nested.parse_entity_list(F.col("cell"))["name"].alias("names"))
    assert {r.cell: r.names for r in rows.collect()} == cells


def test_ratings_of_a_user_lie_together_in_the_warehouse(spark, capsys):
    rows = [(user, title, 5, "completed", 1, None) for title in range(40) for user in range(30)]
    ratings = spark.createDataFrame(rows, "user_id long, anime_id long, rating int, watch_status string, episodes_watched int, updated_at timestamp")
    kept = Warehouse(None, ratings.repartition(4)).stg_ratings
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, cleaning.clean_ratings(ratings).collect()))
    parts = kept.select("user_key_hash").rdd.glom().collect()
    runs = [row.user_key_hash for part in parts for i, row in enumerate(part) if i == 0 or part[i - 1] != row]
    assert len(runs) == len(set(runs)) == 30
    Warehouse(None, ratings).stg_ratings.explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
