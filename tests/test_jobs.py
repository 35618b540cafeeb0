"""Jobs that publish, save or register what they make; small rows are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from toonlake.plans import catalogue_jobs, pipeline_jobs, recommender_jobs
from toonlake.plans.warehouse import BUILD_ORDER, MART_TABLES
from toonlake.sources.tables import read_table
from toonlake.sources.versioned import VersionedTable

RECS = "anime_id long, position int, recommended_anime_id long, similarity_score double, reason string"


@pytest.mark.parametrize("wins", [True, False])
def test_only_a_winning_model_is_published(spark, sf0001, tmp_path, wins):
    published = read_table(spark, sf0001, "published_similarity")
    kept = {(r.anime_id, r.recommended_anime_id): r.similarity_score for r in published.collect()}
    known = min(kept)
    recs = spark.createDataFrame([(*known[:1], 1, known[1], 0.1234, "new"), (-1, 1, -2, 0.5, "new")], RECS)
    row = recommender_jobs.publish_if(wins, spark, published, recs, str(tmp_path / "similarity")).first()
    assert tuple(row) == ((True, 2, len(kept) + 1) if wins else (False, 0, len(kept)))
    table = VersionedTable(spark, str(tmp_path / "similarity")).current()
    if not wins:
        assert table is None and not (tmp_path / "similarity").exists()
        return
    now = {(r.anime_id, r.recommended_anime_id): r.similarity_score for r in table.collect()}
    assert float(now[known]) == 0.1234 and float(now[-1, -2]) == 0.5
    assert all(now[pair] == score for pair, score in kept.items() if pair != known)


def test_audit_row_counts_titles_and_ratings(spark, sf0001, tmp_path):
    as_of = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    row = pipeline_jobs.refresh_snapshot_audit(spark, sf0001, str(tmp_path), as_of).collect()
    log = read_table(spark, sf0001, "sync_log")
    count = catalogue_jobs.dim_anime(spark, sf0001).count() + catalogue_jobs.fact_user_ratings(spark, sf0001).count()
    assert [(r.id, r.records_synced, r.status) for r in row] == [(log.agg({"id": "max"}).first()[0] + 1, count, "SUCCESS")]
    stats = VersionedTable(spark, f"{tmp_path}/fact_anime_stats").current()
    assert [r[0] for r in stats.select("snapshot_date_key").distinct().collect()] == [20240305]


def test_seeds_and_own_sql_over_registered_tables(spark, sf0001):
    seeds = pipeline_jobs.load_seeds(spark, sf0001)
    assert seeds.count() == spark.table("genre_mapping").count() > 0 and spark.table("season_calendar").count() == 12
    spark.range(1).createOrReplaceTempView("somebody_elses_view")
    sizes = {r.table_name: r.total_rows for r in catalogue_jobs.adhoc_sql(spark, sf0001).collect()}
    assert sizes["dim_anime"] == read_table(spark, sf0001, "anime_titles").count() and sizes["agg_genre_trends"] > 0
    assert "somebody_elses_view" not in sizes
    joined = "SELECT count(*) AS n FROM dim_anime JOIN bridge_anime_genre USING (anime_key) WHERE is_primary_genre"
    assert 0 < catalogue_jobs.adhoc_sql(spark, sf0001, joined).first().n <= sizes["dim_anime"]
    own = catalogue_jobs.adhoc_sql(spark, sf0001, "SELECT max(id) AS top FROM sync_log")
    assert own.first().top == read_table(spark, sf0001, "sync_log").agg({"id": "max"}).first()[0]


def test_warehouse_build_stores_every_table(spark, sf0001, tmp_path):
    report = catalogue_jobs.build_warehouse(spark, sf0001, str(tmp_path))
    assert report.where("kind <> 'custom' and not passed").isEmpty()
    stored = {name: VersionedTable(spark, f"{tmp_path}/{name}").current() for name in (*BUILD_ORDER, *MART_TABLES, "dim_date")}
    assert all(table is not None for table in stored.values())
    assert stored["dim_anime"].count() == read_table(spark, sf0001, "anime_titles").count()


def test_the_alpha_with_the_most_held_out_hits_is_chosen(spark, monkeypatch):
    # User 1 goes on from title 10 to 11, which only the ratings suggest; title 12 is nearer in content.
    day = dt.datetime(2026, 1, 1)
    split = spark.createDataFrame(
        [(1, 10, 8, day, "train"), (1, 11, 9, day + dt.timedelta(1), "test")],
        "user_id long, anime_id long, score int, updated_at timestamp, split string",
    )
    candidates = spark.createDataFrame(
        [(10, 11, 0.1, 0.9, 50), (10, 12, 0.8, 0.2, 50)],
        "anime_id long, recommended_anime_id long, content double, collab double, _ratings long",
    )
    monkeypatch.setattr(recommender_jobs, "_split", lambda *_: split)
    monkeypatch.setattr(recommender_jobs, "_candidates", lambda *_: candidates)
    rows = recommender_jobs.tune_hybrid_alpha(spark, "", alphas=(0.0, 0.3, 0.6, 1.0), k=1).collect()
    assert {r.alpha: (r.precision_at_10, r.chosen) for r in rows} == {
        0.0: (0.0, False), 0.3: (0.0, False), 0.6: (1.0, True), 1.0: (1.0, False),
    }
    few = recommender_jobs.tune_hybrid_alpha(spark, "", alphas=(0.0, 1.0), min_ratings=51, k=1).collect()
    assert {r.alpha: (r.precision_at_10, r.chosen) for r in few} == {0.0: (0.0, True), 1.0: (0.0, False)}


def test_studio_titles_add_up_to_the_leaderboard(spark, sf0001):
    titles = catalogue_jobs.studio_titles(spark, sf0001).groupBy("studio_key").agg({"*": "count", "members": "sum"})
    board = catalogue_jobs.studio_leaderboard(spark, sf0001).select("studio_key", "total_titles", "total_members")
    expected = {tuple(r) for r in board.collect()}
    assert expected and {(r.studio_key, r["count(1)"], r["sum(members)"]) for r in titles.collect()} == expected
