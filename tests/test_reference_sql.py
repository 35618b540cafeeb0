"""Every job that plain SQL can state, compared with its reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duckdb_rows
from toonlake.plans import catalogue_jobs as cat
from toonlake.plans import pipeline_jobs as pipe
from toonlake.plans import recommender_jobs as rec
from toonlake.plans.oracle import reference_names, reference_sql

JOBS = {
    "anime_scorecard": cat.scorecard,
    "flagship_top_titles": cat.flagship_top_titles,
    "dim_anime": cat.dim_anime,
    "dim_genre": cat.dim_genre,
    "dim_studio": cat.dim_studio,
    "dim_user": cat.dim_user,
    "bridge_anime_genre": cat.bridge_anime_genre,
    "bridge_anime_studio": cat.bridge_anime_studio,
    "fact_user_ratings": cat.fact_user_ratings,
    "fact_anime_stats": cat.fact_anime_stats,
    "hidden_gems": cat.hidden_gems,
    "genre_trends": cat.genre_trends,
    "studio_performance": cat.studio_performance,
    "seasonal_rankings": cat.seasonal_rankings,
    "genre_cooccurrence": cat.genre_cooccurrence,
    "catalogue_kpis": cat.catalogue_kpis,
    "dynamic_bayesian_score": cat.dynamic_bayesian_score,
    "yoy_title_growth": cat.yoy_title_growth,
    "genre_title_share": cat.genre_title_share,
    "popularity_score_ratio": cat.popularity_score_ratio,
    "format_split": cat.format_split,
    "score_histogram": cat.score_histogram,
    "score_percentile_rank": cat.score_percentile_rank,
    "top_genres": cat.top_genres,
    "top_studios": cat.top_studios,
    "studio_leaderboard": cat.studio_leaderboard,
    "studio_genre_matrix": cat.studio_genre_matrix,
    "season_competition": cat.season_competition,
    "crowded_out_titles": cat.crowded_out_titles,
    "report_measures_by_filter": cat.report_measures_by_filter,
    "studio_outperformance": cat.studio_outperformance,
    "title_drop_rates": cat.title_drop_rates,
    "genre_popularity_history": cat.genre_popularity_history,
    "genre_score_volume": cat.genre_score_volume,
    "genre_share_by_year": cat.genre_share_by_year,
    "releases_per_year": cat.releases_per_year,
    "check_titles_have_genre": cat.check_titles_have_genre,
    "check_domains": cat.check_domains,
    "explode_genres": cat.explode_genres,
    "explode_studios": cat.explode_studios,
    "explode_producers": cat.explode_producers,
    "filter_valid_ratings": cat.filter_valid_ratings,
    "surrogate_keys": cat.surrogate_keys,
    "search_titles": cat.search_titles,
    "lookup_recommendations": cat.lookup_recommendations,
    "enrich_recommendations": cat.enrich_recommendations,
    "paginate_titles": cat.paginate_titles,
    "recent_syncs": cat.recent_syncs,
    "clean_ratings": pipe.clean_ratings,
    "get_watermark": pipe.get_watermark,
    "dedupe_stats_snapshots": pipe.dedupe_stats_snapshots,
    "changed_titles": pipe.changed_titles,
    "training_filter": rec.training_filter,
    "leave_last_n_out": rec.leave_last_n_out,
    "popularity_baseline": rec.popularity_baseline,
    "ranking_metrics_at_k": rec.ranking_metrics_at_k,
    "coverage_novelty": rec.coverage_novelty,
    "interaction_matrix": rec.interaction_matrix,
    "content_text": rec.content_text,
}


def test_every_reference_has_a_job():
    assert set(reference_names()) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(set(reference_names())))
def test_job_matches_reference_sql(spark, sf001, name):
    got = JOBS[name](spark, sf001)
    want = duckdb_rows(sf001, reference_sql(name))
    assert_same_rows(got.collect(), want)


@pytest.mark.parametrize("name", sorted(set(reference_names())))
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    """The same comparison on the small copy of the tables with nulls, repeated rows and keys."""
    import os

    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same_rows(JOBS[name](spark, odd).collect(), duckdb_rows(odd, reference_sql(name)))
