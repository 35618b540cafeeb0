"""Physical plans of the main jobs: no row-at-a-time Python, no cartesian products, pruned scans,
and a partial group limit before the shuffle of latest-row dedupes."""

from __future__ import annotations

import contextlib
import io

import pytest

from toonlake.plans import catalogue_jobs as cat
from toonlake.plans import pipeline_jobs as pipe
from toonlake.plans import recommender_jobs as rec


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    cat.scorecard, cat.fact_user_ratings, cat.genre_trends, cat.genre_cooccurrence, cat.studio_leaderboard,
    cat.quality_report, rec.popularity_baseline, rec.content_similarity_topk, rec.genre_score_similarity,
    pipe.dedupe_stats_snapshots, cat.lookup_recommendations,
])
def test_no_row_python_or_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_dedupe_limits_before_the_shuffle(spark, sf001):
    from toonlake.operators import cleaning
    from toonlake.sources.tables import read_table

    plan = _plan(cleaning.clean_ratings(read_table(spark, sf001, "anime_ratings")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(cat.releases_per_year(spark, sf001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan and all("synopsis" not in line and "genres" not in line for line in scan)


@pytest.mark.parametrize("job", [cat.check_not_null, cat.check_relationships])
def test_checks_read_tables_that_were_computed_once(spark, sf0001, job):
    assert "Window" not in _plan(job(spark, sf0001))
