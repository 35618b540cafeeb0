"""The scorecard and its flagship top list against worked cases and reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duckdb_rows
from toonlake.operators.marts import anime_scorecard, flagship_top_titles
from toonlake.plans import catalogue_jobs as jobs
from toonlake.plans.oracle import reference_sql


def _titles(spark, rows):
    return spark.createDataFrame(
        [(i + 1, f"t{i + 1}", "TV", s, v, 1, 1, None, None, i + 1) for i, (s, v) in enumerate(rows)],
        "mal_id long, title string, type string, mal_score double, scored_by int, popularity_rank int, "
        "members int, season string, season_year int, anime_key long",
    )


def test_worked_bayesian_case(spark):
    # C = mean of scores above 0 = (9 + 10 + 5 + 8) / 4 = 8
    rows = [(9.0, 9000), (10.0, 10), (5.0, 1000), (8.0, None), (0.0, 1000), (None, 50)]
    got = [r.bayesian_weighted_score for r in anime_scorecard(_titles(spark, rows)).orderBy("mal_id").collect()]
    assert got == [8.9, 8.0198, 6.5, 8.0, 4.0, None]


def test_score_lies_between_score_and_prior(spark, sf001):
    sc = jobs.scorecard(spark, sf001)
    prior = sc.filter("mal_score > 0").agg(F.avg("mal_score")).first()[0]
    bad = sc.filter(F.col("mal_score").isNotNull()).filter(
        (F.col("bayesian_weighted_score") < F.least("mal_score", F.lit(prior)) - 1e-4)
        | (F.col("bayesian_weighted_score") > F.greatest("mal_score", F.lit(prior)) + 1e-4)
    )
    assert bad.count() == 0


@pytest.mark.parametrize("name", ["anime_scorecard", "flagship_top_titles"])
def test_matches_reference_sql(spark, sf001, name):
    job = jobs.scorecard if name == "anime_scorecard" else jobs.flagship_top_titles
    assert_same_rows(job(spark, sf001).collect(), duckdb_rows(sf001, reference_sql(name)))


def test_flagship_is_sorted_top_ten(spark, sf001):
    rows = flagship_top_titles(jobs.scorecard(spark, sf001)).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 11))
    scores = [r.bayesian_weighted_score for r in rows]
    assert scores == sorted(scores, reverse=True)
