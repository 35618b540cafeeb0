"""Laws of the score forecast: no title's own score or later statistics have a part in it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from toonlake.operators.forecast import forecast_title_scores


def _by_id(df) -> dict:
    return {r.mal_id: (r.actual_score, round(r.predicted_score, 9)) for r in df.collect()}


@pytest.fixture(scope="module")
def titles(spark, sf001):
    return spark.read.parquet(f"{sf001}/anime_titles.parquet").coalesce(2).cache()


@pytest.fixture(scope="module")
def forecasts(titles):
    return _by_id(forecast_title_scores(titles))


def test_every_title_has_a_forecast_about_as_good_as_the_mean_or_better(titles, forecasts):
    assert len(forecasts) == titles.count()
    assert all(1 <= predicted <= 10 for _, predicted in forecasts.values())
    rated = {i: s for i, s in titles.where("score > 0").select("mal_id", "score").collect()}
    assert {i: a for i, (a, _) in forecasts.items() if a is not None} == rated
    mean = sum(rated.values()) / len(rated)
    error = sum(abs(rated[i] - forecasts[i][1]) for i in rated) / len(rated)
    assert error <= 1.1 * sum(abs(s - mean) for s in rated.values()) / len(rated)


def test_later_statistics_change_nothing(titles, forecasts):
    later = {c: F.lit(7).cast("int") for c in ("scored_by", "rank", "popularity", "members", "favorites")}
    assert _by_id(forecast_title_scores(titles.withColumns(later))) == forecasts


def test_a_titles_own_score_leaves_its_forecast_as_it_was(titles, forecasts):
    own = next(i for i, (actual, _) in sorted(forecasts.items()) if actual is not None)
    changed = titles.withColumn("score", F.when(F.col("mal_id") == own, 1.0).otherwise(F.col("score")))
    found = _by_id(forecast_title_scores(changed))
    assert found[own] == (1.0, forecasts[own][1])
    assert found != forecasts


def test_a_trait_that_decides_the_score_is_learned(titles):
    decided = titles.withColumn("score", F.when(F.col("type") == "TV", 9.0).otherwise(4.0))
    rows = forecast_title_scores(decided).collect()
    good, bad = ([r.predicted_score for r in rows if r.actual_score == s] for s in (9.0, 4.0))
    assert sum(good) / len(good) > 1.5 + sum(bad) / len(bad)


def test_few_or_no_scores_still_give_forecasts(titles):
    some = titles.limit(12)
    assert {r.predicted_score for r in forecast_title_scores(some.withColumn("score", F.lit(None).cast("double"))).collect()} == {5.5}
    assert {r.predicted_score for r in forecast_title_scores(some.withColumn("score", F.lit(8.0))).collect()} == {8.0}
    assert forecast_title_scores(titles.limit(0)).collect() == []
