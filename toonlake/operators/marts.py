"""Aggregate marts built on the Bayesian-weighted scorecard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toonlake.functions.exact import WHOLE, cents, half_up_ratio

SCORECARD_COLUMNS = [
    "anime_key", "mal_id", "title", "type", "mal_score", "scored_by", "popularity_rank", "members",
    "season", "season_year", "bayesian_weighted_score",
]


def bayesian_score(titles: DataFrame, min_votes: int = 1000, score_col: str = "mal_score",
                   votes_col: str = "scored_by", prior_over_zero: bool = True) -> Column:
    """``v/(v+m)*R + m/(v+m)*C`` rounded half-up to 4 decimals from the exact value.

    R is the title's score, v its votes (0 when null), m ``min_votes`` and C the mean score of the
    catalogue (scores above 0 only when ``prior_over_zero``). The catalogue mean is a scalar
    subquery, so no join is needed. Everything is held as whole numbers of hundredths, so
    the score is ``(v*r*k + m*S) / (100*k*(v+m))`` with ``r`` the score in hundredths and
    ``S``/``k`` the prior's sum and count.
    """
    prior_rows = titles.filter(F.col(score_col) > 0) if prior_over_zero else titles.filter(F.col(score_col).isNotNull())
    prior = prior_rows.agg(F.sum(cents(score_col)).alias("s"), F.count(F.lit(1)).alias("k"))
    total = prior.select("s").scalar()
    k = prior.select(F.col("k").cast(WHOLE)).scalar()
    v = F.coalesce(F.col(votes_col), F.lit(0)).cast(WHOLE)
    m = F.lit(min_votes).cast(WHOLE)
    num = v * cents(score_col) * k + m * total
    den = F.lit(100).cast(WHOLE) * k * (v + m)
    return F.when(F.col(score_col).isNotNull(), half_up_ratio(num, den, 4))


def anime_scorecard(titles_dim: DataFrame, min_votes: int = 1000) -> DataFrame:
    """Every title with its Bayesian-weighted score; a null score gives a null result.

    ``anime_key`` is carried when the input has it; measures that never show the key can score
    titles without building it.
    """
    cols = [c for c in SCORECARD_COLUMNS[:-1] if c in titles_dim.columns]
    return titles_dim.select(*cols, bayesian_score(titles_dim, min_votes).alias("bayesian_weighted_score"))


def top_by(df: DataFrame, order: list[Column], n: int, cols: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``position`` 1..n (a global top-k: each partition
    keeps its own best ``n`` before one small merge)."""
    best = df.orderBy(*order).limit(n)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *cols)


def flagship_top_titles(scorecard: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest Bayesian scores, ties by id."""
    scored = scorecard.filter(F.col("bayesian_weighted_score").isNotNull())
    order = [F.col("bayesian_weighted_score").desc(), F.col("mal_id").asc()]
    return top_by(scored, order, n, ["mal_id", "title", "bayesian_weighted_score"])


def hidden_gems(scorecard: DataFrame, min_score: float = 7.8, max_members: int = 50000,
                min_popularity_rank: int | None = 2000) -> DataFrame:
    """Highly rated titles few people follow, filtered on the raw score."""
    few = F.col("members") <= max_members
    if min_popularity_rank is not None:
        few = few | (F.col("popularity_rank") >= min_popularity_rank)
    return scorecard.filter((F.col("mal_score") >= min_score) & few).select(
        "anime_key", "mal_id", "title", "type", "mal_score", "bayesian_weighted_score", "members",
        "popularity_rank", "season", "season_year",
    ).orderBy(F.col("bayesian_weighted_score").desc_nulls_last(), "mal_id")


def _score_sums(score_col: str = "mal_score") -> list[Column]:
    return [F.sum(cents(score_col)).alias("_s"), F.count(score_col).alias("_n")]


def _weighted_sums() -> list[Column]:
    b = F.round(F.col("bayesian_weighted_score") * 10000).cast(WHOLE)
    return [F.sum(b).alias("_b"), F.count("bayesian_weighted_score").alias("_bn")]


def _mean_score() -> Column:
    return half_up_ratio(F.col("_s"), F.col("_n") * 100, 2)


def _mean_weighted() -> Column:
    return half_up_ratio(F.col("_b"), F.col("_bn") * 10000, 2)


def genre_trends(bridge: DataFrame, genres: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Per genre and release year: titles, mean score and members (each title counts fully in
    each of its genres)."""
    joined = (
        bridge.join(genres.select("genre_key", "genre_name", "parent_category"), "genre_key")
        .join(scorecard.select("anime_key", "season_year", "mal_score", "members"), "anime_key")
        .filter(F.col("season_year").isNotNull())
    )
    return joined.groupBy("genre_key", "genre_name", "parent_category", "season_year").agg(
        F.count(F.lit(1)).alias("title_count"), *_score_sums(), F.sum("members").cast("long").alias("total_members")
    ).select(
        "genre_key", "genre_name", "parent_category", "season_year", "title_count",
        _mean_score().alias("avg_mal_score"), "total_members",
    )


def studio_performance(bridge: DataFrame, studios: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Per studio and release year: titles, mean score, mean (rounded) Bayesian score, members."""
    joined = (
        bridge.join(studios.select("studio_key", "studio_name"), "studio_key")
        .join(scorecard.select("anime_key", "season_year", "mal_score", "bayesian_weighted_score", "members"),
              "anime_key")
        .filter(F.col("season_year").isNotNull())
    )
    return joined.groupBy("studio_key", "studio_name", "season_year").agg(
        F.count(F.lit(1)).alias("total_titles"), *_score_sums(), *_weighted_sums(),
        F.sum("members").cast("long").alias("total_members"),
    ).select(
        "studio_key", "studio_name", "season_year", "total_titles", _mean_score().alias("avg_mal_score"),
        _mean_weighted().alias("avg_weighted_score"), "total_members",
    )


def seasonal_rankings(scorecard: DataFrame) -> DataFrame:
    """Per release year and season: titles, mean score, mean Bayesian score, members."""
    return scorecard.filter(F.col("season_year").isNotNull() & F.col("season").isNotNull()).groupBy(
        "season_year", "season"
    ).agg(
        F.count(F.lit(1)).alias("total_titles"), *_score_sums(), *_weighted_sums(),
        F.sum("members").cast("long").alias("total_members"),
    ).select(
        "season_year", "season", "total_titles", _mean_score().alias("avg_seasonal_score"),
        _mean_weighted().alias("avg_weighted_score"), "total_members",
    )


def genre_cooccurrence(bridge: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct titles carrying each pair of genres (pairs ordered by genre key).

    Titles are first reduced to their distinct genre-key set and counted per set, so pairs are
    enumerated once per set rather than once per title, and no title-level pairs are shuffled.
    """
    sets = (
        bridge.groupBy("anime_key")
        .agg(F.array_sort(F.collect_set("genre_key")).alias("_keys"))
        .groupBy("_keys")
        .agg(F.count(F.lit(1)).alias("_titles"))
    )
    pairs = (
        sets.select("_keys", "_titles", F.explode("_keys").alias("a_key"))
        .select("_keys", "_titles", "a_key", F.explode("_keys").alias("b_key"))
        .filter(F.col("a_key") < F.col("b_key"))
    )
    names = genres.select("genre_key", "genre_name").distinct()
    a = names.select(F.col("genre_key").alias("a_key"), F.col("genre_name").alias("genre_a_name"))
    b = names.select(F.col("genre_key").alias("b_key"), F.col("genre_name").alias("genre_b_name"))
    named = pairs.join(a, "a_key").join(b, "b_key").select("_keys", "_titles", "genre_a_name", "genre_b_name").distinct()
    return named.groupBy("genre_a_name", "genre_b_name").agg(F.sum("_titles").cast("long").alias("cooccurrence_count"))
