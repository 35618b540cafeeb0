"""The star schema: dimensions, bridges and facts with gapless surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toonlake.functions.exact import half_up_ratio
from toonlake.functions.keys import attach_dense_rank, dense_rank_keys, rank_rows
from toonlake.operators.nested import explode_genres, explode_studios

DIM_ANIME_COLUMNS = [
    "anime_key", "mal_id", "title", "title_english", "title_japanese", "type", "source", "episodes",
    "duration_minutes", "status", "mal_score", "scored_by", "rank", "popularity_rank", "members",
    "favorites", "synopsis", "season", "season_year", "valid_from", "valid_to", "is_current",
]


def as_timestamp(as_of) -> Column:
    """A run time given as text (session time zone) or ``datetime``."""
    return F.lit(as_of).cast("timestamp")


def date_key(ts: Column) -> Column:
    """``YYYYMMDD`` as an integer."""
    return F.date_format(ts, "yyyyMMdd").cast("int")


def with_keys(rows: DataFrame, id_col: str, key_col: str, keys: DataFrame | None) -> DataFrame:
    """Rows with the key of their id: from ``keys`` if given, else the dense rank of the id, 1..N without gaps."""
    if keys is None:
        return attach_dense_rank(rows, [id_col], key_col)
    return rows.join(keys.select(id_col, key_col), id_col)


def keyed_titles(titles: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Titles with ``anime_key``."""
    return with_keys(titles, "mal_id", "anime_key", keys)


def dim_anime(titles_with_key: DataFrame, as_of) -> DataFrame:
    """Title dimension; ``duration`` stays unparsed text in ``duration_minutes``."""
    t = titles_with_key
    return t.select(
        "anime_key", "mal_id", "title", "title_english", "title_japanese", "type", "source", "episodes",
        F.col("duration").alias("duration_minutes"), "status", F.col("score").alias("mal_score"),
        "scored_by", "rank", F.col("popularity").alias("popularity_rank"), "members", "favorites",
        "synopsis", "season", F.col("year").alias("season_year"),
        as_timestamp(as_of).alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def dim_genre(titles: DataFrame, genre_mapping: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One row per distinct (id, name, type) seen on titles, with the seed's parent category."""
    seen = (
        explode_genres(titles)
        .filter(F.col("genre_id").isNotNull())
        .select("genre_id", "genre_name", "genre_type")
        .distinct()
    )
    seed = genre_mapping.select(F.col("genre_id"), F.col("parent_category"))
    enriched = seen.join(seed, "genre_id", "left").select(
        F.col("genre_id").alias("mal_genre_id"),
        "genre_name",
        F.coalesce("genre_type", F.lit("genre")).alias("genre_type"),
        F.coalesce("parent_category", F.lit("General")).alias("parent_category"),
    )
    keyed = with_keys(enriched, "mal_genre_id", "genre_key", keys)
    return keyed.select("genre_key", "mal_genre_id", "genre_name", "genre_type", "parent_category")


def dim_studio(titles: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One row per distinct (id, name) as written; spellings of one id share its key."""
    seen = (
        explode_studios(titles)
        .filter(F.col("studio_id").isNotNull())
        .select(F.col("studio_id").alias("mal_studio_id"), "studio_name")
        .distinct()
    )
    keyed = with_keys(seen, "mal_studio_id", "studio_key", keys)
    return keyed.select("studio_key", "mal_studio_id", "studio_name")


def user_segment(count: Column, power: int = 100, active: int = 20) -> Column:
    return F.when(count >= power, "power").when(count >= active, "active").otherwise("casual")


def dim_user(clean: DataFrame, power: int = 100, active: int = 20, keys: DataFrame | None = None) -> DataFrame:
    """Per user hash: rating count, mean score (exact, half-up, 2 dp) and activity segment."""
    profile = clean.groupBy("user_key_hash").agg(
        F.count(F.lit(1)).alias("rating_count"), F.sum("score").alias("_total")
    )
    keyed = rank_rows(profile, ["user_key_hash"], "user_key") if keys is None else profile.join(keys, "user_key_hash")
    return keyed.select(
        "user_key",
        F.col("user_key_hash").alias("mal_user_id_hash"),
        "rating_count",
        half_up_ratio(F.col("_total"), F.col("rating_count"), 2).alias("avg_score_given"),
        user_segment(F.col("rating_count"), power, active).alias("user_segment"),
    )


def calendar(seasons: DataFrame, start: str = "1960-01-01", end: str = "2030-12-31") -> DataFrame:
    """Date dimension: one row per day with its key, parts and broadcast season.

    ``seasons`` gives the season of each month (``month_num``, ``anime_season``); it is null for a
    month without one.
    """
    days = seasons.sparkSession.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("interval 1 day"))).alias("d")
    )
    by_month = seasons.groupBy(F.col("month_num").alias("month")).agg(F.min("anime_season").alias("anime_season"))
    dates = days.select(
        date_key(F.col("d")).alias("date_key"),
        F.col("d").alias("full_date"),
        F.year("d").alias("year"),
        F.quarter("d").alias("quarter"),
        F.month("d").alias("month"),
        F.rpad(F.date_format("d", "MMMM"), 9, " ").alias("month_name"),
        F.year("d").alias("season_year"),
    )
    return dates.join(by_month, "month", "left").select(
        "date_key", "full_date", "year", "quarter", "month", "month_name", "anime_season", "season_year"
    )


def bridge_anime_genre(titles_with_key: DataFrame, genres: DataFrame) -> DataFrame:
    """Title-genre links by surrogate keys; each title's lowest genre key is its primary genre.

    Elements are exploded from the keyed titles, so no join back to the title dimension is
    needed; each element meets every genre row of its id.
    """
    elements = titles_with_key.select("anime_key", F.explode("genres").alias("_g")).select(
        "anime_key", F.col("_g.mal_id").alias("mal_genre_id")
    ).filter(F.col("mal_genre_id").isNotNull())
    linked = elements.join(genres.select("mal_genre_id", "genre_key"), "mal_genre_id")
    w = Window.partitionBy("anime_key").orderBy("genre_key")
    return linked.select(
        "anime_key", "genre_key", (F.row_number().over(w) == 1).alias("is_primary_genre")
    )


def bridge_anime_studio(titles_with_key: DataFrame, studios: DataFrame, list_col: str = "studios",
                        role: str = "studio") -> DataFrame:
    """Title-studio links by surrogate keys with a role; repeated rows are kept."""
    elements = titles_with_key.select("anime_key", F.explode(list_col).alias("_s")).select(
        "anime_key", F.col("_s.mal_id").alias("mal_studio_id")
    ).filter(F.col("mal_studio_id").isNotNull())
    linked = elements.join(studios.select("mal_studio_id", "studio_key"), "mal_studio_id")
    return linked.select("anime_key", "studio_key", F.lit(role).alias("role"))


def keyed_ratings(clean: DataFrame, users: DataFrame, titles_dim: DataFrame) -> DataFrame:
    """Ratings under their user and title keys; ratings of unknown titles drop.

    The title side is broadcast when its size allows, since one title can carry a large share of
    all ratings; beyond that AQE splits the skewed join partition.
    """
    return (
        clean.join(users.select(F.col("mal_user_id_hash").alias("user_key_hash"), "user_key"), "user_key_hash")
        .join(titles_dim.select(F.col("mal_id").alias("anime_id"), "anime_key"), "anime_id")
        .select("user_key", "anime_key", "score", "watch_status", "episodes_watched")
    )


def fact_user_ratings(clean: DataFrame, users: DataFrame, titles_dim: DataFrame, as_of) -> DataFrame:
    """Ratings at user x title grain with surrogate keys."""
    keyed = rank_rows(keyed_ratings(clean, users, titles_dim), ["user_key", "anime_key"], "rating_sk")
    return keyed.select(
        "rating_sk", "user_key", "anime_key", "score", "watch_status", "episodes_watched",
        as_timestamp(as_of).alias("loaded_at"),
    )


def fact_anime_stats(titles_dim: DataFrame, as_of) -> DataFrame:
    """Each title's current statistics stamped with the run date's key."""
    return titles_dim.select(
        "anime_key",
        date_key(as_timestamp(as_of)).alias("snapshot_date_key"),
        "mal_score", "scored_by", "rank", "popularity_rank", "members", "favorites",
    )


def user_keys(clean: DataFrame) -> DataFrame:
    """Distinct user hashes with their gapless key in hash order."""
    return dense_rank_keys(clean, ["user_key_hash"], "user_key")
