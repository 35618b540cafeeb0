"""Rating feed cleaning: validation, latest-rating dedupe and pseudonymous user ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLEAN_COLUMNS = ["raw_user_id", "user_key_hash", "anime_id", "score", "watch_status", "episodes_watched"]


def filter_valid_ratings(ratings: DataFrame, low: int = 1, high: int = 10) -> DataFrame:
    """Rows with both ids present and a rating in ``low..high``; rows are otherwise untouched."""
    return ratings.filter(
        F.col("user_id").isNotNull() & F.col("anime_id").isNotNull() & F.col("rating").between(low, high)
    )


def _with_defaults(ratings: DataFrame) -> DataFrame:
    """Feeds without status or progress columns get ``completed`` and ``0``; nulls stay null."""
    out = ratings
    if "watch_status" not in ratings.columns:
        out = out.withColumn("watch_status", F.lit("completed"))
    if "episodes_watched" not in ratings.columns:
        out = out.withColumn("episodes_watched", F.lit(0))
    return out


def latest_rating_order() -> list[Column]:
    """Which of several ratings of one (user, title) is current: newest time (nulls last),
    then higher rating, then status ascending (nulls last), then more episodes (nulls last)."""
    cols = [F.col("updated_at").desc_nulls_last(), F.col("rating").desc_nulls_last()]
    return cols + [F.col("watch_status").asc_nulls_last(), F.col("episodes_watched").desc_nulls_last()]


def dedupe_latest(ratings: DataFrame, keys=("user_id", "anime_id")) -> DataFrame:
    """One rating per (user, title), chosen by :func:`latest_rating_order`.

    ``row_number() == 1`` lets Spark insert a partial group limit before the shuffle, so repeated
    rows of a pair collapse map-side.
    """
    order = latest_rating_order() if "updated_at" in ratings.columns else [F.col("rating").desc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    return ratings.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def user_hash(user_id: Column) -> Column:
    """Unsalted SHA-256 hex of the id's decimal text."""
    return F.sha2(user_id.cast("string"), 256)


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Valid, deduplicated ratings with a pseudonymous user hash (the silver ratings dataset)."""
    valid = filter_valid_ratings(_with_defaults(ratings))
    latest = dedupe_latest(valid)
    return latest.select(
        F.col("user_id").alias("raw_user_id"),
        user_hash(F.col("user_id")).alias("user_key_hash"),
        "anime_id",
        F.col("rating").alias("score"),
        "watch_status",
        "episodes_watched",
    )


def clean_ratings_by_user(ratings: DataFrame) -> DataFrame:
    """As :func:`clean_ratings`, with the ratings of a user one after another.

    The user's long hash repeats from row to row, so that files and later shuffles hold little more than one copy
    of it. Ratings are dealt out by user at first, and the latest of each title is chosen where they then are.
    """
    return clean_ratings(ratings.repartition("user_id"))


def clean_ratings_with_time(ratings: DataFrame) -> DataFrame:
    """As :func:`clean_ratings` but keeping ``updated_at``, for time-based splits."""
    latest = dedupe_latest(filter_valid_ratings(_with_defaults(ratings)))
    return latest.select(
        F.col("user_id").alias("raw_user_id"),
        user_hash(F.col("user_id")).alias("user_key_hash"),
        "anime_id",
        F.col("rating").alias("score"),
        "watch_status",
        "episodes_watched",
        "updated_at",
    )


def require_rows(df: DataFrame, what: str) -> None:
    """Refuse to go on with empty input, so a job never replaces good output with nothing."""
    if df.isEmpty():
        raise ValueError(f"{what}: input is empty; refusing to overwrite output with nothing")
