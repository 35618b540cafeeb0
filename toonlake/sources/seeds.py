"""The lookup seeds: genre categories and the month-to-season calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_seeds(genre_mapping: DataFrame, season_calendar: DataFrame) -> DataFrame:
    """Register typed copies of both seeds as ``genre_mapping`` and ``season_calendar`` views,
    replacing earlier ones, and return the genre seed."""
    genres = genre_mapping.select(
        F.col("genre_id").cast("int"), "genre_name", "parent_category", "genre_type"
    )
    months = season_calendar.select(F.col("month_num").cast("int"), "month_name", "anime_season")
    genres.createOrReplaceTempView("genre_mapping")
    months.createOrReplaceTempView("season_calendar")
    return genres
