"""Reading the catalogue's source tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = (
    "anime_titles",
    "anime_ratings",
    "title_sheet",
    "api_responses",
    "sync_log",
    "published_similarity",
    "stats_snapshots",
    "genre_mapping",
    "season_calendar",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_path(folder: str, name: str) -> str:
    """Where a stream finds the files of the table ``name``, be it one file or a folder of files.

    A stream takes a plain path for a folder; a pattern, here one that only the table matches, may also name a file.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_tables(spark: SparkSession, folder: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}
