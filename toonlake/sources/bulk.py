"""Landing header CSV files as bronze Parquet parts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TITLE_REQUIRED = ("mal_id", "title")
RATING_REQUIRED = ("user_id", "anime_id", "rating")
# Stands for a missing value while parsing; a control character that text fields never hold.
NULL_MARKER = "\u0000"


def require_columns(df: DataFrame, required) -> DataFrame:
    """Raise ``ValueError`` naming every required column the table lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def read_header_csv(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """A header CSV with RFC 4180 quoting; columns are matched by name and kept as text.

    ``multiline`` allows quoted line breaks (synopses) at the cost of reading each file whole;
    without it Spark splits large files across tasks. An unquoted empty field is a missing value
    and a quoted one (``""``) an empty string: the parser reports unquoted empties as the
    ``nullValue`` marker, so the marker must not be the empty string itself.
    """
    try:
        return (
            spark.read.option("header", True)
            .option("multiLine", multiline)
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .option("nullValue", NULL_MARKER)
            .csv(path)
        )
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            raise FileNotFoundError(path) from err
        raise


def load_csv(spark: SparkSession, path: str, out_dir: str, required, chunk_size: int, multiline: bool) -> DataFrame:
    """Validate the header, write Parquet parts of at most ``chunk_size`` rows into the new folder
    ``out_dir``, and return one row with the number of records loaded (counted from the written
    files' metadata)."""
    df = require_columns(read_header_csv(spark, path, multiline), required)
    df.write.option("maxRecordsPerFile", chunk_size).parquet(out_dir)
    return spark.read.parquet(out_dir).agg(F.count(F.lit(1)).alias("rows_loaded"))


def load_titles_csv(spark: SparkSession, path: str, out_dir: str, chunk_size: int = 50000) -> DataFrame:
    return load_csv(spark, path, out_dir, TITLE_REQUIRED, chunk_size, multiline=True)


def load_ratings_csv(spark: SparkSession, path: str, out_dir: str, chunk_size: int = 100000) -> DataFrame:
    return load_csv(spark, path, out_dir, RATING_REQUIRED, chunk_size, multiline=False)
