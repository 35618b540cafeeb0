"""Lookups behind the dashboard and the recommendation API: search, title cards, stored
recommendations, pages and the sync log."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toonlake.operators.marts import top_by
from toonlake.operators.nested import entity_names


def search_titles(titles_dim: DataFrame, q: str, limit: int = 10) -> DataFrame:
    """Titles whose lower-cased name contains ``q`` lower-cased, as a literal substring."""
    hits = titles_dim.filter(F.lower(F.col("title")).contains(F.lower(F.lit(q))))
    score = "mal_score" if "mal_score" in titles_dim.columns else "score"
    hits = hits.select("mal_id", "title", F.col(score).alias("score"))
    return top_by(hits, [F.col("mal_id").asc()], limit, ["mal_id", "title", "score"])


def lookup_titles(titles: DataFrame, ids: DataFrame) -> DataFrame:
    """Title cards for requested ids (column ``mal_id``); unknown ids give no row."""
    wanted = ids.select("mal_id").distinct()
    return titles.join(wanted, "mal_id", "left_semi").select(
        "mal_id", "title", "type", "score", "members",
        F.sort_array(entity_names("genres")).alias("genres"),
        F.sort_array(entity_names("studios")).alias("studios"),
    )


def _best_edges(edges: DataFrame, n: int) -> DataFrame:
    """Per title, its ``n`` best edges by score, ties by neighbour id; ``position`` 1..n."""
    w = Window.partitionBy("anime_id").orderBy(F.col("similarity_score").desc(), F.col("recommended_anime_id").asc())
    return edges.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)


def lookup_recommendations(edges: DataFrame, titles_dim: DataFrame, n: int = 10) -> DataFrame:
    """Stored neighbours that exist in the catalogue, best ``n`` per title."""
    known = edges.join(
        titles_dim.select(F.col("mal_id").alias("recommended_anime_id"), "title"), "recommended_anime_id"
    )
    best = _best_edges(known, n)
    return best.select(
        "anime_id", F.col("position").cast("int"), "recommended_anime_id", "title",
        F.col("similarity_score").cast("double").alias("similarity_score"),
        F.col("explanation").alias("reason"),
    )


def enrich_recommendations(edges: DataFrame, titles: DataFrame, top_n: int = 10) -> DataFrame:
    """Top ``top_n`` edges per title with neighbour titles (``Anime #<id>`` when unknown) and
    each list's length."""
    if not 1 <= top_n <= 50:
        raise ValueError("top_n must be between 1 and 50")
    best = _best_edges(edges, top_n)
    named = best.join(
        titles.select(F.col("mal_id").alias("recommended_anime_id"), F.col("title").alias("_t")),
        "recommended_anime_id", "left",
    )
    return named.select(
        "anime_id", F.col("position").cast("int"), "recommended_anime_id",
        F.coalesce("_t", F.concat(F.lit("Anime #"), F.col("recommended_anime_id").cast("string"))).alias("title"),
        F.col("similarity_score").cast("double").alias("similarity_score"),
        F.count(F.lit(1)).over(Window.partitionBy("anime_id")).cast("int").alias("count"),
    )


def paginate(df: DataFrame, order_col: str, limit: int = 100, offset: int = 0) -> DataFrame:
    """One page of a table in ``order_col`` order, with the table's total row count."""
    total = df.agg(F.count(F.lit(1))).scalar()
    return df.orderBy(order_col).offset(offset).limit(limit).withColumn("total_rows", total)


def recent_syncs(sync_log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` log rows with the highest id, newest first."""
    return top_by(sync_log, [F.col("id").desc()], n, sync_log.columns)


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose tables to SQL under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def table_sizes(spark: SparkSession, names: list[str]) -> DataFrame:
    """Name and row count of those of the named tables that SQL can find, by name."""
    there = sorted(name for name in names if spark.catalog.tableExists(name))
    if not there:
        return spark.createDataFrame([], "table_name string, total_rows bigint")
    counts = (f"SELECT '{name}' AS table_name, COUNT(*) AS total_rows FROM `{name}`" for name in there)
    return spark.sql(" UNION ALL ".join(counts)).orderBy("table_name")


def named_tables(sql: str, names: list[str]) -> list[str]:
    """Those of the given tables that a query mentions as a word."""
    words = set(re.findall(r"\w+", sql.lower()))
    return [name for name in names if name.lower() in words]
