"""Jobs over a folder of source tables: the warehouse tables, marts, measures and checks.

Each job takes a Spark session and the folder holding the source tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toonlake.functions.keys import dense_rank_keys
from toonlake.operators import cleaning, explore, marts, measures, nested, quality
from toonlake.plans.warehouse import (
    CHECKED_TABLES, DEFAULT_AS_OF, MART_TABLES, WAREHOUSE_TABLES, Warehouse, mart, store_tables,
)
from toonlake.sources.tables import read_table


def warehouse(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> Warehouse:
    """The warehouse over the folder's titles, ratings and genre seed."""
    return Warehouse(
        read_table(spark, folder, "anime_titles"),
        read_table(spark, folder, "anime_ratings"),
        read_table(spark, folder, "genre_mapping"),
        as_of,
        seasons=read_table(spark, folder, "season_calendar"),
    )


def scorecard(spark, folder):
    return warehouse(spark, folder).agg_anime_scorecard


def title_scores(spark, folder):
    return warehouse(spark, folder).title_scores


def flagship_top_titles(spark, folder):
    return marts.flagship_top_titles(title_scores(spark, folder))


def hidden_gems(spark, folder):
    return marts.hidden_gems(scorecard(spark, folder))


def dim_anime(spark, folder):
    return warehouse(spark, folder).dim_anime


def dim_genre(spark, folder):
    return warehouse(spark, folder).dim_genre


def dim_studio(spark, folder):
    return warehouse(spark, folder).dim_studio


def dim_user(spark, folder):
    return warehouse(spark, folder).dim_user


def bridge_anime_genre(spark, folder):
    return warehouse(spark, folder).bridge_anime_genre


def bridge_anime_studio(spark, folder):
    return warehouse(spark, folder).bridge_anime_studio


def fact_user_ratings(spark, folder):
    return warehouse(spark, folder).fact_user_ratings


def fact_anime_stats(spark, folder):
    return warehouse(spark, folder).fact_anime_stats


def genre_trends(spark, folder):
    w = warehouse(spark, folder)
    return marts.genre_trends(w.bridge_anime_genre, w.dim_genre, w.agg_anime_scorecard)


def studio_performance(spark, folder):
    w = warehouse(spark, folder)
    return marts.studio_performance(w.bridge_anime_studio, w.dim_studio, w.agg_anime_scorecard)


def seasonal_rankings(spark, folder):
    return marts.seasonal_rankings(title_scores(spark, folder))


def genre_cooccurrence(spark, folder):
    w = warehouse(spark, folder)
    return marts.genre_cooccurrence(w.bridge_anime_genre, w.dim_genre)


def catalogue_kpis(spark, folder):
    w = warehouse(spark, folder)
    return measures.catalogue_kpis(w.title_scores, w.known_ratings)


def dynamic_bayesian_score(spark, folder):
    return measures.dynamic_bayesian_score(title_scores(spark, folder), by="type")


def yoy_title_growth(spark, folder):
    return measures.yoy_title_growth(title_scores(spark, folder))


def genre_title_share(spark, folder):
    w = warehouse(spark, folder)
    return measures.genre_title_share(w.bridge_anime_genre, w.dim_genre)


def popularity_score_ratio(spark, folder):
    return measures.popularity_score_ratio(title_scores(spark, folder), by="type")


def format_split(spark, folder):
    return measures.format_split(title_scores(spark, folder))


def score_histogram(spark, folder):
    return measures.score_histogram(title_scores(spark, folder))


def score_percentile_rank(spark, folder):
    return measures.score_percentile_rank(title_scores(spark, folder))


def top_genres(spark, folder):
    return measures.top_genres(read_table(spark, folder, "anime_titles"))


def top_studios(spark, folder):
    return measures.top_studios(read_table(spark, folder, "anime_titles"))


def studio_leaderboard(spark, folder):
    w = warehouse(spark, folder)
    return measures.studio_leaderboard(w.bridge_anime_studio, w.dim_studio, w.agg_anime_scorecard)


def studio_titles(spark, folder):
    w = warehouse(spark, folder)
    return measures.studio_titles(w.bridge_anime_studio, w.dim_studio, w.agg_anime_scorecard)


def calendar_dimension(spark, folder):
    return warehouse(spark, folder).dim_date


def studio_genre_matrix(spark, folder):
    w = warehouse(spark, folder)
    return measures.studio_genre_matrix(w.bridge_anime_studio, w.bridge_anime_genre, w.dim_genre)


def season_competition(spark, folder):
    return measures.season_competition(title_scores(spark, folder))


def report_measures_by_filter(spark, folder):
    w = warehouse(spark, folder)
    return measures.report_measures(w.agg_anime_scorecard, w.bridge_anime_genre, w.dim_genre)


def studio_outperformance(spark, folder):
    w = warehouse(spark, folder)
    return measures.studio_outperformance(w.bridge_anime_studio, w.dim_studio, w.agg_anime_scorecard)


def title_drop_rates(spark, folder):
    return measures.title_drop_rates(read_table(spark, folder, "anime_ratings"), read_table(spark, folder, "anime_titles"))


def crowded_out_titles(spark, folder):
    return measures.crowded_out_titles(title_scores(spark, folder))


def genre_popularity_history(spark, folder):
    return measures.genre_popularity_history(
        read_table(spark, folder, "stats_snapshots"), read_table(spark, folder, "anime_titles")
    )


def genre_score_volume(spark, folder):
    w = warehouse(spark, folder)
    return measures.genre_score_volume(w.bridge_anime_genre, w.dim_genre, w.agg_anime_scorecard)


def releases_per_year(spark, folder):
    titles = read_table(spark, folder, "anime_titles")
    return measures.releases_per_year(titles.select(F.col("year").alias("season_year"), "status"))


def _checked(spark, folder) -> Warehouse:
    """The warehouse with the tables that several checks read, or that others are built from, computed only once."""
    w = warehouse(spark, folder)
    store_tables(w, names=CHECKED_TABLES)
    return w


def check_not_null(spark, folder):
    return quality.check_not_null(_checked(spark, folder).table)


def check_unique(spark, folder):
    return quality.check_unique(warehouse(spark, folder).table)


def check_relationships(spark, folder):
    return quality.check_relationships(_checked(spark, folder).table)


def check_titles_have_genre(spark, folder):
    w = warehouse(spark, folder)
    return quality.check_titles_have_genre(w.dim_anime, w.bridge_anime_genre)


def quality_report(spark, folder):
    return quality.quality_report(_checked(spark, folder).table)


def check_table_grain(spark, folder):
    w = warehouse(spark, folder)
    store_tables(w, names=(*CHECKED_TABLES, "agg_anime_scorecard", *MART_TABLES))
    return quality.check_table_grain(w.table)


# Tables open to SQL beside those of the warehouse, and the source table that each is read from.
OPEN_SOURCES = {"sync_log": "sync_log", "recommendation_similarity": "published_similarity",
                "anime_titles": "anime_titles", "anime_ratings": "anime_ratings"}
OPEN_TABLES = tuple(name for name in WAREHOUSE_TABLES if not name.startswith("stg_"))


def list_warehouse_tables(spark, folder):
    """Build the warehouse, open its tables, the sync log and the stored recommendations to SQL, and list them."""
    tables = store_tables(warehouse(spark, folder))
    tables = {name: tables[name] for name in OPEN_TABLES}
    for name in ("sync_log", "recommendation_similarity"):
        tables[name] = read_table(spark, folder, OPEN_SOURCES[name])
    explore.register_tables(spark, tables)
    return explore.table_sizes(spark, list(tables))


def check_domains(spark, folder):
    return quality.check_domains({
        "anime_titles": read_table(spark, folder, "anime_titles"),
        "anime_ratings": read_table(spark, folder, "anime_ratings"),
    })


def explode_genres(spark, folder):
    return nested.explode_genres(read_table(spark, folder, "anime_titles"))


def explode_studios(spark, folder):
    return nested.explode_studios(read_table(spark, folder, "anime_titles"))


def explode_producers(spark, folder):
    return nested.explode_producers(read_table(spark, folder, "anime_titles"))


def parse_genre_bridge(spark, folder):
    return nested.parse_genre_bridge(read_table(spark, folder, "title_sheet"))


def parse_studio_bridge(spark, folder):
    return nested.parse_studio_bridge(read_table(spark, folder, "title_sheet"))


def encode_entity_lists(spark, folder):
    return nested.encode_entity_lists(read_table(spark, folder, "anime_titles"))


def filter_valid_ratings(spark, folder):
    return cleaning.filter_valid_ratings(read_table(spark, folder, "anime_ratings"))


def surrogate_keys(spark, folder):
    """Gapless keys for every distinct user id of the rating feed, in id order."""
    ratings = read_table(spark, folder, "anime_ratings").filter(F.col("user_id").isNotNull())
    return dense_rank_keys(ratings, ["user_id"], "user_key")



def search_titles(spark, folder, q: str = "ka no", limit: int = 10):
    return explore.search_titles(read_table(spark, folder, "anime_titles"), q, limit)


def lookup_titles(spark, folder, ids: DataFrame):
    return explore.lookup_titles(read_table(spark, folder, "anime_titles"), ids)


def lookup_recommendations(spark, folder, n: int = 10):
    return explore.lookup_recommendations(read_table(spark, folder, "published_similarity"),
                                          read_table(spark, folder, "anime_titles"), n)


def enrich_recommendations(spark, folder, top_n: int = 10):
    return explore.enrich_recommendations(
        read_table(spark, folder, "published_similarity"), read_table(spark, folder, "anime_titles"), top_n
    )


def paginate_titles(spark, folder, limit: int = 100, offset: int = 100):
    return explore.paginate(dim_anime(spark, folder).select("anime_key", "mal_id", "title"), "anime_key", limit, offset)


def recent_syncs(spark, folder, n: int = 10):
    return explore.recent_syncs(read_table(spark, folder, "sync_log"), n)


def adhoc_sql(spark, folder, sql: str | None = None):
    """Run an analyst's Spark SQL over the warehouse tables; without SQL, list the tables with their sizes.

    Only the tables that the query names are built, each when it is read. ``anime_titles``,
    ``anime_ratings``, ``sync_log`` and ``recommendation_similarity`` can be queried as well.
    """
    if sql is None:
        return list_warehouse_tables(spark, folder)
    w = warehouse(spark, folder)
    tables = {n: mart(w, n) if n in MART_TABLES else w.table(n) for n in explore.named_tables(sql, list(OPEN_TABLES))}
    tables |= {n: read_table(spark, folder, OPEN_SOURCES[n]) for n in explore.named_tables(sql, list(OPEN_SOURCES))}
    explore.register_tables(spark, tables)
    return spark.sql(sql)


def build_warehouse(spark, folder, out_root: str | None = None):
    """Rebuild the star schema and marts in one run and return the data-check report."""
    from toonlake.plans.warehouse import build_warehouse as build
    from toonlake.session import run_folder

    return build(warehouse(spark, folder), out_root or run_folder(spark, "warehouse"))


def genre_share_by_year(spark, folder):
    w = warehouse(spark, folder)
    return measures.genre_share_by_year(w.bridge_anime_genre, w.dim_genre, w.agg_anime_scorecard)
