"""The warehouse build: silver inputs to dimensions, bridges, facts and marts.

:class:`Warehouse` exposes every table as a lazily built DataFrame, so a job that needs one mart
builds only what that mart depends on. :func:`build_warehouse` materialises all of them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toonlake.operators import marts, star
from toonlake.operators.cleaning import clean_ratings, clean_ratings_by_user
from toonlake.operators.nested import project_metadata
from toonlake.operators.quality import quality_report
from toonlake.session import stored
from toonlake.sources.versioned import VersionedTable

# Run time used when a job is given none: the start of the day after the data's last day.
DEFAULT_AS_OF = "2027-01-01 00:00:00"

EXPORTED_TABLES = (
    "dim_anime", "dim_genre", "dim_studio", "bridge_anime_genre", "bridge_anime_studio",
    "agg_anime_scorecard", "fact_user_ratings", "fact_anime_stats",
)


class Warehouse:
    """Tables of the star schema over raw titles, ratings and the genre seed."""

    def __init__(self, titles: DataFrame, ratings: DataFrame | None = None,
                 genre_mapping: DataFrame | None = None, as_of=DEFAULT_AS_OF, min_votes: int = 1000,
                 seasons: DataFrame | None = None, keys: dict[str, DataFrame] | None = None):
        self.titles = titles
        self.ratings = ratings
        self.genre_mapping = genre_mapping
        self.as_of = as_of
        self.min_votes = min_votes
        self.seasons = seasons
        # Keys to use for titles, genres and studios, by key column; without them each build numbers its own.
        self.keys = keys or {}

    @cached_property
    def keyed_titles(self) -> DataFrame:
        return star.keyed_titles(self.titles, self.keys.get("anime_key"))

    @cached_property
    def stg_anime(self) -> DataFrame:
        return project_metadata(self.titles)

    @cached_property
    def stg_ratings(self) -> DataFrame:
        return clean_ratings_by_user(self.ratings)

    @cached_property
    def dim_anime(self) -> DataFrame:
        return star.dim_anime(self.keyed_titles, self.as_of)

    @cached_property
    def dim_genre(self) -> DataFrame:
        return star.dim_genre(self.titles, self.genre_mapping, self.keys.get("genre_key"))

    @cached_property
    def dim_studio(self) -> DataFrame:
        return star.dim_studio(self.titles, self.keys.get("studio_key"))

    @cached_property
    def dim_user(self) -> DataFrame:
        return star.dim_user(self.stg_ratings)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.calendar(self.seasons)

    @cached_property
    def bridge_anime_genre(self) -> DataFrame:
        return star.bridge_anime_genre(self.keyed_titles, self.dim_genre)

    @cached_property
    def bridge_anime_studio(self) -> DataFrame:
        return star.bridge_anime_studio(self.keyed_titles, self.dim_studio)

    @cached_property
    def fact_user_ratings(self) -> DataFrame:
        return star.fact_user_ratings(self.stg_ratings, self.dim_user, self.dim_anime, self.as_of)

    @cached_property
    def fact_anime_stats(self) -> DataFrame:
        return star.fact_anime_stats(self.dim_anime, self.as_of)

    @cached_property
    def agg_anime_scorecard(self) -> DataFrame:
        return marts.anime_scorecard(self.dim_anime, self.min_votes)

    @cached_property
    def title_scores(self) -> DataFrame:
        """The scorecard without surrogate keys, for measures that never show them."""
        titles = self.titles.select(
            "mal_id", "title", "type", F.col("score").alias("mal_score"), "scored_by",
            F.col("popularity").alias("popularity_rank"), "members", "season", F.col("year").alias("season_year"),
            "status",
        )
        return marts.anime_scorecard(titles, self.min_votes)

    @cached_property
    def known_ratings(self) -> DataFrame:
        """The rows of the ratings fact without its keys, for jobs that only count them."""
        return clean_ratings(self.ratings).join(self.titles.select(F.col("mal_id").alias("anime_id")), "anime_id", "left_semi")

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (e.g. the stored copy) as table ``name`` for everything built after."""
        self.__dict__[name] = df


MART_TABLES = ("agg_hidden_gems", "agg_genre_trends", "agg_studio_performance", "agg_seasonal_rankings",
               "agg_genre_cooccurrence")


def mart(w: Warehouse, name: str) -> DataFrame:
    """The aggregate marts, by table name."""
    if name == "agg_hidden_gems":
        return marts.hidden_gems(w.agg_anime_scorecard)
    if name == "agg_genre_trends":
        return marts.genre_trends(w.bridge_anime_genre, w.dim_genre, w.agg_anime_scorecard)
    if name == "agg_studio_performance":
        return marts.studio_performance(w.bridge_anime_studio, w.dim_studio, w.agg_anime_scorecard)
    if name == "agg_seasonal_rankings":
        return marts.seasonal_rankings(w.agg_anime_scorecard)
    if name == "agg_genre_cooccurrence":
        return marts.genre_cooccurrence(w.bridge_anime_genre, w.dim_genre)
    raise KeyError(name)


BUILD_ORDER = (
    "stg_anime", "stg_ratings", "dim_anime", "dim_genre", "dim_studio", "dim_user", "bridge_anime_genre",
    "bridge_anime_studio", "fact_user_ratings", "fact_anime_stats", "agg_anime_scorecard",
)
WAREHOUSE_TABLES = BUILD_ORDER + MART_TABLES + ("dim_date",)
# Tables that the data checks read more than once and that are costly to build.
CHECKED_TABLES = (
    "stg_ratings", "dim_anime", "dim_genre", "dim_studio", "dim_user", "bridge_anime_genre", "bridge_anime_studio",
    "fact_user_ratings",
)


def store_tables(w: Warehouse, store: Callable[[DataFrame, str], DataFrame] = stored,
                 names: tuple[str, ...] = WAREHOUSE_TABLES) -> dict[str, DataFrame]:
    """Compute each named table once, in the given order, and return the stored copies by name.

    Tables that depend on one already stored start from its copy instead of recomputing it.
    """
    tables = {}
    for name in names:
        tables[name] = store(mart(w, name) if name in MART_TABLES else w.table(name), name)
        w.replace(name, tables[name])
    return tables


def build_warehouse(w: Warehouse, out_root: str) -> DataFrame:
    """Rebuild every table under ``out_root`` (each a new version of a versioned table), then run
    the data checks. Returns the quality report, also written as ``quality_report``."""

    def publish(df: DataFrame, name: str) -> DataFrame:
        table = VersionedTable(df.sparkSession, f"{out_root.rstrip('/')}/{name}")
        table.publish(df)
        return table.current()

    store_tables(w, publish)
    return publish(quality_report(w.table), "quality_report")
