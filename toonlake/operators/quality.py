"""Data checks over the warehouse. Each check returns its violations; none means it passes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns the warehouse declares never null, per table.
NOT_NULL = [
    ("dim_anime", "anime_key"), ("dim_anime", "mal_id"), ("dim_studio", "studio_key"), ("dim_genre", "genre_key"),
    ("dim_user", "user_key"), ("bridge_anime_genre", "anime_key"), ("bridge_anime_genre", "genre_key"),
    ("bridge_anime_studio", "anime_key"), ("bridge_anime_studio", "studio_key"),
    ("fact_user_ratings", "user_key"), ("fact_user_ratings", "anime_key"), ("fact_anime_stats", "anime_key"),
    ("stg_anime", "anime_id"), ("stg_ratings", "user_key_hash"), ("stg_ratings", "anime_id"),
]
# Columns declared unique.
UNIQUE = [
    ("dim_anime", "anime_key"), ("dim_anime", "mal_id"), ("dim_studio", "studio_key"), ("dim_genre", "genre_key"),
    ("dim_user", "user_key"),
]
# Foreign keys: (child table, column, parent table); the parent column has the same name.
RELATIONSHIPS = [
    ("bridge_anime_genre", "anime_key", "dim_anime"), ("bridge_anime_genre", "genre_key", "dim_genre"),
    ("bridge_anime_studio", "anime_key", "dim_anime"), ("bridge_anime_studio", "studio_key", "dim_studio"),
    ("fact_user_ratings", "user_key", "dim_user"), ("fact_user_ratings", "anime_key", "dim_anime"),
    ("fact_anime_stats", "anime_key", "dim_anime"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(tables, declared=NOT_NULL) -> DataFrame:
    """Null counts for every declared column; one scan per table counts all its columns."""
    by_table: dict[str, list[str]] = {}
    for model, col in declared:
        by_table.setdefault(model, []).append(col)
    frames = []
    for model, cols in by_table.items():
        counts = tables(model).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        frames.append(counts.selectExpr(f"'{model}' AS model", f"stack({len(cols)}, {stack}) AS (column_name, failures)"))
    return _union(frames)


def check_unique(tables, declared=UNIQUE) -> DataFrame:
    """Non-null values occurring more than once, with their count."""
    frames = [
        tables(model).filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                F.col(col).cast("string").alias("value"), "occurrences")
        for model, col in declared
    ]
    return _union(frames)


def check_relationships(tables, declared=RELATIONSHIPS) -> DataFrame:
    """Non-null foreign keys with no parent row, with how many child rows carry each."""
    frames = []
    for child, col, parent in declared:
        keys = tables(child).filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        orphans = keys.join(tables(parent).select(col), col, "left_anti")
        frames.append(orphans.select(F.lit(child).alias("model"), F.lit(col).alias("column_name"),
                                     F.col(col).cast("long").alias("value"), "rows"))
    return _union(frames)


def check_titles_have_genre(titles_dim: DataFrame, genre_bridge: DataFrame) -> DataFrame:
    """Titles with no genre link."""
    return titles_dim.select("anime_key", "mal_id").join(genre_bridge.select("anime_key"), "anime_key", "left_anti")


# Columns that identify a row of each fact and mart.
GRAINS = {
    "fact_user_ratings": ["user_key", "anime_key"],
    "fact_anime_stats": ["anime_key", "snapshot_date_key"],
    "agg_anime_scorecard": ["anime_key"],
    "agg_hidden_gems": ["anime_key"],
    "agg_studio_performance": ["studio_key", "season_year"],
    "agg_genre_trends": ["genre_key", "season_year"],
    "agg_seasonal_rankings": ["season_year", "season"],
    "agg_genre_cooccurrence": ["genre_a_name", "genre_b_name"],
}


def check_table_grain(tables, declared=GRAINS) -> DataFrame:
    """Per table, the key combinations that occur in several rows and the rows beyond the first of each.

    Nulls compare as values. Both counts are 0 for a table that keeps its grain.
    """
    frames = []
    for model, keys in declared.items():
        repeated = tables(model).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        frames.append(repeated.agg(F.count(F.lit(1)).alias("failures"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias(
            "surplus_rows")).select(F.lit(model).alias("model"), "failures", "surplus_rows"))
    return _union(frames)


def quality_report(tables) -> DataFrame:
    """All declared checks, one row each, with the failure count and whether it passed."""
    not_null = check_not_null(tables).select(F.lit("not_null").alias("kind"), "model", "column_name", "failures")
    dupes = check_unique(tables).groupBy("model", "column_name").agg(F.count(F.lit(1)).alias("failures"))
    declared_unique = tables("dim_anime").sparkSession.createDataFrame(UNIQUE, "model string, column_name string")
    unique = declared_unique.join(dupes, ["model", "column_name"], "left").select(
        F.lit("unique").alias("kind"), "model", "column_name", F.coalesce("failures", F.lit(0)).cast("long").alias("failures")
    )
    orphans = check_relationships(tables).groupBy("model", "column_name").agg(F.sum("rows").alias("failures"))
    declared_rel = tables("dim_anime").sparkSession.createDataFrame(
        [(c, k) for c, k, _ in RELATIONSHIPS], "model string, column_name string"
    )
    rel = declared_rel.join(orphans, ["model", "column_name"], "left").select(
        F.lit("relationships").alias("kind"), "model", "column_name",
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
    )
    custom = check_titles_have_genre(tables("dim_anime"), tables("bridge_anime_genre")).agg(
        F.count(F.lit(1)).alias("failures")
    ).select(F.lit("custom").alias("kind"), F.lit("dim_anime").alias("model"), F.lit("anime_key").alias("column_name"),
             "failures")
    report = _union([not_null, unique, rel, custom])
    return report.withColumn("passed", F.col("failures") == 0)


# Accepted values of the raw data (rule name, column, allowed set or range).
DOMAIN_RULES = {
    "anime_ratings.rating": ("range", 0, 10),
    "anime_ratings.watch_status": ("set", ["completed", "watching", "dropped", "on_hold", "plan_to_watch"]),
    "anime_titles.score": ("range", 0, 10),
    "anime_titles.season": ("set", ["winter", "spring", "summer", "fall"]),
    "anime_titles.type": ("set", ["TV", "Movie", "OVA", "ONA", "Special", "Music", "TV Special"]),
}


def check_domains(frames: dict[str, DataFrame], rules=DOMAIN_RULES) -> DataFrame:
    """Values outside accepted sets and ranges, exact comparison, nulls allowed."""
    out = []
    for rule, spec in rules.items():
        table, col = rule.split(".")
        c = F.col(col)
        bad = ~c.between(spec[1], spec[2]) if spec[0] == "range" else ~c.isin(spec[1])
        out.append(
            frames[table].filter(c.isNotNull() & bad).groupBy(c.cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(rule).alias("rule"), "value", "rows")
        )
    return _union(out)
