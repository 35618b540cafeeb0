"""Report measures and dashboard figures over the scorecard, bridges and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toonlake.functions.exact import WHOLE, cents, truncate_ratio
from toonlake.functions.keys import dense_rank_keys
from toonlake.operators.cleaning import dedupe_latest
from toonlake.operators.marts import _mean_score, _mean_weighted, _score_sums, _weighted_sums, top_by
from toonlake.operators.nested import entity_names, explode_genres
from toonlake.session import checkpointed


def catalogue_kpis(scorecard: DataFrame, ratings_fact: DataFrame) -> DataFrame:
    """One row of headline figures; each comes from its own table, none through a bridge."""
    total_ratings = ratings_fact.agg(F.count(F.lit(1))).scalar()
    return scorecard.agg(
        F.count(F.lit(1)).alias("total_titles"),
        F.avg("mal_score").alias("avg_mal_score"),
        F.sum("members").cast("long").alias("total_members"),
        F.avg("bayesian_weighted_score").alias("avg_bayesian_score"),
    ).select("*", total_ratings.alias("total_ratings"))


def dynamic_bayesian_score(scorecard: DataFrame, by: str = "type", min_votes: int = 1000,
                           where=None) -> DataFrame:
    """Bayesian score per group, with the prior taken before any filter ``where`` applies."""
    prior = scorecard.agg(F.avg("mal_score")).scalar()
    rows = scorecard if where is None else scorecard.filter(where)
    g = rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("mal_score").alias("_r"),
        F.coalesce(F.sum("scored_by"), F.lit(0)).cast("double").alias("_v"),
    )
    m = F.lit(float(min_votes))
    v = F.col("_v")
    score = v / (v + m) * F.col("_r") + m / (v + m) * prior
    return g.select(by, "titles", F.when(F.col("_r").isNotNull(), score).alias("dynamic_score"))


def yoy_title_growth(scorecard: DataFrame) -> DataFrame:
    """Titles per year and growth against the calendar year before (0 when that year is empty)."""
    per_year = scorecard.filter(F.col("season_year").isNotNull()).groupBy("season_year").agg(
        F.count(F.lit(1)).alias("titles")
    )
    before = per_year.select((F.col("season_year") + 1).alias("season_year"), F.col("titles").alias("_prev"))
    return per_year.join(before, "season_year", "left").select(
        "season_year", "titles",
        F.coalesce(F.try_divide((F.col("titles") - F.col("_prev")).cast("double"), F.col("_prev")), F.lit(0.0)).alias("growth"),
    )


def genre_title_share(bridge: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct titles per genre name over distinct titles with any genre."""
    with_any = bridge.select("anime_key").distinct().agg(F.count(F.lit(1))).scalar()
    named = bridge.join(genres.select("genre_key", "genre_name"), "genre_key").select(
        "genre_name", "anime_key"
    ).distinct()
    return named.groupBy("genre_name").agg(F.count(F.lit(1)).alias("titles")).select(
        "genre_name", "titles", F.coalesce(F.try_divide(F.col("titles").cast("double"), with_any), F.lit(0.0)).alias("share")
    )


def popularity_score_ratio(scorecard: DataFrame, by: str = "type") -> DataFrame:
    """Members per point of mean score; 0 when the mean is 0 or missing."""
    g = scorecard.groupBy(by).agg(
        F.sum("members").cast("long").alias("total_members"), F.avg("mal_score").alias("avg_score")
    )
    return g.select(
        by, "total_members", "avg_score",
        F.coalesce(F.try_divide(F.col("total_members").cast("double"), F.col("avg_score")), F.lit(0.0)).alias("ratio"),
    )


def format_split(titles_dim: DataFrame) -> DataFrame:
    """Count and share of titles per format; a null format is its own row."""
    total = titles_dim.agg(F.count(F.lit(1))).scalar()
    return titles_dim.groupBy("type").agg(F.count(F.lit(1)).alias("titles")).select(
        "type", "titles", (F.col("titles") / total).alias("share")
    )


def score_histogram(titles_dim: DataFrame, bins: int = 20, low: float = 1.0, high: float = 10.0) -> DataFrame:
    """Title counts in equal-width score bins; the top edge falls in the last bin, scores below
    ``low`` in bin 0. Bin edges are computed on the exact two-decimal score."""
    lo = int(round(low * 100))
    width_cents = (int(round(high * 100)) - lo) / bins
    if width_cents != int(width_cents):
        raise ValueError("bin width must be a whole number of hundredths")
    w = int(width_cents)
    r = cents("mal_score").cast("long")
    bin_no = F.when(r < lo, F.lit(0)).otherwise(F.least(F.floor((r - lo) / w).cast("int") + 1, F.lit(bins)))
    counted = titles_dim.filter(F.col("mal_score").isNotNull()).groupBy(bin_no.alias("bin")).agg(
        F.count(F.lit(1)).alias("titles")
    )
    lower = F.when(F.col("bin") == 0, F.lit(0.0)).otherwise((F.lit(lo) + F.lit(w) * (F.col("bin") - 1)) / 100.0)
    return counted.select(F.col("bin").cast("int"), lower.alias("lower"), "titles")


def score_percentile_rank(scorecard: DataFrame) -> DataFrame:
    """Inclusive percentile rank of each score among the catalogue's distinct scores,
    truncated to 3 decimals."""
    scored = scorecard.filter(F.col("mal_score").isNotNull())
    ranks = dense_rank_keys(scored, ["mal_score"], "_r")
    n = ranks.agg(F.count(F.lit(1)).cast(WHOLE)).scalar()
    pr = F.when(n == 1, F.lit(1.0)).otherwise(truncate_ratio(F.col("_r") - 1, n - 1, 3))
    return scored.join(ranks, "mal_score").select("mal_id", "mal_score", pr.alias("percentile_rank"))


def top_genres(titles: DataFrame, n: int = 15) -> DataFrame:
    """Genre names on the most title lists; a name listed twice on a title counts twice."""
    counts = explode_genres(titles).groupBy("genre_name").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("genre_name").asc_nulls_last()]
    return top_by(counts, order, n, ["genre_name", "count"])


def top_studios(titles: DataFrame, n: int = 15) -> DataFrame:
    """Studio names (as spelled) with the most titles and their titles' unrounded mean score."""
    rows = titles.select("score", F.explode("studios").alias("_s")).select(
        F.col("_s.name").alias("studio_name"), "score"
    )
    counts = rows.groupBy("studio_name").agg(F.count(F.lit(1)).alias("count"), F.avg("score").alias("avg_score"))
    order = [F.col("count").desc(), F.col("studio_name").asc_nulls_last()]
    return top_by(counts, order, n, ["studio_name", "count", "avg_score"])


def studio_titles(bridge: DataFrame, studios: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Every title of every studio, once for each studio key, with the title's scorecard figures."""
    names = studios.groupBy("studio_key").agg(F.min("studio_name").alias("studio_name"))
    cards = scorecard.select("anime_key", "mal_id", "title", "type", "season", "season_year", "mal_score",
                             "bayesian_weighted_score", "members")
    return bridge.select("studio_key", "anime_key").distinct().join(cards, "anime_key").join(names, "studio_key").select(
        "studio_key", "studio_name", *cards.columns[1:]
    )


def studio_leaderboard(bridge: DataFrame, studios: DataFrame, scorecard: DataFrame) -> DataFrame:
    """All-time figures per studio from its distinct titles (not from yearly means)."""
    names = studios.groupBy("studio_key").agg(F.min("studio_name").alias("studio_name"))
    titles = bridge.select("studio_key", "anime_key").distinct().join(
        scorecard.select("anime_key", "mal_score", "bayesian_weighted_score", "members"), "anime_key"
    )
    agg = titles.groupBy("studio_key").agg(
        F.count(F.lit(1)).alias("total_titles"), *_score_sums(), *_weighted_sums(),
        F.sum("members").cast("long").alias("total_members"),
    )
    return agg.join(names, "studio_key").select(
        "studio_key", "studio_name", "total_titles", _mean_score().alias("avg_mal_score"),
        _mean_weighted().alias("avg_weighted_score"), "total_members",
    )


def studio_genre_matrix(studio_bridge: DataFrame, genre_bridge: DataFrame, genres: DataFrame) -> DataFrame:
    """Per studio and genre name: distinct titles, and their share of the studio's titles with
    any genre."""
    by_studio = studio_bridge.select("studio_key", "anime_key").distinct()
    by_genre = genre_bridge.join(genres.select("genre_key", "genre_name"), "genre_key").select(
        "anime_key", "genre_name"
    ).distinct()
    linked = by_studio.join(by_genre, "anime_key")
    cells = linked.groupBy("studio_key", "genre_name").agg(F.count(F.lit(1)).alias("titles"))
    totals = linked.select("studio_key", "anime_key").distinct().groupBy("studio_key").agg(
        F.count(F.lit(1)).alias("_with_genre")
    )
    return cells.join(totals, "studio_key").select(
        "studio_key", "genre_name", "titles", (F.col("titles") / F.col("_with_genre")).alias("share")
    )


def season_competition(scorecard: DataFrame, strong_score: float = 7.8) -> DataFrame:
    """Seasons ranked best to worst by mean score, with title count and strong titles.

    The ranking window runs over the per-season aggregate (a few rows per year), not over titles.
    """
    per = scorecard.filter(F.col("season_year").isNotNull() & F.col("season").isNotNull()).groupBy(
        "season_year", "season"
    ).agg(
        F.count(F.lit(1)).alias("total_titles"), *_score_sums(),
        F.count_if(F.col("mal_score") >= strong_score).alias("strong_titles"),
    ).select("season_year", "season", "total_titles", _mean_score().alias("avg_score"), "strong_titles")
    best = Window.orderBy(F.col("avg_score").desc_nulls_last())
    worst = Window.orderBy(F.col("avg_score").asc_nulls_last())
    has = F.col("avg_score").isNotNull()
    return per.select(
        "*",
        F.when(has, F.rank().over(best)).cast("int").alias("best_rank"),
        F.when(has, F.rank().over(worst)).cast("int").alias("worst_rank"),
    )


def genre_score_volume(bridge: DataFrame, genres: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Per genre name: distinct titles and their mean score (each title once)."""
    named = bridge.join(genres.select("genre_key", "genre_name"), "genre_key").select(
        "genre_name", "anime_key"
    ).distinct()
    rows = named.join(scorecard.select("anime_key", "mal_score"), "anime_key")
    return rows.groupBy("genre_name").agg(F.count(F.lit(1)).alias("total_titles"), *_score_sums()).select(
        "genre_name", "total_titles", _mean_score().alias("avg_score")
    )


def releases_per_year(titles_dim: DataFrame) -> DataFrame:
    """Titles per release year and how many are still airing."""
    return titles_dim.filter(F.col("season_year").isNotNull()).groupBy("season_year").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if(F.col("status") == "Currently Airing").alias("airing"),
    )


def genre_share_by_year(bridge: DataFrame, genres: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Per release year and genre name: distinct titles of that year carrying the genre, and their
    share of that year's titles with any genre (the genre-popularity-over-time view)."""
    years = scorecard.filter(F.col("season_year").isNotNull()).select("anime_key", "season_year")
    named = bridge.join(genres.select("genre_key", "genre_name"), "genre_key").select(
        "anime_key", "genre_name"
    ).distinct().join(years, "anime_key")
    cells = named.groupBy("season_year", "genre_name").agg(F.count(F.lit(1)).alias("titles"))
    totals = named.select("season_year", "anime_key").distinct().groupBy("season_year").agg(
        F.count(F.lit(1)).alias("_with_genre")
    )
    return cells.join(totals, "season_year").select(
        "season_year", "genre_name", "titles", (F.col("titles") / F.col("_with_genre")).alias("share")
    )


def report_measures(scorecard: DataFrame, bridge: DataFrame, genres: DataFrame, min_votes: int = 1000) -> DataFrame:
    """All measures of the report for every choice of genre, format and release year.

    Each of the three is fixed to one value, null included, or left open; ``by_genre``, ``by_type`` and
    ``by_year`` say which are fixed. A title counts once per choice, however often it is linked, and one
    without a genre under no genre. The prior of ``dynamic_score`` is the mean score of the whole
    catalogue. ``growth`` is against the year before under the same genre and format.
    """

    def mean(column, unit):
        """Taken from whole numbers, so it does not depend on the order of addition."""
        return F.sum(F.round(F.col(column) * unit).cast(WHOLE)).cast("double") / F.count(column) / unit

    scorecard = checkpointed(scorecard.select("anime_key", "type", "season_year", "members", "mal_score", "scored_by",
                                              "bayesian_weighted_score"))
    prior = scorecard.agg(F.avg("mal_score")).scalar()
    links = bridge.join(genres.select("genre_key", "genre_name"), "genre_key").select("anime_key", "genre_name").distinct()
    linked = links.select("anime_key", F.lit(True).alias("linked")).distinct()
    figures = [
        F.count(F.lit(1)).alias("titles"), F.coalesce(F.sum("members"), F.lit(0)).cast("long").alias("total_members"),
        mean("mal_score", 100).alias("avg_mal_score"), mean("bayesian_weighted_score", 10000).alias("avg_bayesian_score"),
        F.coalesce(F.sum("scored_by"), F.lit(0)).cast("double").alias("_votes"),
    ]
    by_type, by_year = (F.grouping("type") == 0).alias("by_type"), (F.grouping("season_year") == 0).alias("by_year")
    kinds = [("type", "season_year"), ("type",), ("season_year",), ()]
    all_titles = scorecard.join(linked, "anime_key", "left").groupingSets(kinds, "type", "season_year").agg(
        by_type, by_year, *figures, F.count("linked").alias("_linked")
    )
    of_genre = scorecard.join(links, "anime_key").groupingSets([("genre_name", *k) for k in kinds], "genre_name", "type", "season_year").agg(
        by_type, by_year, *figures
    )
    rows = all_titles.withColumn("by_genre", F.lit(False)).unionByName(of_genre.withColumn("by_genre", F.lit(True)), allowMissingColumns=True)
    # The table of choices is small: it has a row per genre, format and year, not per title.
    same_titles = Window.partitionBy("by_type", "by_year", "type", "season_year")
    years = Window.partitionBy("by_genre", "by_type", "by_year", "genre_name", "type").orderBy("season_year").rangeBetween(-1, -1)
    before = F.sum("titles").over(years)
    growth = F.coalesce((F.col("titles") - before) / before, F.lit(0.0))
    v, m = F.col("_votes"), F.lit(float(min_votes))
    dynamic = v / (v + m) * F.col("avg_mal_score") + m / (v + m) * prior
    return rows.select(
        "by_genre", "by_type", "by_year", "genre_name", "type", "season_year", "titles", "total_members", "avg_mal_score",
        "avg_bayesian_score", dynamic.alias("dynamic_score"),
        F.coalesce(F.try_divide(F.col("total_members").cast("double"), F.col("avg_mal_score")), F.lit(0.0)).alias("popularity_ratio"),
        F.when(F.col("season_year").isNotNull(), growth).alias("growth"),
        F.when(F.col("by_genre"), F.col("titles") / F.max("_linked").over(same_titles)).alias("genre_share"),
    ).where("titles > 0")


def studio_outperformance(bridge: DataFrame, studios: DataFrame, scorecard: DataFrame, recent_years: int = 10) -> DataFrame:
    """By how much each studio's titles beat the mean score of their release year, lately and before.

    A title's lead is its score less the mean of all rated titles of its year. The last
    ``recent_years`` end with the latest year that has a rated title. Figures within 1e-9 of zero are zero.
    """

    def settled(x):
        return F.when(F.abs(x) < 1e-9, 0.0).otherwise(x)

    rated = scorecard.where("season_year is not null and mal_score > 0").select("anime_key", "season_year", "mal_score")
    year = Window.partitionBy("season_year")
    # The year's mean is taken from whole hundredths, so it does not depend on the order of addition.
    year_mean = F.sum(cents("mal_score")).over(year).cast("double") / F.count("*").over(year) / 100
    lately = F.col("season_year") > rated.agg(F.max("season_year")).scalar() - recent_years
    leads = rated.select("anime_key", settled(F.col("mal_score") - year_mean).alias("lead"), lately.alias("recent"))
    names = studios.groupBy("studio_key").agg(F.min("studio_name").alias("studio_name"))
    per = bridge.select("studio_key", "anime_key").distinct().join(leads, "anime_key").groupBy("studio_key").agg(
        F.count("*").alias("rated_titles"), settled(F.avg("lead")).alias("avg_lead"),
        (F.count_if(F.col("lead") > 0) / F.count("*")).alias("share_ahead"),
        settled(F.avg(F.when(F.col("recent"), F.col("lead")))).alias("recent_lead"),
        settled(F.avg(F.when(~F.col("recent"), F.col("lead")))).alias("earlier_lead"),
    )
    return per.join(names, "studio_key").select(
        "studio_key", "studio_name", *per.columns[1:], settled(F.col("recent_lead") - F.col("earlier_lead")).alias("lead_change")
    )


def title_drop_rates(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """How many viewers finished or dropped each title, and how far those who dropped it got.

    Only a viewer's current row for a title counts, whatever its rating. Progress is the share of the
    title's episodes, within 0 and 1, over viewers whose progress is known.
    """
    current = dedupe_latest(ratings.where("user_id is not null and anime_id is not null"))
    status = F.lower(F.trim("watch_status"))
    seen = current.select(F.col("anime_id").alias("mal_id"), status.alias("status"), "episodes_watched").where(
        F.col("status").isin("completed", "dropped")
    )
    # Counted by progress first, so a title's many viewers are few rows when they meet its episode count.
    counts = seen.groupBy("mal_id", "status", "episodes_watched").agg(F.count("*").alias("n"))
    dropped = F.col("status") == "dropped"
    progress = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("episodes_watched") / F.col("episodes")))
    known = dropped & F.col("episodes_watched").isNotNull() & (F.col("episodes") >= 1)
    return (
        counts.join(titles.select("mal_id", "title", "episodes"), "mal_id")
        .groupBy("mal_id", "title")
        .agg(
            F.coalesce(F.sum(F.when(~dropped, F.col("n"))), F.lit(0)).alias("completed"),
            F.coalesce(F.sum(F.when(dropped, F.col("n"))), F.lit(0)).alias("dropped"),
            (F.sum(F.when(known, progress * F.col("n"))) / F.sum(F.when(known, F.col("n")))).alias("avg_progress_at_drop"),
        )
        .select("mal_id", "title", "completed", "dropped",
                (F.col("dropped") / (F.col("completed") + F.col("dropped"))).alias("drop_rate"), "avg_progress_at_drop")
    )


def crowded_out_titles(scorecard: DataFrame, strong_score: float = 7.8) -> DataFrame:
    """How much of its season's audience each strong title drew: its share of members, and its rank by them.

    Share and rank count all titles of the season, strong or not. Both are null for a title whose
    members are unknown; the share is null in a season without any members.
    """
    season = Window.partitionBy("season_year", "season")
    strong = F.col("mal_score") >= strong_score
    audience = F.sum(F.coalesce("members", F.lit(0)).cast("long")).over(season)
    by_members = F.rank().over(season.orderBy(F.col("members").desc_nulls_last()))
    return (
        scorecard.filter(F.col("season_year").isNotNull() & F.col("season").isNotNull())
        .select(
            "season_year", "season", "mal_id", "title", "mal_score", "members",
            F.count_if(strong).over(season).alias("strong_titles"),
            F.try_divide(F.col("members").cast("double"), audience).alias("audience_share"),
            F.when(F.col("members").isNotNull(), by_members).alias("audience_rank"),
        )
        .filter(strong)
    )


def genre_popularity_history(snapshots: DataFrame, titles: DataFrame) -> DataFrame:
    """Each genre's audience by month: titles, members, mean score, and members gained since the month before.

    A title stands in a month with its latest snapshot up to then, so months without a snapshot keep
    the one before. Only titles with a standing in both months count as gain, so a newly tracked title
    never looks like growth. Snapshots without members are ignored, as are titles without a genre.
    """
    month = F.trunc("snapshot_date", "month")
    known = snapshots.filter(F.col("members").isNotNull() & F.col("snapshot_date").isNotNull())
    end = known.agg(F.max(month)).scalar()
    latest = Window.partitionBy("mal_id", "month").orderBy(
        F.col("snapshot_date").desc(), F.col("fetched_at").desc_nulls_last(), F.col("members").desc(),
        F.col("score").desc_nulls_last(),
    )
    monthly = known.select("mal_id", "snapshot_date", "fetched_at", F.col("members").cast("long"), "score",
                           month.alias("month")).withColumn("_rn", F.row_number().over(latest)).filter("_rn = 1")
    history = Window.partitionBy("mal_id").orderBy("month")
    spans = monthly.select(
        "mal_id", "members", "score", F.col("month").alias("first"),
        F.coalesce(F.add_months(F.lead("month").over(history), -1), end).alias("last"),
        (F.col("members") - F.lag("members").over(history)).alias("gained"),
    )
    standings = spans.select(
        "mal_id", "members", "score", "first", "gained",
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"),
    ).withColumn("gained", F.when(F.col("month") == F.col("first"), F.col("gained")).otherwise(0))
    genres = titles.select("mal_id", F.explode(entity_names("genres")).alias("genre_name")).filter(
        F.col("genre_name").isNotNull()).distinct()
    return standings.join(genres, "mal_id").groupBy("genre_name", "month").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("members").alias("total_members"),
        F.sum("gained").alias("members_gained"), F.avg("score").alias("avg_score"),
    )
