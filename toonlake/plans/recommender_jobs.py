"""The recommender's jobs: content vectors, similarity, ALS, lists, evaluation and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toonlake.operators import als, cleaning, evaluation, forecast, incremental, recommend, semantics, similarity
from toonlake.plans.warehouse import DEFAULT_AS_OF
from toonlake.session import checkpointed, run_folder
from toonlake.sources.tables import read_table
from toonlake.sources.versioned import VersionedTable

# Settings of the collaborative model.
ALS_SETTINGS = {"rank": 64, "reg": 0.05, "iterations": 15, "seed": 42}


def _titles(spark, folder) -> DataFrame:
    return read_table(spark, folder, "anime_titles")


def _valid(spark, folder) -> DataFrame:
    return cleaning.filter_valid_ratings(read_table(spark, folder, "anime_ratings"))


def content_text(spark, folder):
    return similarity.content_text(_titles(spark, folder))


def tfidf_vectors(spark, folder):
    return similarity.tfidf_vectors(similarity.content_text(_titles(spark, folder)))


def _vectors(spark, folder) -> DataFrame:
    """The TF-IDF vectors computed once and pinned, for jobs that read them several times."""
    return checkpointed(tfidf_vectors(spark, folder))


def content_similarity_topk(spark, folder, k: int = 50):
    return similarity.content_similarity_topk(_vectors(spark, folder), k)


def approx_content_neighbours(spark, folder, k: int = 10):
    return similarity.approx_content_neighbours(_vectors(spark, folder), k)


# Requests for a first look at the search by meaning; any others can be given.
SAMPLE_REQUESTS = (
    "a young pilot leaves home for a war among the stars",
    "school club friends who train to win a contest",
    "an old king, a hidden princess and a broken empire",
)


def semantic_synopsis_search(spark, folder, requests=SAMPLE_REQUESTS, k: int = 10):
    """The ``k`` titles closest in meaning to each request, over all synopses."""
    asked = spark.createDataFrame(list(enumerate(requests, 1)), "request_id long, request string")
    return semantics.semantic_search(_titles(spark, folder), asked, k)


def forecast_title_scores(spark, folder):
    """Every title's score as forecast by a model that has not seen it."""
    return forecast.forecast_title_scores(_titles(spark, folder))


def genre_score_similarity(spark, folder, k: int = 50):
    return similarity.genre_score_similarity(_titles(spark, folder), k)


def interaction_matrix(spark, folder):
    return als.interaction_matrix(_valid(spark, folder))


def fit_factors(matrix: DataFrame, save_to: str | None = None) -> DataFrame:
    """Item factors of an ALS model fitted on ``matrix`` (saved with the index maps if asked)."""
    model = als.train_als(matrix, **ALS_SETTINGS)
    if save_to:
        als.save_collaborative(model, matrix, save_to)
    factors = als.item_factors(model, matrix)
    return factors


def train_als(spark, folder, save_to: str | None = None):
    """Fit ALS on the interaction matrix; item and user factors and index maps are saved."""
    matrix = checkpointed(als.interaction_matrix(_valid(spark, folder)))
    return fit_factors(matrix, save_to or run_folder(spark, "als"))


def recommend_similar(spark, folder, n: int = 10):
    vectors = _vectors(spark, folder)
    items = _valid(spark, folder).select("anime_id").distinct()
    return recommend.recommend_similar(vectors, _titles(spark, folder), items, n)


def explain_recommendation(spark, folder):
    pairs = read_table(spark, folder, "published_similarity")
    return recommend.explain_recommendation(pairs, recommend_similar(spark, folder, 50), collaborative_loaded=True)


def _factors(ratings: DataFrame) -> DataFrame:
    return checkpointed(fit_factors(checkpointed(als.interaction_matrix(ratings))))


def _candidates(spark, folder, ratings: DataFrame | None = None, factors: DataFrame | None = None) -> DataFrame:
    valid = _valid(spark, folder) if ratings is None else ratings
    factors = _factors(valid) if factors is None else factors
    cands = recommend.hybrid_candidates(_vectors(spark, folder), factors, recommend.rating_counts(valid))
    return checkpointed(cands)


def hybrid_blend(spark, folder, alpha: float = 0.7, min_ratings: int = 20, n: int = 10):
    return recommend.hybrid_blend(_candidates(spark, folder), alpha, min_ratings, n)


def explain_shared_attributes(spark, folder):
    factors = fit_factors(checkpointed(als.interaction_matrix(_valid(spark, folder))))
    return recommend.explain_shared_attributes(read_table(spark, folder, "published_similarity"), _titles(spark, folder),
                                               factors)


def training_filter(spark, folder, min_ratings: int = 5):
    return evaluation.training_filter(cleaning.clean_ratings(read_table(spark, folder, "anime_ratings")), min_ratings)


def leave_last_n_out(spark, folder, n: int = 2):
    return evaluation.leave_last_n_out(read_table(spark, folder, "anime_ratings"), n)


def _split(spark, folder) -> DataFrame:
    return checkpointed(leave_last_n_out(spark, folder))


def popularity_baseline(spark, folder, k: int = 10):
    return evaluation.popularity_baseline(_split(spark, folder), k)


def ranking_metrics_at_k(spark, folder, k: int = 10):
    split = _split(spark, folder)
    actual = split.filter(F.col("split") == "test").select("user_id", "anime_id")
    return evaluation.ranking_metrics(actual, evaluation.popularity_baseline(split, k), k).select(
        "user_id", "precision_at_k", "recall_at_k"
    )


def evaluate(spark, folder, k: int = 10) -> DataFrame:
    return _evaluation(spark, folder, checkpointed(recommend_similar(spark, folder, k)), k)


def _evaluation(spark, folder, recs: DataFrame, k: int = 10) -> DataFrame:
    """Evaluate the first ``k`` of each title's recommendations against the popularity baseline."""
    split = _split(spark, folder)
    first = recs.filter(F.col("position") <= k)
    return evaluation.evaluate_recommender(split, first, evaluation.popularity_baseline(split, k), k)


def compare_recommendation_strategies(spark, folder, k: int = 10) -> DataFrame:
    """Popularity, content, collaborative and blended lists side by side on held-out ratings.

    All but the popular titles start from each user's most recent title before the held-out ones. Nothing is
    learned or counted from a held-out rating.
    """
    split = _split(spark, folder)
    train = split.filter(F.col("split") == "train").select("user_id", "anime_id", F.col("score").alias("rating"))
    factors = _factors(train)
    similar = {
        "content": recommend.recommend_similar(_vectors(spark, folder), _titles(spark, folder), None, k),
        "collaborative": recommend.collaborative_topk(factors, k),
        "hybrid": recommend.hybrid_blend(_candidates(spark, folder, train, factors), n=k),
    }
    tested = split.filter(F.col("split") == "test").select("user_id")
    start = checkpointed(evaluation.last_train_title(split).join(tested, "user_id", "left_semi"))
    lists = {name: checkpointed(evaluation.lists_from_title(start, edges)) for name, edges in similar.items()}
    lists["popularity"] = checkpointed(evaluation.popularity_baseline(split, k))
    return evaluation.compare_strategies(split, lists, _titles(spark, folder), "popularity", k)


def coverage_novelty(spark, folder, k: int = 10):
    split = _split(spark, folder)
    lists = evaluation.popularity_baseline(split, k)
    train = split.filter(F.col("split") == "train")
    return evaluation.coverage_novelty(lists, train, _titles(spark, folder))


def export_similarity(spark, folder, root: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Upsert every title's top 50 into the similarity table and publish it as a new version."""
    table = publish_similarity(spark, read_table(spark, folder, "published_similarity"),
                               recommend_similar(spark, folder, 50), root or run_folder(spark, "similarity"), as_of)[0]
    return table


def publish_similarity(spark: SparkSession, published: DataFrame, recs: DataFrame, root: str,
                       as_of=DEFAULT_AS_OF) -> tuple[DataFrame, int]:
    """Publish the upserted table as a version under ``root``; returns it and the pairs upserted."""
    recs = checkpointed(recs)
    upserted = recs.count()
    table = VersionedTable(spark, root)
    table.publish(incremental.upsert_similarity(published, recs, as_of))
    return table.current(), upserted


def gated_publish(spark, folder, root: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Evaluate first; publish the new edges only when the model beats the baseline."""
    recs = checkpointed(recommend_similar(spark, folder, 50))
    wins = _evaluation(spark, folder, recs).first()["beats_baseline"]
    published = read_table(spark, folder, "published_similarity")
    return publish_if(wins, spark, published, recs, root or run_folder(spark, "similarity"), as_of)


def publish_if(wins: bool, spark: SparkSession, published: DataFrame, recs: DataFrame, root: str,
               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish ``recs`` under ``root`` if the model ``wins``, else write nothing; one row says what was done."""
    table, upserted = publish_similarity(spark, published, recs, root, as_of) if wins else (published, 0)
    return table.agg(F.count(F.lit(1)).alias("total_rows")).select(
        F.lit(wins).alias("published"), F.lit(upserted).cast("long").alias("rows_upserted"), "total_rows"
    )


ALPHAS = [i / 10 for i in range(11)]


def tune_hybrid_alpha(spark, folder, alphas=ALPHAS, min_ratings: int = 20, k: int = 10):
    """Mean held-out precision at ``k`` of the hybrid lists for each alpha, all alphas in one
    pass; the best alpha (smallest on ties) is chosen. Factors are fitted on the train split."""
    split = _split(spark, folder)
    train = split.filter(F.col("split") == "train").select("user_id", "anime_id", F.col("score").alias("rating"))
    cands = _candidates(spark, folder, train)
    grid = F.explode(F.array(*[F.lit(float(a)) for a in alphas]))
    per_alpha = cands.withColumn("alpha", grid).withColumn("score", recommend.blend_score(F.col("alpha"), min_ratings))
    w = Window.partitionBy("alpha", "anime_id").orderBy(F.round("score", 9).desc(), F.col("recommended_anime_id"))
    lists = per_alpha.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k).select(
        "alpha", "anime_id", F.col("recommended_anime_id").alias("rec")
    )
    actual = split.filter(F.col("split") == "test").select("user_id", F.col("anime_id").alias("rec")).distinct()
    users = actual.select("user_id").distinct().agg(F.count(F.lit(1))).scalar()
    user_lists = evaluation.last_train_title(split).join(lists, "anime_id").select("alpha", "user_id", "rec")
    hits = user_lists.join(actual, ["user_id", "rec"]).groupBy("alpha").agg(F.count(F.lit(1)).alias("_hits"))
    table = spark.createDataFrame([(float(a),) for a in alphas], "alpha double").join(hits, "alpha", "left").select(
        "alpha", (F.coalesce("_hits", F.lit(0)) / (users * k)).cast("double").alias("precision_at_10")
    )
    best = Window.orderBy(F.col("precision_at_10").desc(), F.col("alpha").asc())
    return table.withColumn("chosen", F.row_number().over(best) == 1)


def model_save_load(spark, folder, root: str | None = None, n: int = 10):
    """Save the content vectors and the collaborative artefacts, reload them in a new session
    and recommend from what was loaded."""
    root = root or run_folder(spark, "models")
    tfidf_vectors(spark, folder).write.parquet(f"{root}/content_vectors")
    matrix = checkpointed(als.interaction_matrix(_valid(spark, folder)))
    model = als.train_als(matrix, **ALS_SETTINGS)
    als.save_collaborative(model, matrix, f"{root}/collaborative")
    return recommend_from_artefacts(spark.newSession(), folder, root, n)


def recommend_from_artefacts(spark: SparkSession, folder: str, root: str, n: int = 10) -> DataFrame:
    """Recommendations from saved artefacts: content vectors are required; without the
    collaborative artefacts every reason is the content one."""
    vectors = spark.read.parquet(f"{root}/content_vectors")
    loaded = als.load_collaborative(spark, f"{root}/collaborative")
    items = None if loaded is None else loaded[2].select("anime_id")
    return recommend.recommend_similar(vectors, _titles(spark, folder), items, n)


def train_and_publish_recommendations(spark, folder, root: str | None = None, as_of=DEFAULT_AS_OF):
    """The whole run: filter and split ratings, train both models, recommend, evaluate against
    the baseline and publish the edges if the model wins. Returns the evaluation with the
    publishing outcome."""
    root = root or run_folder(spark, "recommender")
    split = _split(spark, folder)
    train = split.filter(F.col("split") == "train").select("user_id", "anime_id", F.col("score").alias("rating"))
    train = evaluation.training_filter(train, 5, user_col="user_id")
    matrix = checkpointed(als.interaction_matrix(train))
    model = als.train_als(matrix, **ALS_SETTINGS)
    als.save_collaborative(model, matrix, f"{root}/collaborative")
    vectors = checkpointed(tfidf_vectors(spark, folder))
    vectors.write.parquet(f"{root}/content_vectors")
    items = matrix.select("anime_id").distinct()
    recs50 = checkpointed(recommend.recommend_similar(vectors, _titles(spark, folder), items, 50))
    recs10 = recs50.filter(F.col("position") <= 10)
    verdict = checkpointed(evaluation.evaluate_recommender(split, recs10, evaluation.popularity_baseline(split, 10), 10))
    published, upserted = False, 0
    if verdict.first()["beats_baseline"]:
        _, upserted = publish_similarity(spark, read_table(spark, folder, "published_similarity"), recs50,
                                         f"{root}/similarity", as_of)
        published = True
    return verdict.select("*", F.lit(published).alias("published"), F.lit(upserted).cast("long").alias("rows_upserted"))
