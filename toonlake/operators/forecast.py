"""Forecast of title scores from what is known before release."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toonlake.operators.nested import entity_names
from toonlake.operators.semantics import tokens
from toonlake.operators.similarity import english_stop_words
from toonlake.session import checkpointed

LOWEST, HIGHEST = 1.0, 10.0
# Strength of the pull towards the mean score. Few traits foretell a score, so it is high.
SHRINKAGE = 0.2


def release_traits(titles: DataFrame) -> DataFrame:
    """What is known of each title before its release, as lists of words: ``facts``, ``makers`` and ``words``.

    ``facts`` holds format, source, season, decade, and the magnitude of episode count and running time;
    ``makers`` genres, studios and producers; ``words`` the title texts and synopsis. Missing values are facts too.
    """
    minutes = F.coalesce(F.regexp_extract("duration", r"(\d+) hr", 1).try_cast("int") * 60, F.lit(0)) + F.coalesce(
        F.regexp_extract("duration", r"(\d+) min", 1).try_cast("int"), F.lit(0)
    )

    def fact(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit("?")))

    def magnitude(value: Column) -> Column:
        return F.when(value > 0, F.floor(F.log2(value)))

    def names(column: str) -> Column:
        return F.transform(F.coalesce(entity_names(column), F.array()), lambda n: fact(column, n))

    text = F.concat_ws(" ", "title", "title_english", "title_japanese", "synopsis")
    return titles.select(
        "mal_id",
        F.when(F.col("score") != 0, F.col("score")).cast("double").alias("actual_score"),
        F.array(
            fact("type", F.col("type")), fact("source", F.col("source")), fact("season", F.lower("season")),
            fact("decade", F.floor(F.col("year") / 10)), fact("episodes", magnitude(F.col("episodes"))),
            fact("minutes", magnitude(minutes)),
        ).alias("facts"),
        F.concat(*map(names, ("genres", "studios", "producers"))).alias("makers"),
        F.array_distinct(tokens(text, english_stop_words())).alias("words"),
    )


def forecast_title_scores(titles: DataFrame, folds: int = 5, shrinkage: float = SHRINKAGE) -> DataFrame:
    """One forecast per title: ``mal_id``, ``actual_score`` (null if unrated) and ``predicted_score``.

    Titles are dealt to ``folds`` by a hash of their id, and each fold is forecast by a ridge
    regression that was fitted on the rated titles of the others. So no title's own score has a part in its
    forecast, and the difference between both columns is the true error. Traits are hashed, so values that were
    never seen give a forecast like any other. Forecasts are kept within 1 and 10. Where the other folds
    have no rated title, the forecast is the middle of that range; where they have one score only, it is that.
    """
    traits = release_traits(titles).withColumn("fold", F.pmod(F.xxhash64("mal_id"), F.lit(folds)))
    hashed = [
        HashingTF(inputCol=column, outputCol=f"{column}_vector", numFeatures=size, binary=True)
        for column, size in (("facts", 1 << 9), ("makers", 1 << 11), ("words", 1 << 12))
    ]
    assembler = VectorAssembler(inputCols=[h.getOutputCol() for h in hashed], outputCol="features")
    data = Pipeline(stages=[*hashed, assembler]).fit(traits).transform(traits)
    data = checkpointed(data.select("mal_id", "actual_score", "fold", "features"))
    rated = data.where("actual_score is not null")
    sums = {r["fold"]: r for r in rated.groupBy("fold").agg(F.count("*").alias("n"), F.sum("actual_score").alias("s"),
                                                            F.min("actual_score").alias("low"), F.max("actual_score").alias("high")).collect()}
    ridge = LinearRegression(labelCol="actual_score", predictionCol="forecast", regParam=shrinkage, elasticNetParam=0.0,
                             standardization=False, maxIter=25, tol=1e-5)
    out = []
    for fold in range(folds):
        others = [r for f, r in sums.items() if f != fold]
        held_out = data.where(F.col("fold") == fold)
        if others and min(r["low"] for r in others) < max(r["high"] for r in others):
            forecast = ridge.fit(rated.where(F.col("fold") != fold)).transform(held_out)
        else:
            constant = others[0]["low"] if others else (LOWEST + HIGHEST) / 2
            forecast = held_out.withColumn("forecast", F.lit(constant))
        out.append(forecast.select("mal_id", "actual_score", "forecast"))
    joined = out[0]
    for part in out[1:]:
        joined = joined.unionByName(part)
    within = F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), F.col("forecast")))
    return joined.select("mal_id", "actual_score", within.alias("predicted_score"))
