"""The silver ratings dataset maintained from the rating feed read as a stream.

Each micro-batch appends its valid rows in a folder of its own and logs it with its batch id, so a
replayed batch changes nothing and no batch rewrites what others wrote. Readers choose the current
rating of each (user, title) among all stored rows, which gives the same result however the feed was
cut into batches, and needs no streaming state. :func:`compact_ratings` replaces the batches so far
by one folder of current ratings.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toonlake.operators.cleaning import clean_ratings, dedupe_latest, filter_valid_ratings


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema("first long, last long, path string").parquet(f"{root}/_batches")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _append(rows: DataFrame, root: str, first: int, last: int) -> None:
    """Store rows as those of the batches ``first`` to ``last``; they count once the log names them."""
    path = f"{root}/batches/{first}-{last}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    entry = rows.sparkSession.range(1).select(F.lit(first).alias("first"), F.lit(last).alias("last"), F.lit(path).alias("path"))
    entry.select(F.col("first").cast("long"), F.col("last").cast("long"), "path").write.mode("append").parquet(f"{root}/_batches")


def _stored(spark: SparkSession, root: str) -> tuple[int, DataFrame] | None:
    """The last batch and the rows of all batches, each read from the widest folder that holds it."""
    log = _log(spark, root)
    if log is None:
        return None
    paths, last = [], -1
    for entry in log.orderBy("first", F.desc("last"), "path").toLocalIterator():
        if entry.last > last:
            paths.append(entry.path)
            last = entry.last
    return last, spark.read.parquet(*paths)


def silver_ratings(spark: SparkSession, silver_root: str) -> DataFrame | None:
    """The maintained silver ratings: one current rating for each user and title."""
    stored = _stored(spark, silver_root)
    return None if stored is None else clean_ratings(stored[1])


def compact_ratings(spark: SparkSession, silver_root: str) -> None:
    """Store the current ratings of all batches so far as one folder, which readers use from then on.

    Run it while no stream writes. The older folders stay; nothing reads them any more.
    """
    stored = _stored(spark, silver_root)
    if stored is not None:
        _append(dedupe_latest(stored[1]), silver_root, 0, stored[0])


def start_ratings_stream(spark: SparkSession, feed_dir: str, schema, silver_root: str, checkpoint: str,
                         file_glob: str = "*.parquet", max_files_per_trigger: int = 256, available_now: bool = True):
    """Start the stream over the rating feed's Parquet files in ``feed_dir`` matching ``file_glob``;
    returns the query."""
    feed = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).option(
        "pathGlobFilter", file_glob).parquet(feed_dir)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        log = _log(spark, silver_root)
        if log is None or log.filter(F.col("last") >= batch_id).isEmpty():
            _append(batch, silver_root, batch_id, batch_id)

    writer = filter_valid_ratings(feed).writeStream.option("checkpointLocation", checkpoint).foreachBatch(append_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
