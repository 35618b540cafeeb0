"""From raw documents to token ids, in stages that each read what the one before has kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toonlake.llm import contamination, encoding, exact_substrings, near_duplicates, quality
from toonlake.session import run_folder
from toonlake.sources.tables import read_table


def drop_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality score accepts."""
    scores = quality.score_quality(docs, read_table(spark, folder, "labels"))
    return docs.join(scores.where("predicted = 1").select("doc_id"), "doc_id", "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates, at a similarity of 0.8 or more."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi")


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the strings of 100 bytes that occur earlier; one of which nothing is left goes."""
    kept = exact_substrings.remove_repeats(docs, as_text=True).where("kept <> '' or n_bytes = 0")
    return (
        docs.drop("text", "n_chars")
        .join(kept.select("doc_id", F.col("kept").alias("text")), "doc_id")
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .select(docs.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold too little of the benchmark to count as contaminated."""
    found = contamination.contamination(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.where("not contaminated").select("doc_id"), "doc_id", "left_semi")


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the texts, packed as little-endian unsigned 32-bit numbers, with their counts and digests."""
    return encoding.encode_with_digests(docs)


STAGES = [
    ("quality", drop_poor_text),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark text", drop_contaminated),
    ("tokens", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written to shared storage and read by the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
