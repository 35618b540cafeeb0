"""Bulk CSV landing, CSV export, and streams that must end where the batch jobs end."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from toonlake.operators import cleaning
from toonlake.operators.incremental import incremental_title_sync
from toonlake.sources import bulk, export
from toonlake.plans import pipeline_jobs
from toonlake.plans.pipeline_jobs import publish_merged_ratings
from toonlake.sources.tables import read_table
from toonlake.sources.versioned import KeyedTable
from toonlake.streaming.ratings import compact_ratings, silver_ratings, start_ratings_stream

# made-up titles with quotes, commas, line breaks, non-ASCII text and an empty title
ROWS = [
    ("1", 'He said "hi", then left', "Line one\nline two", "Café ō"),
    ("2", "plain", "", "x"),
    ("3", "comma, inside", None, "かな"),
]


def _csv(spark, tmp_path, rows=ROWS, cols=("mal_id", "title", "synopsis", "extra")):
    path = str(tmp_path / "in")
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)).coalesce(1).write.option("header", True).option(
        "escape", '"').csv(path)
    return path


def test_bulk_titles_round_trip(spark, tmp_path):
    out = str(tmp_path / "bronze")
    n = bulk.load_titles_csv(spark, _csv(spark, tmp_path), out, chunk_size=2).first().rows_loaded
    assert n == 3
    back = spark.read.parquet(out)
    assert sorted(tuple(r) for r in back.select("mal_id", "title", "synopsis", "extra").collect()) == sorted(
        ROWS, key=lambda r: r[0])
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) == 2


def test_bulk_rejects_missing_columns_and_files(spark, tmp_path):
    path = _csv(spark, tmp_path, [("1",)], ("wrong_col",))
    with pytest.raises(ValueError, match="user_id, anime_id, rating"):
        bulk.load_ratings_csv(spark, path, str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        bulk.load_titles_csv(spark, str(tmp_path / "missing.csv"), str(tmp_path / "out2"))


def test_export_csv_reads_back_and_continues_past_failures(spark, tmp_path):
    df = spark.createDataFrame([(1, 'a "b", c\nd', [1, 2])], "id int, txt string, arr array<int>")

    def broken():
        raise RuntimeError("cannot build")

    report = {r.table_name: r for r in export.export_csv(spark, {"good": df, "bad": broken}, str(tmp_path)).collect()}
    assert report["good"].ok and report["good"].rows_written == 1
    assert not report["bad"].ok and report["bad"].rows_written is None
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(str(tmp_path / "good"))
    assert back.first().txt == 'a "b", c\nd' and back.first().arr == "[1,2]"


def _split_into_files(df, path, parts):
    df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).repartition(parts, "_part").drop(
        "_part").write.parquet(path)
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    return files


def _wait(q):
    q.awaitTermination(600)
    assert q.exception() is None


def test_ratings_stream_restarts_and_equals_batch(spark, sf0001, tmp_path):
    ratings = spark.read.parquet(f"{sf0001}/anime_ratings.parquet")
    staged = str(tmp_path / "staged")
    files = _split_into_files(ratings, staged, 4)
    feed = tmp_path / "feed"
    feed.mkdir()
    for f in files[:2]:
        os.link(os.path.join(staged, f), feed / f)
    root = str(tmp_path / "state")
    _wait(start_ratings_stream(spark, str(feed), ratings.schema, f"{root}/silver", f"{root}/ck"))
    for f in files[2:]:
        os.link(os.path.join(staged, f), feed / f)
    _wait(start_ratings_stream(spark, str(feed), ratings.schema, f"{root}/silver", f"{root}/ck"))
    log_rows = spark.read.parquet(f"{root}/silver/_batches").count()
    _wait(start_ratings_stream(spark, str(feed), ratings.schema, f"{root}/silver", f"{root}/ck"))
    assert spark.read.parquet(f"{root}/silver/_batches").count() == log_rows
    expected = sorted(cleaning.clean_ratings(ratings).collect())
    assert sorted(silver_ratings(spark, f"{root}/silver").collect()) == expected
    compact_ratings(spark, f"{root}/silver")
    assert sorted(silver_ratings(spark, f"{root}/silver").collect()) == expected
    # A last batch of one row, with fewer shuffle partitions than before.
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        late = ratings.where("rating = 5 and user_id is not null and anime_id is not null").limit(1).withColumn(
            "updated_at", F.lit("2030-01-01").cast("timestamp")).withColumn("rating", F.lit(9)).coalesce(1)
        late.write.parquet(str(tmp_path / "late"))
        file = next(f for f in os.listdir(tmp_path / "late") if f.endswith(".parquet"))
        os.link(tmp_path / "late" / file, feed / file)
        _wait(start_ratings_stream(spark, str(feed), ratings.schema, f"{root}/silver", f"{root}/ck"))
        every = ratings.union(spark.read.parquet(str(tmp_path / "late")))
        assert sorted(silver_ratings(spark, f"{root}/silver").collect()) == sorted(cleaning.clean_ratings(every).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_csv_keeps_spaces_at_the_ends_of_values(spark, tmp_path):
    df = spark.createDataFrame([(" padded ",), ("",)], "txt string")
    assert export.write_csv(df, str(tmp_path / "out")) == 2
    back = spark.read.options(**export.CSV_OPTIONS).csv(str(tmp_path / "out"))
    assert " padded " in [r.txt for r in back.collect()]


def test_landed_titles_keep_null_fields(spark, sf0001, tmp_path):
    titles = spark.read.parquet(f"{sf0001}/anime_titles.parquet").withColumn("score", F.lit(None).cast("double"))
    log = spark.read.parquet(f"{sf0001}/sync_log.parquet").withColumn("last_mal_id", F.lit(0).cast("long"))
    incremental_title_sync(log, titles, str(tmp_path / "landed"), as_of="2027-01-01")
    landed = spark.read.text(str(tmp_path / "landed"))
    assert landed.count() and landed.where("value not like '%\"score\":null%'").isEmpty()


def test_a_small_merge_leaves_the_files_of_other_users_unwritten(spark, tmp_path):
    schema = "raw_user_id long, anime_id long, score int"
    root = str(tmp_path / "fact")
    existing = spark.createDataFrame([(user, title, 5) for user in range(200) for title in range(3)], schema)
    incoming = spark.createDataFrame([(7, 1, 9), (7, 8, 2)], schema)
    publish_merged_ratings(existing, incoming.limit(0), root)
    groups = KeyedTable(spark, root, "raw_user_id").groups
    before = set(groups._latest_paths())
    merged = {(r.raw_user_id, r.anime_id): r.score for r in publish_merged_ratings(existing, incoming, root).collect()}
    assert len(before) == 16 and len(before - set(groups._latest_paths())) == 1
    assert len(merged) == 601 and (merged[7, 1], merged[7, 8], merged[7, 0]) == (9, 2, 5)
    again = publish_merged_ratings(existing, incoming, root).collect()
    assert {(r.raw_user_id, r.anime_id): r.score for r in again} == merged and len(again) == 601


def test_merged_ratings_are_stored_without_the_hash_that_follows_from_the_user(spark, tmp_path):
    ratings = spark.createDataFrame([(user, title, 5) for user in range(9) for title in range(3)], "user_id long, anime_id long, rating int")
    clean = cleaning.clean_ratings(ratings)
    merged = publish_merged_ratings(clean.filter("anime_id < 2"), clean.filter("anime_id > 0"), str(tmp_path / "fact"))
    assert merged.columns == clean.columns and sorted(merged.collect()) == sorted(clean.collect())
    assert "user_key_hash" not in KeyedTable(spark, str(tmp_path / "fact"), "raw_user_id").read().columns


def test_stream_jobs_read_tables_of_many_files(spark, sf0001, tmp_path):
    for name in ("anime_ratings", "api_responses", "anime_titles"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (pipeline_jobs.stream_clean_ratings, pipeline_jobs.stream_refresh_titles):
        assert_same_rows(job(spark, str(tmp_path)).collect(), job(spark, sf0001).collect())
