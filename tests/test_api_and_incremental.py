"""Saved API responses, the catalogue upsert, the sync cursor and the incremental laws."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from toonlake.operators import cleaning, incremental


def _brute_docs(responses):
    docs, bad = [], []
    for r in responses:
        if r.status_code != 200:
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            bad.append(r.response_id)
            continue
        if not isinstance(body, dict):
            continue
        data = body.get("data")
        items = data if isinstance(data, list) else [data] if isinstance(data, dict) else []
        for pos, doc in enumerate(items):
            if isinstance(doc, dict):
                docs.append((r.response_id, pos, r.fetched_at, doc))
    return docs, bad


def test_watermark_takes_the_highest_log_id(spark):
    log = spark.createDataFrame([(1, "anime_metadata", 50, "success"), (2, "anime_metadata", 30, "success"),
                                 (3, "anime_metadata", 90, "failed"), (4, "anime_metadata", 99, "SUCCESS")],
                                "id long, entity string, last_mal_id long, status string").withColumn(
        "last_synced_at", F.lit(None).cast("timestamp"))
    assert incremental.get_watermark(log).first().cursor == 30
    assert incremental.get_watermark(log.filter("id > 2")).first().cursor == 0


def test_sync_lands_batches_then_logs(spark, tmp_path):
    log = spark.createDataFrame([(1, "anime_metadata", None, 1, 1, "success", None)], incremental.SYNC_LOG_SCHEMA)
    titles = spark.createDataFrame([(i, f"t{i}") for i in (1, 5, 6, 9, 12)], "mal_id long, title string")
    rows = incremental.incremental_title_sync(log, titles, str(tmp_path / "bronze"), max_titles=3, batch_size=2,
                                              as_of="2026-03-04 05:06:07").collect()
    assert [(r.id, r.last_mal_id, r.records_synced) for r in sorted(rows)] == [(2, 6, 2), (3, 9, 1)]
    landed = spark.read.json(str(tmp_path / "bronze"))
    assert sorted(r.mal_id for r in landed.collect()) == [5, 6, 9]
    assert {str(r.ingest_date) for r in landed.select("ingest_date").collect()} == {"2026-03-04"}


def test_merge_is_idempotent_and_equals_a_full_clean(spark, sf001):
    ratings = spark.read.parquet(f"{sf001}/anime_ratings.parquet")
    before = F.col("updated_at").isNull() | (F.col("updated_at") < F.lit("2024-01-01").cast("timestamp"))
    existing = cleaning.clean_ratings(ratings.filter(before))
    incoming = cleaning.clean_ratings(ratings.filter(~before))
    once = incremental.merge_by_key(existing, incoming, ["raw_user_id", "anime_id"])
    twice = incremental.merge_by_key(once, incoming, ["raw_user_id", "anime_id"])
    full = cleaning.clean_ratings(ratings)
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(full.collect())


def test_scd2_matches_a_replay(spark, sf001):
    stats = incremental.dedupe_stats_snapshots(spark.read.parquet(f"{sf001}/stats_snapshots.parquet"))
    got = {(r.mal_id, r.version): r for r in incremental.scd2_history(stats).collect()}
    by_title = {}
    for r in sorted(stats.collect(), key=lambda r: (r.mal_id, r.snapshot_date)):
        by_title.setdefault(r.mal_id, []).append(r)
    want = {}
    for mal_id, snaps in by_title.items():
        versions = []
        for s in snaps:
            values = tuple(getattr(s, c) for c in incremental.TRACKED)
            if not versions or versions[-1][1] != values:
                versions.append((s.snapshot_date, values))
        for i, (start, values) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            want[(mal_id, i + 1)] = (values, start, end, end is None)
    assert set(got) == set(want)
    for key, (values, start, end, current) in want.items():
        r = got[key]
        assert tuple(getattr(r, c) for c in incremental.TRACKED) == values
        assert (r.valid_from, r.valid_to, r.is_current) == (start, end, current)


def test_user_keys_extend_without_renumbering(spark):
    existing = spark.createDataFrame([(1, "b"), (2, "d")], "user_key long, mal_user_id_hash string")
    later = spark.createDataFrame([("a",), ("d",), ("c",), ("c",)], "mal_user_id_hash string")
    got = sorted((r.mal_user_id_hash, r.user_key) for r in incremental.extend_user_keys(existing, later).collect())
    assert got == [("a", 3), ("b", 1), ("c", 4), ("d", 2)]


def test_snapshot_append_is_idempotent(spark, sf001, tmp_path):
    stats = incremental.dedupe_stats_snapshots(spark.read.parquet(f"{sf001}/stats_snapshots.parquet"))
    day = F.lit("2026-07-01").cast("date")
    path = str(tmp_path / "history")
    incremental.append_snapshot(stats.filter(F.col("snapshot_date") < day), path)
    snap = stats.filter(F.col("snapshot_date") == day)
    incremental.append_snapshot(snap, path)
    incremental.append_snapshot(snap, path)
    got = incremental.read_history(spark, path).select(*incremental.STATS_COLUMNS)
    want = stats.filter(F.col("snapshot_date") <= day)
    assert sorted(got.collect()) == sorted(want.collect())
