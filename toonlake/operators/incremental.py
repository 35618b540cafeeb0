"""Incremental maintenance: sync cursor, landed batches, keyed merges, snapshots and history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toonlake.functions.keys import rank_rows
from toonlake.operators.star import as_timestamp, date_key
from toonlake.sources.versioned import PartitionedHistory

SYNC_LOG_SCHEMA = (
    "id bigint, entity string, last_synced_at timestamp, last_mal_id bigint, records_synced int, "
    "status string, error_message string"
)


def get_watermark(sync_log: DataFrame, entity: str = "anime_metadata") -> DataFrame:
    """The cursor of the successful log row with the highest log id; ``(0, null)`` if none.

    Only the exact status ``success`` counts. One row, always.
    """
    ok = sync_log.filter((F.col("entity") == entity) & (F.col("status") == "success"))
    latest = F.max_by(F.struct("last_mal_id", "last_synced_at"), "id")
    return ok.agg(F.count(F.lit(1)).alias("_n"), latest.alias("_l")).select(
        F.when(F.col("_n") == 0, F.lit(0).cast("long")).otherwise(F.col("_l.last_mal_id")).alias("cursor"),
        F.when(F.col("_n") == 0, F.lit(None).cast("timestamp")).otherwise(F.col("_l.last_synced_at")).alias("synced_at"),
    )


def next_title_batches(titles: DataFrame, cursor: Column, max_titles: int, batch_size: int) -> DataFrame:
    """The next ``max_titles`` ids above the cursor, ascending, cut into numbered batches."""
    above = titles.filter(F.col("mal_id") > cursor)
    first = above.orderBy("mal_id").limit(max_titles)
    w = Window.orderBy("mal_id")
    return first.withColumn("_seq", F.row_number().over(w)).withColumn(
        "batch", F.floor((F.col("_seq") - 1) / batch_size).cast("int") + 1
    ).drop("_seq")


def incremental_title_sync(sync_log: DataFrame, titles: DataFrame, landing_dir: str, entity: str = "anime_metadata",
                           max_titles: int = 50, batch_size: int = 10, as_of=None) -> DataFrame:
    """Land the next titles after the cursor as JSON under ``ingest_date=YYYY-MM-DD`` and return
    the log rows to append, one per batch. Landing happens first; if it fails nothing is logged.

    ``titles`` stands for the remote catalogue (full title documents).
    """
    cursor = get_watermark(sync_log, entity).select(F.coalesce("cursor", F.lit(0))).scalar()
    batches = next_title_batches(titles, cursor, max_titles, batch_size)
    ts = as_timestamp(as_of) if as_of is not None else F.current_timestamp()
    landed = batches.withColumn("ingest_date", F.date_format(ts, "yyyy-MM-dd")).withColumn("sync_batch", F.col("batch"))
    landed.drop("batch").write.mode("append").option("ignoreNullFields", False).partitionBy(
        "ingest_date", "sync_batch").json(landing_dir)
    previous = sync_log.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return batches.groupBy("batch").agg(F.max("mal_id").alias("last_mal_id"), F.count(F.lit(1)).alias("n")).select(
        (previous + F.col("batch")).cast("long").alias("id"),
        F.lit(entity).alias("entity"),
        ts.alias("last_synced_at"),
        F.col("last_mal_id").cast("long"),
        F.col("n").cast("int").alias("records_synced"),
        F.lit("success").alias("status"),
        F.lit(None).cast("string").alias("error_message"),
    )


def merge_by_key(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows replace existing rows with the same key; other existing rows stay."""
    kept = existing.join(incoming.select(*keys).distinct(), keys, "left_anti").select(*existing.columns)
    return kept.unionByName(incoming)


def upsert_similarity(published: DataFrame, recommendations: DataFrame, as_of) -> DataFrame:
    """Recommendations (``anime_id, recommended_anime_id, similarity_score, reason``) upserted on
    the title pair; pairs not recommended now stay as they were."""
    new = recommendations.select(
        "anime_id", "recommended_anime_id",
        F.col("similarity_score").cast("decimal(5,4)").alias("similarity_score"),
        F.to_json(F.struct(F.col("reason").alias("reason"))).alias("explanation"),
        as_timestamp(as_of).alias("updated_at"),
    )
    return merge_by_key(published, new, ["anime_id", "recommended_anime_id"])


def refresh_snapshot_audit(sync_log: DataFrame, titles_dim: DataFrame, ratings_fact: DataFrame,
                           stats_fact: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Restamp every stats row with the run date and build the audit log row.

    Returns ``(restamped stats, log row)``.
    """
    ts = as_timestamp(as_of)
    restamped = stats_fact.withColumn("snapshot_date_key", date_key(ts))
    titles = titles_dim.agg(F.count(F.lit(1))).scalar()
    ratings = ratings_fact.agg(F.count(F.lit(1))).scalar()
    previous = sync_log.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    row = sync_log.sparkSession.range(1).select(
        (previous + 1).cast("long").alias("id"),
        F.lit("anime_catalogue_and_ratings").alias("entity"),
        ts.alias("last_synced_at"),
        F.lit(None).cast("long").alias("last_mal_id"),
        (titles + ratings).cast("long").alias("records_synced"),
        F.lit("SUCCESS").alias("status"),
        F.lit(None).cast("string").alias("error_message"),
    )
    return restamped, row


def dedupe_stats_snapshots(stats: DataFrame) -> DataFrame:
    """One row per title and day: the latest fetch, then more members, then more votes; rows still
    tied prefer known values (rank, popularity, score, favorites), so the choice is deterministic."""
    w = Window.partitionBy("mal_id", "snapshot_date").orderBy(
        F.col("fetched_at").desc(), F.col("members").desc_nulls_last(), F.col("scored_by").desc_nulls_last(),
        F.col("rank").desc_nulls_last(), F.col("popularity").desc_nulls_last(), F.col("score").desc_nulls_last(),
        F.col("favorites").desc_nulls_last(),
    )
    return stats.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def append_snapshot(snapshot: DataFrame, history_dir: str) -> None:
    """Add one day's snapshot to the history kept per ``snapshot_date``, replacing only the days
    present in ``snapshot``; writing the same day twice leaves one copy."""
    PartitionedHistory(snapshot.sparkSession, history_dir, "snapshot_date").write_partitions(snapshot)


def read_history(spark, history_dir: str) -> DataFrame | None:
    return PartitionedHistory(spark, history_dir, "snapshot_date").read()


STATS_COLUMNS = ["mal_id", "snapshot_date", "score", "scored_by", "rank", "popularity", "members", "favorites",
                 "fetched_at"]


def latest_snapshot_per_title(stats: DataFrame) -> DataFrame:
    w = Window.partitionBy("mal_id").orderBy(F.col("snapshot_date").desc())
    return stats.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def changed_titles(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming titles that are new, or whose rank or members differ (nulls compared as values)."""
    old = current.select("mal_id", F.col("rank").alias("old_rank"), F.col("members").alias("old_members"),
                         F.lit(True).alias("_known"))
    new = incoming.select("mal_id", F.col("rank").alias("new_rank"), F.col("members").alias("new_members"))
    j = new.join(old, "mal_id", "left")
    differs = ~F.col("old_rank").eqNullSafe(F.col("new_rank")) | ~F.col("old_members").eqNullSafe(F.col("new_members"))
    change = F.when(F.col("_known").isNull(), "new").when(differs, "changed")
    return j.select("mal_id", change.alias("change"), "old_rank", "new_rank", "old_members", "new_members").filter(
        F.col("change").isNotNull()
    )


TRACKED = ["score", "scored_by", "rank", "popularity", "members", "favorites"]


def scd2_history(snapshots: DataFrame, key: str = "mal_id", order: str = "snapshot_date",
                 tracked=TRACKED) -> DataFrame:
    """Type-2 history: a new version whenever a tracked value differs from the open version.

    Between versions nothing changes, so comparing each snapshot with the one before it is the
    same as comparing with the open version.
    """
    w = Window.partitionBy(key).orderBy(order)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    opened = snapshots.withColumn("_open", F.row_number().over(w).eqNullSafe(F.lit(1)) | changed)
    versions = opened.filter("_open").withColumn("version", F.row_number().over(w).cast("int"))
    nxt = F.lead(order).over(Window.partitionBy(key).orderBy("version"))
    return versions.select(
        key, "version", *tracked, F.col(order).alias("valid_from"), nxt.alias("valid_to")
    ).withColumn("is_current", F.col("valid_to").isNull())


def extend_keys(existing: DataFrame, candidates: DataFrame, key_col: str, *id_cols: str) -> DataFrame:
    """Existing ``(key, ids)`` rows unchanged, plus new ids numbered from the existing maximum + 1 in
    their own order. Null ids get no key."""
    known = existing.select(key_col, *id_cols).distinct()
    top = known.agg(F.coalesce(F.max(key_col), F.lit(0))).scalar()
    fresh = candidates.select(*id_cols).dropna().distinct().join(known, list(id_cols), "left_anti")
    numbered = rank_rows(fresh, list(id_cols), "_n", base=0)
    return known.unionByName(numbered.select((top + 1 + F.col("_n")).cast("long").alias(key_col), *id_cols))


def extend_user_keys(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """User keys extended by the hashes of new users."""
    return extend_keys(existing, candidates, "user_key", "mal_user_id_hash")
