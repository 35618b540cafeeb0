"""Jobs that land, clean, merge and stream data. Each writes under a fresh run folder on the
shared storage of the session (see :func:`toonlake.session.run_folder`) and returns a DataFrame
read back from what it wrote, or the rows it reports."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toonlake.operators import blend, cleaning, history, incremental, nested
from toonlake.operators.history import TitleHistory
from toonlake.plans.catalogue_jobs import warehouse
from toonlake.plans.warehouse import DEFAULT_AS_OF, EXPORTED_TABLES, Warehouse, build_warehouse
from toonlake.session import run_folder, stored
from toonlake.sources import api, export, seeds
from toonlake.sources.tables import read_table, stream_path
from toonlake.sources.versioned import KeyedTable, VersionedTable
from toonlake.streaming.ratings import silver_ratings, start_ratings_stream
from toonlake.streaming.titles import current_titles, start_titles_stream


def write_flattened(titles: DataFrame, silver_dir: str) -> DataFrame:
    """Publish new versions of the silver metadata, genre and studio datasets (replacing the
    earlier ones for readers) and return the metadata as written. Empty input is refused."""
    cleaning.require_rows(titles, "flatten_metadata")
    spark = titles.sparkSession
    VersionedTable(spark, f"{silver_dir}/anime_genres").publish(nested.explode_genres(titles))
    VersionedTable(spark, f"{silver_dir}/anime_studios").publish(nested.explode_studios(titles))
    metadata = VersionedTable(spark, f"{silver_dir}/anime_metadata")
    metadata.publish(nested.project_metadata(titles))
    return metadata.current()


def flatten_metadata(spark: SparkSession, folder: str, silver_dir: str | None = None) -> DataFrame:
    titles = read_table(spark, folder, "anime_titles")
    return write_flattened(titles, silver_dir or run_folder(spark, "silver"))


def write_clean_ratings(ratings: DataFrame, silver_dir: str) -> DataFrame:
    """Publish a new version of the silver ratings dataset and return it as written."""
    cleaning.require_rows(ratings, "clean_ratings")
    table = VersionedTable(ratings.sparkSession, f"{silver_dir}/anime_ratings")
    table.publish(cleaning.clean_ratings(ratings))
    return table.current()


def clean_ratings(spark: SparkSession, folder: str, silver_dir: str | None = None) -> DataFrame:
    return write_clean_ratings(read_table(spark, folder, "anime_ratings"), silver_dir or run_folder(spark, "silver"))


def read_api_payloads(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Title documents of the saved responses; unparseable bodies are written aside."""
    responses = read_table(spark, folder, "api_responses")
    api.unparseable_responses(responses).write.parquet(
        quarantine_dir or run_folder(spark, "api-quarantine")
    )
    return api.read_api_payloads(responses)


def normalize_api_records(spark: SparkSession, folder: str) -> DataFrame:
    return api.normalize_api_records(read_table(spark, folder, "api_responses"))


def upsert_titles_from_api(spark: SparkSession, folder: str, catalogue_root: str | None = None) -> DataFrame:
    """Merge the responses' records into the catalogue and publish it as a new version."""
    responses = read_table(spark, folder, "api_responses")
    merged = api.upsert_titles(read_table(spark, folder, "anime_titles"),
                               api.normalize_records(api.title_documents(responses)))
    table = VersionedTable(spark, catalogue_root or run_folder(spark, "catalogue"))
    table.publish(merged)
    return table.current()


def get_watermark(spark: SparkSession, folder: str, entity: str = "anime_metadata") -> DataFrame:
    return incremental.get_watermark(read_table(spark, folder, "sync_log"), entity)


def incremental_title_sync(spark: SparkSession, folder: str, root: str | None = None, entity: str = "anime_metadata",
                           max_titles: int = 50, batch_size: int = 10, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Land the next titles after the cursor and append their log rows (after the data)."""
    root = root or run_folder(spark, "sync")
    log = read_table(spark, folder, "sync_log")
    rows = incremental.incremental_title_sync(
        log, read_table(spark, folder, "anime_titles"), f"{root}/bronze/anime_metadata", entity, max_titles,
        batch_size, as_of,
    )
    rows.write.mode("append").parquet(f"{root}/sync_log_appended")
    return spark.read.parquet(f"{root}/sync_log_appended")


def load_seeds(spark: SparkSession, folder: str) -> DataFrame:
    return seeds.load_seeds(read_table(spark, folder, "genre_mapping"), read_table(spark, folder, "season_calendar"))


def export_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    w = warehouse(spark, folder)
    tables = {name: (lambda n=name: w.table(n)) for name in EXPORTED_TABLES}
    return export.export_csv(spark, tables, out_dir or run_folder(spark, "powerbi-export"))


def publish_merged_ratings(existing: DataFrame, incoming: DataFrame, root: str) -> DataFrame:
    """Merge incoming cleaned ratings into the fact kept under ``root``, and return it.

    The first merge stores ``existing``; later ones go on from what is stored, and rewrite only the
    groups of users who have new ratings. The long hash of a user follows from the id, so it is worked out
    whenever the fact is read, and neither stored nor moved.
    """
    fact = KeyedTable(existing.sparkSession, root, "raw_user_id")
    fact.start(existing.drop("user_key_hash"))
    batch = stored(incoming.drop("user_key_hash"), "incoming-ratings")
    fact.update(batch, lambda old, new: new if old is None else incremental.merge_by_key(
        old.drop("user_key_hash"), new, ["raw_user_id", "anime_id"]))
    rows = fact.read().drop("raw_user_id", "user_key_hash").columns
    return fact.read().select("raw_user_id", cleaning.user_hash(F.col("raw_user_id")).alias("user_key_hash"), *rows)


def refresh_snapshot_audit(spark: SparkSession, folder: str, root: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Restamp the stats fact with the run date and append one audit row to the log."""
    root = root or run_folder(spark, "audit")
    w = warehouse(spark, folder, as_of)
    restamped, row = incremental.refresh_snapshot_audit(
        read_table(spark, folder, "sync_log"), w.titles, w.known_ratings, w.fact_anime_stats, as_of
    )
    VersionedTable(spark, f"{root}/fact_anime_stats").publish(restamped)
    row.write.mode("append").parquet(f"{root}/sync_log_appended")
    return spark.read.parquet(f"{root}/sync_log_appended")


def dedupe_stats_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.dedupe_stats_snapshots(read_table(spark, folder, "stats_snapshots"))


def changed_titles(spark: SparkSession, folder: str) -> DataFrame:
    stats = incremental.dedupe_stats_snapshots(read_table(spark, folder, "stats_snapshots"))
    return incremental.changed_titles(read_table(spark, folder, "anime_titles"),
                                      incremental.latest_snapshot_per_title(stats))


def scd2_titles(spark: SparkSession, folder: str) -> DataFrame:
    stats = incremental.dedupe_stats_snapshots(read_table(spark, folder, "stats_snapshots"))
    return incremental.scd2_history(stats)


def load_both_sources(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Blend the export and the fetched records into one catalogue, and build and check the warehouse from it.

    Under ``root``: both sources unchanged (``bronze``), response bodies that do not parse (``quarantine``), the
    cleaned ratings and the catalogue (``silver``), and the warehouse with its quality report. Returns the catalogue.
    """
    root = root or run_folder(spark, "both-sources")
    for name in ("title_sheet", "api_responses"):
        read_table(spark, folder, name).write.parquet(f"{root}/bronze/{name}")
    sheet, responses = (spark.read.parquet(f"{root}/bronze/{name}") for name in ("title_sheet", "api_responses"))
    api.unparseable_responses(responses).write.parquet(f"{root}/quarantine")
    write_clean_ratings(read_table(spark, folder, "anime_ratings"), f"{root}/silver")
    blend.blend_sources(sheet, responses).write.parquet(f"{root}/silver/titles")
    titles = spark.read.parquet(f"{root}/silver/titles")
    tables = Warehouse(titles, read_table(spark, folder, "anime_ratings"), read_table(spark, folder, "genre_mapping"),
                       seasons=read_table(spark, folder, "season_calendar"))
    build_warehouse(tables, f"{root}/warehouse")
    return blend.blended_catalogue(titles)


def title_dimension_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bring the stored title history under ``root`` up to date with the saved responses, and return it."""
    table = TitleHistory(spark, root or run_folder(spark, "title-history"))
    table.start(read_table(spark, folder, "anime_titles"))
    table.extend(read_table(spark, folder, "api_responses"))
    return table.read()


def ratings_with_title_version(spark: SparkSession, folder: str) -> DataFrame:
    """Every current rating with the title's status and score at the time it was given."""
    return history.ratings_with_title_version(read_table(spark, folder, "anime_ratings"), title_dimension_history(spark, folder))


def _await(query) -> None:
    """Wait until a stream has caught up, however long that takes."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_clean_ratings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the ratings stream over the feed until it has caught up; return the silver table."""
    root = root or run_folder(spark, "ratings-stream")
    schema = read_table(spark, folder, "anime_ratings").schema
    _await(start_ratings_stream(spark, stream_path(folder, "anime_ratings"), schema, f"{root}/silver", f"{root}/checkpoint"))
    return silver_ratings(spark, f"{root}/silver")


def stream_refresh_titles(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the catalogue stream over the saved responses until caught up; return the catalogue."""
    root = root or run_folder(spark, "titles-stream")
    responses = read_table(spark, folder, "api_responses")
    _await(start_titles_stream(spark, stream_path(folder, "api_responses"), responses.schema,
                               read_table(spark, folder, "anime_titles"), root))
    return current_titles(spark, root)
