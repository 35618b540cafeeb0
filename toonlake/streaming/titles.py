"""The catalogue kept current from saved API responses read as a stream.

Each micro-batch is unwrapped and normalised; unparseable bodies are set aside by response id.
The last record per title so far (by fetch time, response id, item position) is kept in a table
keyed by title, and the catalogue is the upsert of those records into the starting catalogue. A
batch rewrites only the groups of titles it has records of, and is applied once, so a replay after a
restart is harmless.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from toonlake.session import checkpointed
from toonlake.sources.api import latest_records, normalize_records, title_documents, unparseable_responses, upsert_titles
from toonlake.sources.versioned import KeyedTable


def _catalogue(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/catalogue", "mal_id")


def current_titles(spark: SparkSession, root: str) -> DataFrame | None:
    """The catalogue as of the last batch of the stream that writes under ``root``."""
    return _catalogue(spark, root).read()


def start_titles_stream(spark: SparkSession, responses_dir: str, schema, catalogue: DataFrame, root: str,
                        file_glob: str = "*.parquet", max_files_per_trigger: int = 256, available_now: bool = True):
    """Start the stream; the latest records live under ``root/records``, the catalogue under
    ``root/catalogue`` and set-aside bodies under ``root/quarantine``."""
    records, published = KeyedTable(spark, f"{root}/records", "mal_id"), _catalogue(spark, root)
    feed = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).option("pathGlobFilter", file_glob).parquet(responses_dir)
    no_records = normalize_records(title_documents(spark.createDataFrame([], schema)))
    published.start(upsert_titles(catalogue, no_records))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if published.groups.has_tag(batch_id):
            return
        # a replayed batch may set its bodies aside twice; readers take distinct response ids
        unparseable_responses(batch).write.parquet(f"{root}/quarantine/batch_id={batch_id}/{uuid.uuid4().hex[:12]}")
        fresh = checkpointed(latest_records(normalize_records(title_documents(batch))))
        records.update(fresh, lambda old, new: new if old is None else latest_records(old.unionByName(new)), batch_id)
        latest = records.read()
        if latest is not None:
            # Only titles of this batch can have changed; the starting catalogue still says which titles are new.
            own = latest.join(fresh.select("mal_id"), "mal_id", "left_semi")
            known = catalogue.join(fresh.select("mal_id"), "mal_id", "left_semi")
            published.update(upsert_titles(known, own), _replace_titles, batch_id)

    writer = feed.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(merge_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _replace_titles(old: DataFrame | None, new: DataFrame) -> DataFrame:
    return new if old is None else old.join(new.select("mal_id"), "mal_id", "left_anti").unionByName(new)
