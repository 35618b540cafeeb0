"""Tables published as immutable versions on shared storage.

Parquet cannot be rewritten while it is being read, and a job must never delete what it did not
create in the same run. So every version is written once into a folder of its own, named with a
random suffix, and becomes current only when a row naming it is appended to the table's
``_versions`` log. Readers take the highest logged version. A logged version is never written
again, which makes replays (a rerun, a restarted stream batch) harmless; a write that failed
before logging leaves an unreferenced folder and nothing else.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _read_log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _log(spark: SparkSession, log_path: str, **values) -> None:
    cols = [F.lit(v).alias(k) for k, v in values.items()] + [F.current_timestamp().alias("published_at")]
    spark.range(1).select(*cols).write.mode("append").parquet(log_path)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_versions"

    def latest_version(self) -> int | None:
        log = _read_log(self.spark, self.log_path)
        return None if log is None else log.agg(F.max("version")).first()[0]

    def has_version(self, version: int) -> bool:
        log = _read_log(self.spark, self.log_path)
        return log is not None and not log.filter(F.col("version") == version).isEmpty()

    def current(self) -> DataFrame | None:
        log = _read_log(self.spark, self.log_path)
        if log is None:
            return None
        row = log.orderBy(F.col("version").desc(), F.col("published_at").desc()).select("path").first()
        return None if row is None else self.spark.read.parquet(row.path)

    def publish(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as ``version`` (default: next) and log it; a logged version is skipped."""
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        elif self.has_version(version):
            return version
        path = f"{self.root}/version={version}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        _log(self.spark, self.log_path, version=int(version), path=path)
        return version


class PartitionedHistory:
    """A history table whose ``key`` partitions (e.g. days) are replaced one at a time.

    Writing a partition stores it in a new folder and logs it; readers take the latest logged
    folder of each partition, so rewriting a day replaces it without deleting anything and a
    repeated write of the same day never doubles its rows.
    """

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.log_path = f"{self.root}/_partitions"

    def write_partitions(self, df: DataFrame, tag: int | None = None) -> None:
        """Replace every partition present in ``df``, in one write job.

        The rows go into a new folder split by a copy of the key (so the files keep the key
        column itself); each partition folder is then logged, with ``tag`` (e.g. a stream batch
        id) when given.
        """
        folder = f"{self.root}/parts/{uuid.uuid4().hex[:12]}"
        # A partition's rows go to few files; Spark splits large partitions by size.
        rows = df.withColumn("_part", F.col(self.key).cast("string")).hint("rebalance", "_part")
        rows.write.partitionBy("_part").parquet(folder)
        written = self.spark.read.parquet(folder).select("_part").distinct()
        rows = written.select(
            F.col("_part").alias("value"), F.concat(F.lit(f"{folder}/_part="), F.col("_part")).alias("path"),
            F.lit(tag).cast("long").alias("tag"), F.current_timestamp().alias("published_at"),
        )
        rows.write.mode("append").parquet(self.log_path)

    def has_tag(self, tag: int) -> bool:
        log = _read_log(self.spark, self.log_path)
        return log is not None and not log.filter(F.col("tag") == tag).isEmpty()

    def _latest_paths(self, values: list[str] | None = None) -> list[str]:
        log = _read_log(self.spark, self.log_path)
        if log is None:
            return []
        if values is not None:
            log = log.filter(F.col("value").isin(values))
        w = Window.partitionBy("value").orderBy(F.col("published_at").desc(), F.col("path").desc())
        latest = log.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select("path")
        return [r.path for r in latest.collect()]

    def read(self, values: list[str] | None = None) -> DataFrame | None:
        """The latest copy of every partition (or of the given partition values)."""
        paths = self._latest_paths(values)
        return self.spark.read.parquet(*paths) if paths else None


class KeyedTable:
    """A table that is changed a few keys at a time: an update rewrites only the groups its keys fall in.

    Rows are kept in ``buckets`` groups by a hash of ``key``. What an update writes counts once it is
    logged, so one that fails half-way changes nothing, and the files of all other groups stay as they are.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 16):
        self.groups = PartitionedHistory(spark, root, "_bucket")
        self.bucket = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(buckets)).cast("int")

    def read(self) -> DataFrame | None:
        """All rows; null if nothing was ever written."""
        rows = self.groups.read()
        return None if rows is None else rows.drop("_bucket")

    def start(self, rows: DataFrame) -> None:
        """Store the first rows; a table that has some is left as it is."""
        if self.groups.read() is None:
            self.groups.write_partitions(rows.withColumn("_bucket", self.bucket))

    def update(self, incoming: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame], tag: int | None = None) -> None:
        """Replace the groups of ``incoming`` by ``merge(their rows so far, incoming)``; a ``tag`` is applied once."""
        if tag is not None and self.groups.has_tag(tag):
            return
        touched = [str(row[0]) for row in incoming.select(self.bucket).distinct().collect()]
        if touched:
            old = self.groups.read(touched)
            merged = merge(None if old is None else old.drop("_bucket"), incoming)
            self.groups.write_partitions(merged.withColumn("_bucket", self.bucket), tag)
