"""Exports of warehouse tables for BI tools: header CSV files and copies to a SQL database."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Header and RFC 4180 quoting, with spaces at either end of a value kept.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def flatten_for_csv(df: DataFrame) -> DataFrame:
    """Nested columns (arrays, structs, maps) become JSON text; CSV holds scalars only."""
    nested = (T.ArrayType, T.StructType, T.MapType)
    return df.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name)
        for f in df.schema.fields
    ])


def write_csv(df: DataFrame, path: str) -> int:
    """Write a header CSV with RFC 4180 quoting and return the rows written (counted on the
    written files, so the figure is what a reader sees)."""
    flatten_for_csv(df).write.options(**CSV_OPTIONS).csv(path)
    spark = df.sparkSession
    return spark.read.options(**CSV_OPTIONS).option("multiLine", True).csv(path).count()


def export_csv(spark: SparkSession, tables: dict[str, object], out_dir: str) -> DataFrame:
    """Export each table (a DataFrame, or a callable building one) under its own name into
    ``out_dir``, which must be new.

    A table that fails to build or write is reported with ``ok = false``; the rest still run.
    """
    results = []
    for name, source in tables.items():
        try:
            df = source() if callable(source) else source
            results.append((name, write_csv(df, f"{out_dir.rstrip('/')}/{name}"), True))
        except Exception:
            logging.getLogger(__name__).exception("table %s was not exported", name)
            results.append((name, None, False))
    return spark.createDataFrame(results, "table_name string, rows_written long, ok boolean")


def copy_tables_jdbc(spark: SparkSession, tables: dict[str, object], url: str,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Replace each target table in the database at ``url`` with the source rows and report
    counts; a failing table is reported and the rest continue."""
    results = []
    for name, source in tables.items():
        try:
            df = source() if callable(source) else source
            df.write.mode("overwrite").jdbc(url, name, properties=properties or {})
            copied = spark.read.jdbc(url, name, properties=properties or {}).count()
            results.append((name, copied, True))
        except Exception:
            logging.getLogger(__name__).exception("table %s was not exported", name)
            results.append((name, None, False))
    return spark.createDataFrame(results, "table_name string, rows_copied long, ok boolean")
