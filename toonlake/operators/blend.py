"""One catalogue from two sources: the flat export and the records fetched from the API."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toonlake.operators.nested import entity_names, parse_entity_list
from toonlake.sources.api import RECORD_COLUMNS, latest_records, normalize_records, title_documents, upsert_titles

_LISTS = ("genres", "studios", "producers")
_ENTITIES = "array<struct<mal_id:int,name:string,type:string>>"
_DOCUMENT = "struct<season:string,year:int,title_japanese:string,duration:string," + ",".join(f"{n}:{_ENTITIES}" for n in _LISTS) + ">"


def one_row_per_title(sheet: DataFrame) -> DataFrame:
    """The export's row with most members for each title; ties go to the least values, column by column, nulls last."""
    others = [F.col(c).asc_nulls_last() for c in sheet.columns if c not in ("mal_id", "members")]
    order = Window.partitionBy("mal_id").orderBy(F.col("members").desc_nulls_last(), *others)
    return sheet.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")


def blend_sources(sheet: DataFrame, responses: DataFrame) -> DataFrame:
    """Every title of either source, with its nested lists, in the form of title documents, and its ``origin``.

    Titles of the export keep its values but for the volatile statistics, which the last record fetched refreshes;
    titles that only the API has are taken from that record whole. Genres and studios come from the export's text
    where it has the title, even if that holds none. What the export lacks, such as the season, comes from the
    record's document. ``origin`` is ``bulk``, ``api`` or ``both``.
    """
    dump = one_row_per_title(sheet)
    records = latest_records(normalize_records(title_documents(responses), keep=("doc",)))
    merged = upsert_titles(dump, records)
    parsed = [F.coalesce(parse_entity_list(F.col(n)), F.array()).alias(f"_{n}") for n in ("genres", "studios")]
    listed = dump.select("mal_id", F.struct(*parsed).alias("_dump"))
    documents = records.select("mal_id", F.from_json("doc", _DOCUMENT).alias("_doc"))
    both = merged.join(listed, "mal_id", "left").join(documents, "mal_id", "left")

    def entities(name: str):
        of_document = F.coalesce(F.col(f"_doc.{name}"), F.array().cast(_ENTITIES))
        if name == "producers":
            return of_document
        of_dump = F.transform(
            f"_dump._{name}", lambda e: F.struct(e["mal_id"].alias("mal_id"), e["name"].alias("name"), F.lit(None).cast("string").alias("type"))
        )
        return F.when(F.col("_dump").isNotNull(), of_dump).otherwise(of_document)

    origin = F.when(F.col("_dump").isNull(), "api").when(F.col("_doc").isNull(), "bulk").otherwise("both")
    return both.select(
        *RECORD_COLUMNS, origin.alias("origin"), *[F.col(f"_doc.{c}").alias(c) for c in ("season", "year", "title_japanese", "duration")],
        *[entities(n).alias(n) for n in _LISTS],
    )


def blended_catalogue(blended: DataFrame) -> DataFrame:
    """The flat form of :func:`blend_sources`, with the names of genres and studios in list order."""
    return blended.select(
        "mal_id", "origin", *RECORD_COLUMNS[1:], "season", "year",
        entity_names("genres").alias("genres"), entity_names("studios").alias("studios"),
    )
