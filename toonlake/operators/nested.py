"""Nested title documents: flattening, list parsing and list encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scalar columns of a title document, in silver order (mal_id becomes anime_id).
METADATA_COLUMNS = [
    "title", "title_english", "title_japanese", "type", "source", "episodes", "duration", "status",
    "score", "scored_by", "rank", "popularity", "members", "favorites", "synopsis", "season", "year",
]

ENTITY_LIST_SCHEMA = "array<struct<mal_id:int,name:string>>"


def project_metadata(titles: DataFrame) -> DataFrame:
    """The scalar columns of each title; ``mal_id`` becomes ``anime_id``. No dedupe."""
    return titles.select(F.col("mal_id").alias("anime_id"), *METADATA_COLUMNS)


def _explode_entities(titles: DataFrame, list_col: str) -> DataFrame:
    return titles.select(F.col("mal_id").alias("anime_id"), F.explode(list_col).alias("_e"))


def explode_genres(titles: DataFrame) -> DataFrame:
    """One row per genre element; null or empty lists give none, repeats stay."""
    return _explode_entities(titles, "genres").select(
        "anime_id",
        F.col("_e.mal_id").alias("genre_id"),
        F.col("_e.name").alias("genre_name"),
        F.col("_e.type").alias("genre_type"),
    )


def explode_companies(titles: DataFrame, list_col: str, role: str) -> DataFrame:
    """One bridge row per studio or producer element, with a constant role."""
    return _explode_entities(titles, list_col).select(
        "anime_id",
        F.col("_e.mal_id").alias("studio_id"),
        F.col("_e.name").alias("studio_name"),
        F.lit(role).alias("role"),
    )


def explode_studios(titles: DataFrame) -> DataFrame:
    return explode_companies(titles, "studios", "studio")


def explode_producers(titles: DataFrame) -> DataFrame:
    return explode_companies(titles, "producers", "producer")


# An escape counts unless its backslash is itself escaped.
_ESCAPED = r"(?<=(?<!\\)(?:\\\\){0,9})\\"


def _long_escapes(text: Column) -> Column:
    """Eight-digit escapes replaced: by a four-digit one where that holds the character, else by the character."""
    text = F.regexp_replace(text, _ESCAPED + "U0000([0-9a-fA-F]{4})", r"\\u$1")
    codes = F.regexp_extract_all(text, F.lit(_ESCAPED + "U([0-9a-fA-F]{8})"), 1)
    between = F.split(text, _ESCAPED + "U[0-9a-fA-F]{8}")
    joined = F.zip_with(between, codes, lambda part, code: F.concat(part, F.coalesce(F.decode(F.unhex(code), "UTF-32"), F.lit(""))))
    return F.when(F.size(codes) > 0, F.array_join(joined, "")).otherwise(text)


def parse_entity_list(text: Column) -> Column:
    """Parse a list of ``{mal_id, name}`` objects written as JSON or as a Python literal.

    Single quotes, ``\\xNN`` and ``\\UNNNNNNNN`` escapes are accepted, and ``None``, ``True`` and ``False`` as the value of any
    key. A cell that does not start with ``[``, does not parse or goes on after the list gives null, so it contributes no rows.
    """
    as_json = text
    for python, json in (("None", "null"), ("True", "true"), ("False", "false")):
        as_json = F.regexp_replace(as_json, rf"(?<=['\"]\s{{0,8}}:\s{{0,8}}){python}(?=\s*[,}}])", json)
    as_json = F.regexp_replace(as_json, _ESCAPED + "x([0-9a-fA-F]{2})", r"\\u00$1")
    # The value behind the list is found only if the list ends where the cell does.
    parsed = F.from_json(
        F.concat(F.lit('{"list":'), _long_escapes(as_json), F.lit(',"end":1}')),
        f"struct<list:{ENTITY_LIST_SCHEMA},end:int>",
        {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true", "mode": "PERMISSIVE"},
    )
    return F.when(text.startswith("[") & (parsed["end"] == 1), parsed["list"])


def parse_entity_bridge(sheet: DataFrame, text_col: str, id_name: str, name_name: str, flag_name: str) -> DataFrame:
    """Rows of (title, entity) from a text list column, the first listed entity flagged."""
    return sheet.select(
        F.col("mal_id").alias("anime_id"), F.posexplode(parse_entity_list(F.col(text_col))).alias("_pos", "_e")
    ).select(
        "anime_id",
        F.col("_e.mal_id").alias(id_name),
        F.col("_e.name").alias(name_name),
        (F.col("_pos") == 0).alias(flag_name),
    )


def parse_genre_bridge(sheet: DataFrame) -> DataFrame:
    return parse_entity_bridge(sheet, "genres", "genre_id", "genre_name", "is_primary_genre")


def parse_studio_bridge(sheet: DataFrame) -> DataFrame:
    return parse_entity_bridge(sheet, "studios", "studio_id", "studio_name", "is_primary_studio")


def encode_list(list_col: str) -> Column:
    """Compact JSON text of a list, each element cut to ``{mal_id, name}``; null lists give ``[]``."""
    trimmed = F.transform(
        F.coalesce(F.col(list_col), F.array()), lambda e: F.struct(e["mal_id"].alias("mal_id"), e["name"].alias("name"))
    )
    return F.to_json(trimmed, {"ignoreNullFields": "false"})


def encode_entity_lists(titles: DataFrame) -> DataFrame:
    return titles.select(
        "mal_id", encode_list("genres").alias("genres_json"), encode_list("studios").alias("studios_json")
    )


def entity_names(list_col: str) -> Column:
    """The names of a list's elements, in list order."""
    return F.transform(F.coalesce(F.col(list_col), F.array()), lambda e: e["name"])
