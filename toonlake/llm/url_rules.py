"""URL rules by host and path, matched by hash prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toonlake.sources.tables import read_table

# Host and path of each rule for web pages, and what it does with a page.
PAGE_RULES = """
SELECT * FROM VALUES
  ('net', '/', 'block'),
  ('example.net', '/en/', 'allow'),
  ('example.com', '/de/', 'block'),
  ('org', '/fr/', 'allow')
AS rules(host, path, verdict)
"""
DEFAULT_VERDICT = "allow"
PREFIX_DIGITS = 8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def _path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ends(host: Column, counts: list[int]) -> Column:
    """The endings of a host that have as many labels as the hosts of some rules."""
    labels = F.size(F.split(host, r"\."))
    return F.array_compact(F.array(*[F.when(labels >= n, F.substring_index(host, ".", -n)) for n in counts]))


def _starts(path: Column, lengths: list[int]) -> Column:
    """The starts of a path that are as long as the paths of some rules."""
    fitting = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.char_length(path))
    return F.transform(fitting, lambda n: F.substring(path, F.lit(1), n))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to pages by the longest rule that fits their ``url``.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased; the path follows up to ``?``, ``#`` or the end. Both are empty for a null url or one
    without ``://``. Rules have ``host``, ``path`` and ``verdict``; one fits its host and all subdomains
    if the page's path starts with the rule's. Of rules that fit, the one with the longest text
    wins, of equally long ones the first in the alphabet. Pages that no rule fits have a null
    ``rule`` and the ``default`` verdict. Columns of pages that have one of the four names are
    replaced; repeated pages stay repeated.

    Each distinct pair of host and path is judged once, however many pages share it. Its host
    endings and path starts are hashed, joined with the rules on the first digits of the hash, and
    confirmed on the whole hash.
    """
    shape = rules.agg(
        F.sort_array(F.collect_set(F.size(F.split("host", r"\.")))).alias("labels"),
        F.sort_array(F.collect_set(F.char_length("path"))).alias("lengths"),
    ).first()
    rules = rules.select(F.concat("host", "path").alias("rule"), "verdict").withColumn("digest", F.sha2("rule", 256))
    pages = pages.withColumns({"host": _host(F.col("url")), "path": _path(F.col("url"))}).drop("rule", "verdict")
    places = pages.select("host", "path").where("host <> ''").distinct()
    expressions = (
        places.withColumn("ending", F.explode(_ends(F.col("host"), shape.labels)))
        .withColumn("start", F.explode(_starts(F.col("path"), shape.lengths)))
        .select("host", "path", F.sha2(F.concat("ending", "start"), 256).alias("found"))
    )
    first = F.substring("found", 1, PREFIX_DIGITS)
    rules = rules.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    judged = (
        expressions.withColumn("prefix", first)
        .join(rules, "prefix")
        .where("found = digest")
        .groupBy("host", "path")
        .agg(F.min(F.struct((-F.char_length("rule")).alias("length"), "rule", "verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return pages.join(judged, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def page_rules(spark: SparkSession) -> DataFrame:
    """The rules for web pages."""
    return spark.sql(PAGE_RULES)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of the whole table ``pages``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, page_rules(spark)).select("page_id", "host", "path", "rule", "verdict")
