"""Judge URLs by allow and block rules on hosts and paths.

A rule such as ``example.org/es/`` fits its host and all subdomains when the
URL's path starts with the rule's path.  The longest fitting rule wins.

Every URL is expanded into host-suffix and path-prefix expressions.  They meet
the rules in an equi-join on a short digest prefix, which keeps the join key
narrow however long the rules are; the full digests then confirm each meeting.
Rules may number in the millions: Spark broadcasts them only when they are
small, and joins by shuffle otherwise.

URLs that are null or hold no ``://`` have an empty host and path and fit no
rule.  URLs without a fitting rule get the default verdict.  Every input row
gives one row; repeated URLs are judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_DIGEST_PREFIX = 8


def default_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def url_host(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``, in
    lower case (A to Z only)."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _host_suffixes(host: Column, depths: list[int]) -> Column:
    """The last labels of the host, in each of the given numbers; shorter hosts give themselves."""
    return F.array_distinct(F.array(*(F.substring_index(host, ".", -n) for n in depths)).cast("array<string>"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule (null if none fits) and verdict.

    ``rules`` has the columns host, path and verdict.  If a rule is listed with
    both verdicts, ``block`` holds.  Of two equally long rules that fit, the one
    with the longer host wins.
    """
    rule = F.concat("host", "path")
    known = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
        .groupBy(rule.alias("rule"), F.length("path").alias("n"), F.size(F.split("host", r"\.", -1)).alias("labels"))
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("digest", F.sha2("rule", 256))
    )
    # Path lengths that occur in the rules: at most as many as a URL has characters.
    lengths = sorted(row.n for row in known.select("n").distinct().collect())
    # Likewise for hosts: however long a URL's host is, only its last labels can meet a rule.
    depths = sorted(row.labels for row in known.select("labels").distinct().collect())

    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    seen = parts.where(F.col("host") != "").select("host", "path").distinct()
    prefixes = F.transform(
        F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    expressions = (
        seen.select("host", "path", F.explode(_host_suffixes(F.col("host"), depths)).alias("suffix"))
        .select("host", "path", "suffix", F.explode(prefixes).alias("prefix"))
        .select("host", "path", F.sha2(F.concat("suffix", "prefix"), 256).alias("full"))
        .withColumn("short", F.substring("full", 1, _DIGEST_PREFIX))
    )
    known = known.withColumn("short", F.substring("digest", 1, _DIGEST_PREFIX))
    best = (
        expressions.join(known, "short")
        .where(F.col("full") == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "labels")).alias("best"))
    )
    return parts.join(best, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
