"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host and the start of a path; it covers the host, all its subdomains, and
every path that starts so. Each URL is expanded into the host endings and path beginnings
that some rule could name. Expressions meet rules in an equi-join on a short prefix of
their SHA-256 digest, full digests confirm the match, and the most specific rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case.

    Empty for a null URL or one without ``://``.
    """
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``<id>, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``host, path, verdict``. Among the rules that fit, the longest host and
    path together win; of equally long ones, the longer host; a rule given twice with both
    verdicts blocks. ``rule`` is the winner's host and path, null where none fits; such URLs
    are allowed. Rules with a null field are passed over; other columns of either table,
    whatever their names, play no part. Ids must be unique.
    """
    clean = rules.select("host", "path", "verdict").dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    # How many labels a rule's host has and how long its path is: only these expressions of
    # a URL can match. There are few such pairs, however many rules there are.
    shapes = clean.select(F.size(F.split("host", r"\.")), F.length("path")).distinct().collect()
    urls = pages.select(F.col(id_column), host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path"))

    labels = F.size(F.split("host", r"\."))
    expressions = [
        F.when(
            (labels >= n) & (F.length("path") >= m),
            F.struct(F.substring_index("host", ".", -n).alias("host"), F.substring("path", 1, m).alias("path")),
        )
        for n, m in shapes
    ]
    if not expressions:
        return urls.select(id_column, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(ALLOW).alias("verdict"))
    expanded = (
        urls.select(id_column, F.explode(F.array_compact(F.array(*expressions))).alias("at"))
        .withColumn("digest", _digest(F.col("at.host"), F.col("at.path")))
        .withColumn("short", F.substring("digest", 1, 8))
    )
    digest = _digest(F.col("host"), F.col("path"))
    hashed = clean.select(
        F.substring(digest, 1, 8).alias("short"),
        digest.alias("rule_digest"),
        F.struct(
            (F.length("host") + F.length("path")).alias("size"),
            F.length("host").alias("host_size"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        ).alias("found"),
    )
    winners = (
        expanded.join(hashed, "short")
        .filter(F.col("digest") == F.col("rule_digest"))
        .groupBy(id_column)
        .agg(F.max("found").alias("found"))
    )
    return urls.join(winners, id_column, "left").select(
        id_column,
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(ALLOW)).alias("verdict"),
    )
