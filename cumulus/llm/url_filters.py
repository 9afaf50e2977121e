"""Judge URLs by rules on host suffixes and path prefixes.

Each URL is expanded into the expressions that a rule could name: its host and
every parent domain, joined with the beginnings of its path that are as long as
some rule's path. Expressions meet rules in an equi-join on a short hash prefix;
the full digest confirms each hit, and the longest rule wins.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT_HASH_DIGITS = 8
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The host with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def _host_suffixes(host: Column) -> Column:
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` is a table (host, path, verdict). A rule fits its host and all
    subdomains if the path starts with the rule's path. The longest rule wins;
    among equals the one with the longer path, then ``block``. URLs that no rule
    fits get ``default`` and a NULL rule. NULL, empty and odd URLs have an empty
    host, which no rule names. Columns of the pages with these four names are
    replaced. Equal hosts and paths are judged once.
    """
    parts = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    expression = F.concat("host", "path")
    listed = rules.where("host != ''").select(
        F.sha2(expression, 256).alias("rule_digest"), expression.alias("rule"), "verdict",
        F.length(expression).alias("rule_length"), F.length("path").alias("path_length"))
    listed = listed.withColumn("short", F.substring("rule_digest", 1, SHORT_HASH_DIGITS)).distinct()
    lengths = sorted(row[0] for row in rules.select(F.length("path")).distinct().collect() if row[0] is not None)

    beginnings = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    expanded = parts.where("host != ''").select("host", "path").distinct().select(
        "host", "path", F.explode(_host_suffixes(F.col("host"))).alias("suffix")
    ).select("host", "path", F.explode(F.transform(
        beginnings, lambda n: F.struct(
            n.alias("length"), F.sha2(F.concat("suffix", F.substring(F.col("path"), F.lit(1), n)), 256).alias("digest"))
    )).alias("at")).select("host", "path", "at.*")
    best = F.max(F.struct("rule_length", "path_length", "verdict", "rule")).alias("best")
    hits = (
        expanded.withColumn("short", F.substring("digest", 1, SHORT_HASH_DIGITS)).join(listed, "short")
        .where((F.col("digest") == F.col("rule_digest")) & (F.col("length") == F.col("path_length")))
        .groupBy("host", "path").agg(best))
    return parts.join(hits, ["host", "path"], "left").select(
        *[parts[c] for c in parts.columns if c not in ("host", "path")], "host", "path",
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
