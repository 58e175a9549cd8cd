"""Allow and block rules over page addresses, found by their rarest token.

A rule is a regular expression over ``host`` + ``path`` with literal tokens
that every matching address contains.  Each rule is indexed under the one of
its tokens that the fewest addresses hold.  An address looks up its own tokens
in that index, and only the rules found there run their expression.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from suiro.sources.tables import scan

TOKEN = "[^a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` must match a part of ``host`` + ``path``; ``tokens`` are the literal tokens it needs."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for ``host`` and all its subdomains, where the address's path starts with ``path``.

    The last token of ``path`` may go on in the address, so it isn't indexed
    unless a delimiter ends it.
    """
    whole = path if re.search(r"[^A-Za-z0-9]$", path) else re.sub(r"[A-Za-z0-9]+$", "", path)
    tokens = re.split(TOKEN, f"{host}/{whole}".lower())
    pattern = rf"^([^/]*\.)?{re.escape(host.lower())}{re.escape(path)}"
    return Rule(host + path, verdict, pattern, tuple(sorted({t for t in tokens if t})))


SITE_RULES = (
    site_rule("com", "/", "allow"),
    site_rule("example.com", "/en/", "block"),
    site_rule("www.example.com", "/en/", "allow"),
    site_rule("net", "/es/", "block"),
    site_rule("net", "/fr/", "block"),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(
    pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` (its name) and ``verdict`` per address.

    Of several matching rules the one with the longest name wins, then the
    earlier one.  An address without a match has a null rule and the verdict
    ``default``; so has a null one or one without ``://``, whose host and path
    are empty.  Rows repeated with the same identifier and address come back
    once.  ``rules`` must not be empty and each rule needs a token.
    """
    if not rules or not all(rule.tokens for rule in rules):
        raise ValueError("every rule needs a literal token to be found by")
    spark = pages.sparkSession
    parts = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    parts = parts.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    words = F.array_distinct(F.split(F.lower(F.concat("host", "path")), TOKEN))
    tokens = parts.select("id", "url", F.explode(words).alias("token"))
    needed = sorted({token for rule in rules for token in rule.tokens})
    counts = dict(tokens.where(F.col("token").isin(needed)).groupBy("token").count().collect())  # one row per rule token
    index = spark.createDataFrame(
        [
            (min(rule.tokens, key=lambda t: (counts.get(t, 0), t)), rule.pattern, len(rule.name) * len(rules) + len(rules) - 1 - i)
            for i, rule in enumerate(rules)
        ],
        "token string, pattern string, weight bigint",
    )
    fits = F.expr("concat(host, path) rlike pattern")
    found = (
        parts.withColumn("token", F.explode(words))
        .join(index, "token", "left")
        .groupBy("id", "url", "host", "path")
        .agg(F.max(F.when(fits, F.col("weight"))).alias("weight"))
    )
    chosen = len(rules) - 1 - F.pmod("weight", F.lit(len(rules))).cast("int")
    named = [F.array(*(F.lit(value) for value in values)) for values in ([r.name for r in rules], [r.verdict for r in rules])]
    return found.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.get(named[0], chosen).alias("rule"),
        F.coalesce(F.get(named[1], chosen), F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for the address of every stored page."""
    return judge(scan(spark, root, "pages", ["page_id", "url"]), SITE_RULES)
