"""Allowing and blocking web pages by rules on their addresses.

Every rule is a regular expression with some literal tokens that a matching address must contain. A rule is
filed under the token that the fewest addresses have. The tokens of an address fetch the rules filed under
them, and only those regular expressions run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.raw import read_table

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """A verdict for addresses (host and path, joined) that match ``pattern``; ``name`` is null for word rules."""

    verdict: str
    name: str | None
    pattern: str
    tokens: tuple[str, ...]


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with all its subdomains, and the paths that start as the one in ``site``."""
    host, slash, path = site.partition("/")
    # The last token of a path may go on in the address, unless the rule ends it.
    tokens = re.findall(r"[a-z0-9]+(?![a-z0-9]|$)", site.lower())
    return Rule(verdict, site, rf"^([^/]*\.)?{re.escape(host.lower())}{re.escape(slash + path)}", tuple(tokens))


def word_rule(word: str) -> Rule:
    """Block addresses with ``word`` between other characters than letters and digits."""
    return Rule(BLOCK, None, rf"(?i)(^|[^a-z0-9]){re.escape(word)}([^a-z0-9]|$)", (word,))


SITE_RULES = [site_rule(BLOCK, "net/"), site_rule(ALLOW, "example.net/en/"), site_rule(BLOCK, "example.com/de/"),
              site_rule(ALLOW, "org/fr/")]
# Words of addresses that lead to pages without text worth keeping.
WORD_RULES = [word_rule(word) for word in ("casino", "porn", "torrent", "viagra", "xxx")]


def _host(url: Column) -> Column:
    return F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _path(url: Column) -> Column:
    return F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id``, ``url``).

    Of the site rules that fit, the longest decides. Other addresses are blocked if a word rule fits, and
    allowed if none does. Addresses that are null or have no ``://`` have an empty host and path and are
    allowed. Repeated rows are judged alike; other columns are ignored.
    """
    spark = pages.sparkSession
    parts = pages.select("page_id", F.coalesce(_host(F.col("url")), F.lit("")).alias("host"),
                         F.coalesce(_path(F.col("url")), F.lit("")).alias("path"))
    address = F.concat("host", "path")
    tokens = parts.select("host", "path", F.explode(F.array_distinct(F.split(F.lower(address), "[^a-z0-9]+"))).alias("token"))

    names = spark.createDataFrame([(number, token) for number, rule in enumerate(rules) for token in rule.tokens],
                                  "number int, token string")
    # The rules are a list in memory, so tables made from them are small enough to broadcast.
    counts = (tokens.join(F.broadcast(names.select("token").distinct()), "token").groupBy("token").agg(F.count("*").alias("uses")))
    filed = (names.join(counts, "token", "left").groupBy("number")
             .agg(F.min_by("token", F.struct(F.coalesce("uses", F.lit(0)), "token")).alias("token")))
    known = spark.createDataFrame([(number, rule.verdict, rule.name, rule.pattern) for number, rule in enumerate(rules)],
                                  "number int, verdict string, rule string, pattern string")
    fitting = (tokens.join(F.broadcast(filed.join(known, "number")), "token").where(F.regexp_like(address, F.col("pattern")))
               .groupBy(F.col("host").alias("judged_host"), F.col("path").alias("judged_path"))
               .agg(F.max(F.struct(F.coalesce(F.length("rule"), F.lit(0)), "rule", "verdict")).alias("best")))
    return (parts.join(fitting, (F.col("host") == F.col("judged_host")) & (F.col("path") == F.col("judged_path")), "left")
            .select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(ALLOW)).alias("verdict")))


def run_url_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts on all web pages."""
    return judge_urls(read_table(spark, source_dir, "pages"), SITE_RULES + WORD_RULES)
