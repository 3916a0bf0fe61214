"""URL filters: rules indexed by their rarest literal word.

A rule is a pattern over host and path in which ``*`` stands for anything, such
as ``example.net/en/`` or ``casino-*/``.  It starts at the host or at one of its
subdomains and may end anywhere in the path.  Words of a pattern that no ``*``
touches must occur in every URL that it fits.  Of these, the rule is filed under
the word that the fewest URLs hold; a URL's own words then fetch the few rules
worth trying, and only those run as regular expressions.  A rule without such
a word is tried on every URL.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.storage import read_table

# Rules by site and section; the longest that fits decides.
SITES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
# Names of gambling, adult and download hosts; they decide where no rule of SITES fits.
NAMES = (
    ("casino-*/", "block"),
    ("casino.*/", "block"),
    ("free-bets.*/", "block"),
    ("poker-*/", "block"),
    ("xxx-*/", "block"),
    ("free-download*/", "block"),
)
ANYTHING_ELSE = "allow"


def host_of(url: str) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """What follows the host up to a ? or #; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def pattern_regex(rule: str) -> str:
    """The regular expression of a rule over host and path set together."""
    return r"(?s)^([^/]*\.)?" + ".*".join(re.escape(part) for part in rule.split("*"))


def pattern_words(rule: str) -> list[str]:
    """Words that every URL fitting the rule holds whole: bounded on both sides by the rule itself."""
    bounded = re.finditer(r"(?<![a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", rule.lower())
    return sorted({m[0] for m in bounded})


def _words(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(text), "[^a-z0-9]+"))


def fitting_rules(sites: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Every (site, rule, verdict) in which the rule fits; ``sites`` has distinct strings in column site."""
    listed = [(rule, verdict, pattern_regex(rule), pattern_words(rule)) for rule, verdict in rules]
    filed = sites.sparkSession.createDataFrame([r for r in listed if r[3]], "rule string, verdict string, regex string, words array<string>")
    words = sites.select("site", F.explode(_words(F.col("site"))).alias("word"))
    by_word = filed.select("rule", "verdict", "regex", F.explode("words").alias("word"))
    frequency = words.join(by_word.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("urls"))
    rarest = (
        by_word.join(frequency, "word", "left")
        .groupBy("rule", "verdict", "regex")
        .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "word")).alias("least"))
        .select("rule", "verdict", "regex", F.col("least.word").alias("word"))
    )
    found = words.join(rarest, "word").where(F.regexp_like("site", F.col("regex"))).select("site", "rule", "verdict")
    unfiled = [F.when(F.col("site").rlike(x), F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict"))) for r, v, x, w in listed if not w]
    if unfiled:
        found = found.union(sites.select("site", F.inline(F.array_compact(F.array(*unfiled)))))
    return found


def judge_urls(
    pages: DataFrame, sites: Sequence[tuple[str, str]] = SITES, names: Sequence[tuple[str, str]] = NAMES, otherwise: str = ANYTHING_ELSE
) -> DataFrame:
    """Pages (page_id, url) with host, path, the longest fitting rule of ``sites``, and a verdict.

    Without a rule of ``sites``, the longest fitting rule of ``names`` gives
    the verdict, and without that ``otherwise`` is it.  A null URL, or one without ://, has an
    empty host and path and fits no rule.  Equal URLs are judged once.
    """
    parts = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    urls = parts.select(F.concat("host", "path").alias("site")).where("site != ''").distinct()
    own = {rule for rule, _ in sites}
    longest = F.struct(F.col("rule").isin(*own).alias("own"), F.length("rule").alias("length"), "rule", "verdict")
    best = fitting_rules(urls, [*sites, *names]).groupBy("site").agg(F.max(longest).alias("best"))
    return (
        parts.withColumn("site", F.concat("host", "path"))
        .join(best, "site", "left")
        .select(
            "page_id",
            "host",
            "path",
            F.when(F.col("best.own"), F.col("best.rule")).alias("rule"),
            F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
        )
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(read_table(spark, folder, "pages"))
