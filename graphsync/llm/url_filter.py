"""Judge URLs by pattern rules, running only the few rules that could fit.

Every rule has literal tokens that each URL it fits must contain. The rule is
filed under the rarest of them, counted over the URLs at hand. A URL's own
tokens then fetch its candidate rules by an equi-join, and only those run their
regular expressions. Distinct addresses are judged once.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_EVERY_URL = ""  # the token under which rules without any literal are filed


class SiteRule(NamedTuple):
    """Fits a host with all its subdomains, and paths that start with the rule's."""

    site: str
    verdict: str


class TermRule(NamedTuple):
    """Fits addresses with this word, or these words in a row, in host or path."""

    term: str
    verdict: str


#: Sites decided by name: the longest one that fits wins.
SITE_RULES = (
    SiteRule("net/", "block"),
    SiteRule("example.net/en/", "allow"),
    SiteRule("example.com/de/", "block"),
    SiteRule("org/fr/", "allow"),
)
#: Words of advertising, gambling, pill-selling and adult sites.
TERM_RULES = tuple(TermRule(x, "block") for x in (
    "ads", "adult", "bets", "bet", "casino", "gambling", "pills", "poker", "porn", "spam", "viagra", "xxx"))


def host_of(url: Column) -> Column:
    """Lower-cased host: from the first '://' up to '/', '?', '#' or the end; else ''."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end; else ''."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def _tokens(address: Column) -> Column:
    parts = F.split(F.translate(address, UPPER, LOWER), "[^a-z0-9]+")
    return F.array_distinct(F.filter(parts, lambda x: x != ""))


def compile_rules(spark: SparkSession, rules) -> DataFrame:
    """Rules as rows: rule, verdict, regex over host + path, tokens, named, length.

    ``tokens`` are the words that every fitting address holds in full. The last
    word of a site rule doesn't count when its path may go on with more letters.
    """
    rows = []
    for r in rules:
        if isinstance(r, SiteRule):
            host, slash, path = r.site.partition("/")
            regex = rf"^(?:[^/]*\.)?{re.escape(host)}{slash}{re.escape(path)}"
            whole = re.findall(r"[a-z0-9]+(?=[^a-z0-9])", r.site.lower())
            rows.append((r.site, r.verdict, regex, whole, True, len(r.site)))
        else:
            words = re.findall(r"[a-z0-9]+", r.term.lower())
            regex = "(?i)(?<![a-z0-9])" + "[^a-z0-9]+".join(words) + "(?![a-z0-9])"
            rows.append((r.term, r.verdict, regex, words, False, len(r.term)))
    return spark.createDataFrame(
        rows, "rule string, verdict string, regex string, tokens array<string>, named boolean, length int")


def index_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """File each rule under the rarest of its tokens; ``tokens`` has a row per URL and token."""
    literal = rules.select("rule", "named", F.explode_outer("tokens").alias("token"))
    used = literal.select("token").distinct()
    counts = tokens.join(used, "token").groupBy("token").agg(F.count("*").alias("n"))
    rarest = (literal.join(counts, "token", "left").groupBy("rule", "named")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token")).alias("best")))
    return (rules.drop("tokens").join(rarest, ["rule", "named"])
            .withColumn("token", F.coalesce("best.token", F.lit(_EVERY_URL))).drop("best"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", keep: tuple[str, ...] = (),
               default: str = "allow") -> DataFrame:
    """Columns ``keep``, then host, path, rule, verdict and term of every row.

    The longest site rule that fits decides and is named in ``rule``. Else any
    term rule that fits decides, the longest first, and is named in ``term``;
    else the verdict is ``default``. Null, empty and scheme-less URLs have empty
    host and path and fit nothing. Repeated rows are judged each.
    """
    own = pages.select(*keep, F.coalesce(F.col(url), F.lit("")).alias("_url"))
    own = own.select(*keep, host_of(F.col("_url")).alias("host"), path_of(F.col("_url")).alias("path"))
    address = own.where("host != '' or path != ''").select("host", "path").distinct()
    tokens = address.select("host", "path", F.explode(
        F.concat(_tokens(F.concat("host", "path")), F.array(F.lit(_EVERY_URL)))).alias("token"))
    fits = (tokens.join(index_rules(rules, tokens), "token")
            .where("concat(host, path) rlike regex")
            .groupBy("host", "path")
            .agg(F.max(F.struct("named", "length", "rule", "verdict")).alias("_best")))
    best = F.col("_best")
    return own.join(fits, ["host", "path"], "left").select(
        *keep, "host", "path",
        F.when(best["named"], best["rule"]).alias("rule"),
        F.coalesce(best["verdict"], F.lit(default)).alias("verdict"),
        F.when(~best["named"], best["rule"]).alias("term"))
