"""Allow and block rules for URLs, looked up by hashes of host suffixes and path prefixes.

A rule is a host and the start of a path: it fits URLs on that host and all its subdomains whose path starts
with the rule's. Each URL is expanded into the host suffixes and path prefixes that could be a rule; they are
joined with the rules on a short hash prefix, confirmed by the full digest, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatwise.llm.tables import ascii_lower, read

#: Hex digits of the SHA-256 digest that URLs and rules are joined on.
PREFIX_DIGITS = 8

#: (host, path, verdict) of the rules for web pages.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

#: Verdict on URLs that no rule fits.
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z lower-cased; else empty."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """One row (url, host, path, rule, verdict) per distinct non-null URL that a rule fits.

    `rules` has the columns host, path and verdict. The rule with the longest text wins; of equal rules with
    different verdicts, the one whose verdict sorts last (block before allow). Rules with a null are ignored,
    and so are URLs without `://`, whose host is empty. An empty table on either side gives an empty result.
    """
    rules = rules.select(ascii_lower(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), "verdict").dropna()
    # How many host labels and path characters rules have: a few numbers, bounded by the longest rule.
    shape = rules.agg(
        F.collect_set(F.size(F.split("rule_host", r"\."))).alias("labels"), F.collect_set(F.length("rule_path")).alias("lengths")
    ).first()
    rules = rules.select(
        F.concat("rule_host", "rule_path").alias("rule"), "verdict", F.sha2(_expression(F.col("rule_host"), F.col("rule_path")), 256).alias("rule_digest")
    ).withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))

    parts = urls.select(F.col(url).alias("url")).dropna().distinct().select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.size(F.split("host", r"\."))
    suffixes = [F.when(labels >= n, F.substring_index("host", ".", -n)) for n in sorted(shape["labels"])]
    prefixes = [F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(shape["lengths"])]
    if not suffixes or not prefixes:
        suffixes = prefixes = [F.lit(None).cast("string")]
    expressions = (
        parts.filter(F.col("host") != "")
        .withColumn("suffix", F.explode(F.array(*suffixes)))
        .withColumn("start", F.explode(F.array(*prefixes)))
        .dropna(subset=["suffix", "start"])
        .withColumn("digest", F.sha2(_expression(F.col("suffix"), F.col("start")), 256))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    return (
        expressions.join(rules, "prefix")
        .filter(F.col("digest") == F.col("rule_digest"))
        .groupBy("url", "host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "verdict", "rule")).alias("best"))
        .select("url", "host", "path", "best.rule", "best.verdict")
    )


def _expression(host: Column, path: Column) -> Column:
    return F.concat_ws("\n", host, path)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every row of `pages`; repeated rows stay repeated, a null URL has an empty host and path."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    rows = [F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict")) for host, path, verdict in PAGE_RULES]
    rules = spark.range(1).select(F.inline(F.array(*rows)))
    judged = judge_urls(pages, rules).select("url", "rule", "verdict")
    return pages.join(judged, "url", "left").select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"),
    )
