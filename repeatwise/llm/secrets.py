"""Credentials in texts, found by regular expressions behind a trigram index.

Each rule's pattern gives a Boolean query over trigrams that its matches must contain. Postings (trigram,
document) are made for the trigrams in these queries; a document is searched for a rule only if its postings
satisfy the rule's query. Rules whose pattern needs no trigram search every document.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatwise.llm.spans import span_report
from repeatwise.llm.tables import read
from repeatwise.llm.trigrams import Query, trigram_query


class Rule(NamedTuple):
    """Matches of `pattern`, from left to right without overlaps, whose group `group` has `length` characters at least."""

    kind: str
    pattern: str
    group: int
    length: int


#: Assigned credentials, cloud access keys and hexadecimal keys.
BASE_RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
]

#: Tokens that services issue with a fixed beginning, and headers of private keys.
RULES = [
    *BASE_RULES,
    Rule("code_host", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]+", 0, 40),
    Rule("chat", r"(?:xoxa|xoxb|xoxp|xoxr|xoxs)-[A-Za-z0-9-]+", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
]


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (doc_id, text, spans) per row of `docs`; spans are ordered by start, then as the rules are listed.

    Positions count code points; `end` is exclusive. A null text is an empty one. Rows with the same or no id
    are all searched and returned; columns other than the two named are ignored.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    found = candidates(docs, {kind: query for kind, query in queries.items() if query}).withColumnRenamed("doc_id", "candidate")
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
    spans = [
        F.when(F.array_contains("kinds", rule.kind) if queries[rule.kind] else F.col("text").rlike(rule.pattern), _spans(F.col("text"), rule, i))
        for i, rule in enumerate(rules)
    ]
    none = F.array().cast("array<struct<start: int, rank: int, kind: string, end: int>>")
    ordered = F.array_sort(F.concat(*(F.coalesce(s, none) for s in spans)))
    return joined.select("doc_id", "text", F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """One row (trigram, doc_id) for each of the lower-case `trigrams` that a text contains in any case."""
    present = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("folded"), t))
    return docs.select("doc_id", F.lower("text").alias("folded")).select(F.explode(present).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """For each document id the kinds of rules whose trigram query its postings satisfy; ids without any are left out."""
    trigrams = sorted({t for query in queries.values() for spellings in query for spelling in spellings for t in spelling})
    present = lambda spelling: F.size(F.array_intersect("trigrams", F.array(*map(F.lit, spelling)))) == len(spelling)
    either = lambda spellings: reduce(Column.__or__, map(present, spellings))
    kinds = [F.when(reduce(Column.__and__, map(either, query)), F.lit(kind)) for kind, query in queries.items()]
    return (
        postings(docs, trigrams)
        .groupBy("doc_id")
        .agg(F.collect_set("trigram").alias("trigrams"))
        .select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds"))
        .filter(F.size("kinds") > 0)
    )


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's spans in a text. What lies between the matches gives their positions."""
    pattern = F.lit(rule.pattern)
    pairs = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))
    start = lambda found, pair: F.coalesce(F.try_element_at(found, F.lit(-1))["end"], F.lit(0)) + F.length(pair["gap"])
    empty = F.array().cast("array<struct<start: int, rank: int, kind: string, end: int, match: string>>")
    placed = F.aggregate(
        F.filter(pairs, lambda p: p["match"].isNotNull()),
        empty,
        lambda found, p: F.concat(
            found,
            F.array(
                F.struct(
                    start(found, p).alias("start"),
                    F.lit(rank).alias("rank"),
                    F.lit(rule.kind).alias("kind"),
                    (start(found, p) + F.length(p["match"])).alias("end"),
                    p["match"].alias("match"),
                )
            ),
        ),
    )
    long_enough = F.filter(placed, lambda s: F.length(F.regexp_extract(s["match"], rule.pattern, rule.group)) >= rule.length)
    return F.transform(long_enough, lambda s: F.struct(s["start"], s["rank"], s["kind"], s["end"]))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text of `documents`: counts and digest of the base kinds, and all spans as text."""
    found = find_secrets(read(spark, folder, "documents"))
    return found.select("doc_id", *span_report(F.col("spans"), [rule.kind for rule in BASE_RULES]))
