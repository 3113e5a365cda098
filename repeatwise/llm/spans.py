"""Spans found in texts: their order, counts by kind and a digest to compare them by."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Type of a list of spans: kind, and code points from `start` up to `end`.
SPANS = "array<struct<kind: string, start: int, end: int>>"


def joined(spans: Column) -> Column:
    """Spans as text, `kind:start:end` joined by commas in the order they have."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, [kind])).cast("long")


def span_report(spans: Column, base_kinds: list[str]) -> list[Column]:
    """Counts of each base kind, a SHA-256 digest of the base spans and all spans as text."""
    return [
        *(count_kind(spans, kind).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(joined(of_kinds(spans, base_kinds)), 256).alias("base_sha256"),
        joined(spans).alias("spans"),
    ]
