"""Feature primitives by name: aggregates over a column, and calendar parts of a time.

A feature generator is configured with primitive names; each becomes a
built-in function, named ``<PRIMITIVE>(<column>)`` or as the caller chooses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

AGGREGATE_PRIMITIVES = {
    "count": lambda c: F.count(F.lit(1)),
    "max": F.max,
    "mean": F.avg,
    "min": F.min,
    "sum": F.sum,
    "std": F.stddev_samp,
    "num_unique": F.count_distinct,
}

# Parts of a zone-less time; weekdays count from 0 for Monday.
TIME_PRIMITIVES = {
    "day": F.day,
    "month": F.month,
    "weekday": F.weekday,
}


def primitive_aggregates(column: str, primitives: Sequence[str], names: dict[str, str] | None = None) -> list[Column]:
    """Aggregate columns for ``primitives`` over ``column``, in the given order."""
    names = names or {}
    out = []
    for p in primitives:
        if p not in AGGREGATE_PRIMITIVES:
            raise ValueError(f"unknown aggregate primitive {p!r}; known: {sorted(AGGREGATE_PRIMITIVES)}")
        out.append(AGGREGATE_PRIMITIVES[p](F.col(column)).alias(names.get(p, f"{p.upper()}({column})")))
    return out


def primitive_time_parts(column: str, primitives: Sequence[str], names: dict[str, str] | None = None) -> list[Column]:
    """Calendar parts of the time ``column`` for ``primitives``, in the given order."""
    names = names or {}
    unknown = [p for p in primitives if p not in TIME_PRIMITIVES]
    if unknown:
        raise ValueError(f"unknown time primitives {unknown}; known: {sorted(TIME_PRIMITIVES)}")
    return [TIME_PRIMITIVES[p](column).alias(names.get(p, f"{p.upper()}({column})")) for p in primitives]
