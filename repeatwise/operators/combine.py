"""Merging one-row summaries without a join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_single_rows(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames side by side in one row.

    The frames are stacked (each contributing its own columns, nulls
    elsewhere) and collapsed with ``first(ignorenulls)``, so no cross join is
    ever planned.
    """
    order = [c for f in frames for c in f.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in order])
