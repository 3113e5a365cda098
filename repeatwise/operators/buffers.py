"""Bounded per-key buffers: the last N rows of each key by arrival."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_n(df: DataFrame, keys: Sequence[str], arrival: Sequence[Column], n: int, position: str = "position") -> DataFrame:
    """Keep each key's ``n`` latest rows by ``arrival`` (descending order columns), numbered from 1.

    Spark plans this as a window group limit: every task keeps at most ``n``
    rows per key before the shuffle, so a hot key sends at most ``n`` rows per
    task to its final sort.
    """
    w = Window.partitionBy(*keys).orderBy(*arrival)
    return df.withColumn(position, F.row_number().over(w).cast("int")).where(F.col(position) <= n)
