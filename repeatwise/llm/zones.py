"""Comparison of all rows of a group in blocks of bounded size, and the groups that links make within a block."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def paired_zones(rows: DataFrame, keys: list[str], row_id: str, zone_rows: int | Column, few_groups: bool = False) -> DataFrame:
    """`rows` dealt into zones of about `zone_rows` within each group of equal `keys`, once for every two zones to compare.

    New columns: zone, and the pair of zones low and high. Groups of one row are left out. A group by the keys, low
    and high holds two zones, or one where low equals high; over all of them, every two rows of a group meet.
    With `few_groups` the groups' sizes are broadcast. Else rows may be shuffled by `keys` first, and a group by keys,
    low and high then stays in the task that has all its keys' rows.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("rows")).filter("rows > 1")
    if few_groups:
        sizes = F.broadcast(sizes)
    zones = F.ceil(F.col("rows") / zone_rows).cast("int")
    return (
        rows.join(sizes, keys)
        .withColumn("zones", zones)
        .withColumn("zone", F.pmod(F.xxhash64(row_id), F.col("zones")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("zones") - 1)))
        .withColumn("low", F.least("zone", "with"))
        .withColumn("high", F.greatest("zone", "with"))
        .drop("rows", "zones", "with")
    )


def smallest_reached(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row the smallest id that links between the rows `a` and `b` lead to."""
    least, before = ids.copy(), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
    return least
