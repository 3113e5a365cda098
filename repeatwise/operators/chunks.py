"""Time chunks for running aggregates that no single user can fill.

Most users have few events, and their whole timeline is one chunk. Only the timelines of busy users are cut into chunks
of a fixed width. Where one user has very many events within a chunk, such as a reseller's account on a day of sales, the
chunk is divided at quantiles of its event times. Any chunks give the same results; these keep the largest task small.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repeatwise.config import workspace
from repeatwise.functions.time import chunk_of, epoch_micros
from repeatwise.operators.running import ONLY_CHUNK
from repeatwise.sources.tables import materialized, write_table

#: Events up to which a user's timeline is one chunk.
BUSY_ROWS = 100_000
#: Events of one user within a chunk from which on it is divided.
CROWDED_ROWS = 1_000_000
#: Parts that a crowded chunk is divided into.
PARTS = 128


def _kept(events: DataFrame, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A small table about ``events``, written once per version of the folders that these are read from."""
    spark = events.sparkSession
    folder = f"{workspace(spark)}/repeatwise/{name}"
    sources = sorted({file.rsplit("/", 1)[0] for file in events.inputFiles()})
    return materialized(spark, folder, sources, build) if sources else write_table(build(), f"{folder}-{uuid.uuid4().hex}")


def busy_users(events: DataFrame, rows: int = BUSY_ROWS) -> DataFrame:
    """The users (user_id) with over ``rows`` events."""
    return _kept(events, f"busy_users-{rows}", lambda: events.groupBy("user_id").count().where(F.col("count") > rows).select("user_id"))


def crowded_chunks(events: DataFrame, width_micros: int, crowded_rows: int = CROWDED_ROWS) -> DataFrame:
    """The chunks (user_id, chunk) with over ``crowded_rows`` events, and the times ``cuts`` that divide them.

    The table is written once per version of the folders that ``events`` reads, and serves every selection of their rows.
    """
    name = f"crowded_chunks-{width_micros}-{crowded_rows}"
    busy = busy_users(events, min(BUSY_ROWS, crowded_rows))
    times = events.join(busy, "user_id", "left_semi").select("user_id", chunk_of("ts", width_micros).alias("chunk"), epoch_micros("ts").alias("at"))
    crowded = _kept(events, f"{name}/chunks", lambda: times.groupBy("user_id", "chunk").count().where(F.col("count") > crowded_rows).select("user_id", "chunk"))
    if crowded.isEmpty():
        return crowded.withColumn("cuts", F.array().cast("array<bigint>"))
    # Spark broadcasts the chunks if their files are small, so that only partial sketches are shuffled.
    quantiles = [i / PARTS for i in range(1, PARTS)]
    cuts = F.percentile_approx("at", quantiles, 10 * PARTS).alias("cuts")
    return _kept(events, f"{name}/cuts", lambda: times.join(crowded, ["user_id", "chunk"], "left_semi").groupBy("user_id", "chunk").agg(cuts))


def balanced_chunks(line: DataFrame, time_col: str, events: DataFrame, width_micros: int, crowded_rows: int = CROWDED_ROWS) -> tuple[DataFrame, Column]:
    """``line`` and the chunk of each of its rows: one for most users, more for those with many ``events``.

    The chunk never decreases with ``time_col``, and equal times share one. ``line`` may get a helper column.
    """
    busy = busy_users(events, min(BUSY_ROWS, crowded_rows))
    if busy.isEmpty():
        return line, F.lit(ONLY_CHUNK)
    busy = F.broadcast(busy.select(F.col("user_id").alias("_busy_user")))  # few: each has many events
    found = line.join(busy, F.col("user_id") == F.col("_busy_user"), "left")
    chunk, part = chunk_of(time_col, width_micros), F.lit(0)
    crowded = crowded_chunks(events, width_micros, crowded_rows)
    if not crowded.isEmpty():
        crowded = crowded.select(F.col("user_id").alias("_crowded_user"), F.col("chunk").alias("_crowded_chunk"), "cuts")
        found = found.join(crowded, (F.col("user_id") == F.col("_crowded_user")) & (chunk == F.col("_crowded_chunk")), "left")
        at = epoch_micros(time_col)
        part = F.when(F.col("cuts").isNotNull(), F.size(F.filter("cuts", lambda cut: cut < at))).otherwise(F.lit(0))
    whole = F.when(F.col(time_col).isNotNull(), F.lit(ONLY_CHUNK))
    return found.select(*line.columns, F.when(F.col("_busy_user").isNotNull(), chunk * PARTS + part).otherwise(whole).alias("_part")), F.col("_part")
