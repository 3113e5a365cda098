"""Input tables of the corpus jobs, and intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatwise.config import workspace
from repeatwise.sources.tables import table_path

#: Rows of a table that may be broadcast; a larger one is shuffled. Bounds the memory of every broadcast here.
BROADCAST_ROWS = 100_000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` as a new table in the shared checkpoint folder, read back: later stages survive lost executors and don't repeat the work."""
    path = f"{workspace(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A written table marked for broadcast if it has at most `rows` rows; else as it is, for a shuffled join."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def free_name(table: DataFrame, name: str) -> str:
    """`name`, with underscores appended while `table` has such a column in any case."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
