"""The event log: valid events and quarantined rows.

A valid event has both ``ts`` and ``product_id``. Redelivered copies share an
``event_id`` and are kept once. A missing amount becomes 0.0; ids and event
types are kept exactly as stored (no trimming or case folding), so only an
exact ``'purchase'`` is a purchase and only an exact ``'view'`` is a view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatwise.config import source_tag, workspace
from repeatwise.sources.tables import materialized, read_table, table_path

EVENT_COLUMNS = ["event_id", "user_id", "product_id", "event_type", "amount", "ts"]


def raw_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_events")


def valid_events_of(raw: DataFrame) -> DataFrame:
    """Valid events of a raw event log, one row per event_id."""
    return (
        raw.where(F.col("ts").isNotNull() & F.col("product_id").isNotNull())
        .dropDuplicates(["event_id"])
        .select(
            "event_id",
            "user_id",
            "product_id",
            "event_type",
            F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"),
            "ts",
        )
    )


def valid_events(spark: SparkSession, folder: str) -> DataFrame:
    """The valid events of ``folder``'s event log, deduplicated once per version of the log.

    Deduplication is a shuffle of the whole log; the result is written to the
    workspace and every job reads it from there (with column pruning), so the
    shuffle runs once however many jobs read the events.
    """
    table_dir = f"{workspace(spark)}/repeatwise/{source_tag(folder)}/valid_events"
    return materialized(
        spark, table_dir, [table_path(folder, "shop_events")], lambda: valid_events_of(raw_events(spark, folder))
    )


def quarantined_events_of(raw: DataFrame) -> DataFrame:
    """Rows that cannot be used, each with the first reason that applies."""
    reason = F.when(F.col("ts").isNull(), F.lit("missing_ts")).when(
        F.col("product_id").isNull(), F.lit("missing_product")
    )
    return raw.where(reason.isNotNull()).select(*EVENT_COLUMNS, reason.alias("reason"))
