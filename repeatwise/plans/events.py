"""Jobs over the event log: loading, selection, indexing and profiling."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repeatwise.config import configured_chunk_width, output_path
from repeatwise.functions.features import is_purchase, is_view, view_to_purchase_ratio
from repeatwise.functions.time import epoch_micros, floor_days_between, from_epoch_micros, iso_text, ntz, parse_width
from repeatwise.operators.chunks import balanced_chunks
from repeatwise.operators.combine import merge_single_rows
from repeatwise.operators.ranking import running_count
from repeatwise.operators.running import running_aggregate
from repeatwise.sources.events import EVENT_COLUMNS, quarantined_events_of, raw_events, valid_events
from repeatwise.sources.tables import write_table
from repeatwise.streaming.ingest import ingest_event_stream

# Event ids per chunk when counting a user's events in arrival order.
ID_CHUNK = 1 << 16


def load_event_log(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Read the log with its fixed schema, write quarantined rows with a reason, and return the
    valid-events table (written once per version of the log, see :func:`valid_events`)."""
    out_dir = out_dir or output_path(spark, folder, "event_log")
    quarantined_events_of(raw_events(spark, folder)).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return valid_events(spark, folder)


def filter_events(
    spark: SparkSession,
    folder: str,
    event_type: str | None = "purchase",
    user_id: str | None = None,
    product_id: str | None = None,
    start: datetime | str | None = "2026-03-01 00:00:00",
    end: datetime | str | None = "2026-04-01 00:00:00",
) -> DataFrame:
    """Valid events matching exact type, user and product, with start <= ts < end."""
    df = valid_events(spark, folder)
    cond = F.lit(True)
    if event_type is not None:
        cond = cond & (F.col("event_type") == F.lit(event_type))
    if user_id is not None:
        cond = cond & (F.col("user_id") == F.lit(user_id))
    if product_id is not None:
        cond = cond & (F.col("product_id") == F.lit(product_id))
    if start is not None:
        cond = cond & (F.col("ts") >= ntz(start))
    if end is not None:
        cond = cond & (F.col("ts") < ntz(end))
    return df.where(cond).select(*EVENT_COLUMNS)


def index_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user arrival sequence number (1-based, by event_id) of every valid event."""
    df = valid_events(spark, folder).select("event_id", "user_id", "ts", F.lit(1).cast("bigint").alias("_one"))
    chunk = F.floor(F.col("event_id") / F.lit(ID_CHUNK)).cast("bigint")
    out = running_aggregate(df, ["user_id"], "event_id", [("seq", "sum", "_one")], chunk)
    return out.select("event_id", "user_id", "ts", F.col("seq").cast("bigint").alias("seq"))


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Day of month, month and weekday (Monday = 0) of every valid event."""
    return valid_events(spark, folder).select(
        "event_id",
        F.dayofmonth("ts").cast("int").alias("day"),
        F.month("ts").cast("int").alias("month"),
        F.weekday("ts").cast("int").alias("weekday"),
    )


def events_by_time(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` earliest valid events by ts, ties by smaller event_id, ranked from 1."""
    first = valid_events(spark, folder).orderBy("ts", "event_id").limit(n)
    # The limit is the feature; ranking the n kept rows is a single small task.
    return first.select(
        F.row_number().over(Window.orderBy("ts", "event_id")).cast("int").alias("rank"), *EVENT_COLUMNS
    )


def entity_tables(spark: SparkSession, folder: str) -> DataFrame:
    """User and product entities of the log with event counts and active time ranges."""
    df = valid_events(spark, folder)

    def entity(kind: str, key: str) -> DataFrame:
        return df.groupBy(key).agg(
            F.count(F.lit(1)).alias("event_count"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
        ).select(F.lit(kind).alias("entity"), F.col(key).alias("entity_id"), "event_count", "first_ts", "last_ts")

    return entity("user", "user_id").unionByName(entity("product", "product_id"))


def pair_purchase_counts(valid: DataFrame) -> DataFrame:
    return valid.where(is_purchase()).groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def pair_repeat_purchase_count(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and repeat purchases of each purchased (user, product)."""
    pairs = pair_purchase_counts(valid_events(spark, folder))
    return pairs.select(
        "user_id",
        "product_id",
        F.col("purchases").cast("bigint").alias("purchases"),
        F.greatest(F.lit(0), F.col("purchases") - 1).cast("bigint").alias("repeat_purchase_count"),
        "first_ts",
        "last_ts",
    )


def user_view_purchase_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Views, purchases and views per purchase of every user with a valid event."""
    return (
        valid_events(spark, folder)
        .groupBy("user_id")
        .agg(F.count_if(is_view()).alias("views"), F.count_if(is_purchase()).alias("purchases"))
        .select("user_id", "views", "purchases", view_to_purchase_ratio("views", "purchases").alias("view_to_purchase_ratio"))
    )


def profile_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile: volumes, time range, revenue and repeat-purchase rates of pairs and users."""
    valid = valid_events(spark, folder)
    totals = valid.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(is_view()).alias("views"),
        F.count_if(is_purchase()).alias("purchases"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.coalesce(F.sum(F.when(is_purchase(), F.col("amount"))), F.lit(0.0)).alias("revenue"),
    )
    per_user = (
        pair_purchase_counts(valid)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_if(F.col("purchases") > 1).alias("repeat_pairs"),
            F.sum(F.col("purchases") - 1).alias("repeat_events"),
        )
    )
    repeats = per_user.agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("purchased_pairs"),
        F.coalesce(F.sum("repeat_pairs"), F.lit(0)).cast("bigint").alias("repeat_pairs"),
        F.coalesce(F.sum("repeat_events"), F.lit(0)).cast("bigint").alias("repeat_events"),
        F.count(F.lit(1)).alias("purchasing_users"),
        F.count_if(F.col("repeat_pairs") > 0).alias("repeat_users"),
    )
    row = merge_single_rows(totals, repeats)
    return row.select(
        "total_events",
        "views",
        "purchases",
        "first_ts",
        "last_ts",
        "revenue",
        "purchased_pairs",
        "repeat_pairs",
        "repeat_events",
        F.try_divide(F.col("repeat_pairs").cast("double"), F.col("purchased_pairs").cast("double")).alias("pair_repeat_rate"),
        "purchasing_users",
        "repeat_users",
        F.try_divide(F.col("repeat_users").cast("double"), F.col("purchasing_users").cast("double")).alias("user_repeat_rate"),
    )


def purchase_gap_days(spark: SparkSession, folder: str, chunk_width=None) -> DataFrame:
    """Whole days since the same user's previous purchase (strictly earlier) of any product.

    Each purchase is answered by a probe one microsecond before it on the
    user's purchase timeline, so tied purchases never precede each other.
    """
    purchases = valid_events(spark, folder).where(is_purchase())
    marks = purchases.select(
        "user_id",
        F.col("ts").alias("_t"),
        epoch_micros("ts").alias("_pts"),
        F.lit(None).cast("long").alias("event_id"),
        F.lit(None).cast("timestamp_ntz").alias("ts"),
    )
    probes = purchases.select(
        "user_id",
        F.timestamp_add("MICROSECOND", F.lit(-1), F.col("ts")).alias("_t"),
        F.lit(None).cast("long").alias("_pts"),
        "event_id",
        "ts",
    )
    line, chunk = balanced_chunks(marks.unionByName(probes), "_t", purchases, parse_width(configured_chunk_width(spark, chunk_width)))
    line = running_aggregate(line, ["user_id"], "_t", [("_prev", "max", "_pts")], chunk)
    prev = from_epoch_micros(F.col("_prev"))
    return line.where(F.col("event_id").isNotNull()).select(
        "event_id",
        "user_id",
        "ts",
        prev.alias("prev_ts"),
        F.when(F.col("_prev").isNotNull(), floor_days_between(prev, F.col("ts"))).alias("gap_days"),
    )


def categorical_codes(spark: SparkSession, folder: str, column: str = "event_type") -> DataFrame:
    """0-based codes of a string column's distinct values in code-point order, with row counts.

    Codes are a running count over the sorted distinct values, within ranges
    of about equally many values, so that no single task ranks them all.
    """
    counts = valid_events(spark, folder).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    ranked = running_count(counts, column, "_n", output_path(spark, folder, f"value_ranges/{column}"))
    return ranked.select(column, (F.col("_n") - 1).cast("int").alias("code"), F.col("rows").cast("bigint").alias("rows"))


def publish_events_keyed_json(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every valid event as a JSON message keyed by user, written to a folder sink.

    ``timestamp`` is ISO-8601 text without zone; the same frame can be sent to
    a Kafka topic with :func:`repeatwise.streaming.ingest.write_kafka`.
    """
    df = valid_events(spark, folder)
    value = F.to_json(
        F.struct(
            F.col("user_id"),
            F.col("product_id"),
            F.col("event_type"),
            F.col("amount"),
            iso_text("ts").alias("timestamp"),
        )
    )
    messages = df.select("event_id", F.col("user_id").alias("msg_key"), value.alias("msg_value"))
    out_dir = out_dir or output_path(spark, folder, "published_events")
    return write_table(messages, f"{out_dir}/messages")


def append_event_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Bag union of the batch log's valid events ('log') and the stream's accepted events ('stream').

    Every copy is kept; ``source_id`` is the log's event_id, null for stream rows.
    """
    cols = ["user_id", "product_id", "event_type", "amount", "ts"]
    log = valid_events(spark, folder).select(F.lit("log").alias("source"), F.col("event_id").alias("source_id"), *cols)
    stream = ingest_event_stream(spark, folder).select(
        F.lit("stream").alias("source"), F.lit(None).cast("bigint").alias("source_id"), *cols
    )
    return log.unionByName(stream)
