"""The live feature engine as a stateful stream.

Per user, fault-tolerant state holds three bounded buffers of accepted
records in arrival order (broker time, then partition, then offset): the
last 1,000 records of any type, the last 100 purchases and the last 500
views. Each micro-batch merges the user's new records into the buffers and
emits the buffers of every user it touched. The batch writer then
recomputes the 14 serving features of every buffered (user, product) of
those users at the batch's clock and appends them to the pair feature
change log, where rows expire one hour after their write.

Only the buffers live in state, so state per user is bounded by the caps
however active the user is; records beyond a cap leave the buffer.
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections.abc import Callable, Iterator
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from repeatwise.config import BUFFER_CAPS, DERIVED_TABLE_VERSION, output_path
from repeatwise.functions.time import epoch_micros, from_epoch_micros
from repeatwise.operators.combine import merge_single_rows
from repeatwise.plans.serving import features_from_buffer
from repeatwise.plans.store import compacted_pairs, live_pairs
from repeatwise.schemas import PAIR_FEATURE_WRITES
from repeatwise.sources.tables import read_stream
from repeatwise.streaming.buckets import bucket_schema, by_bucket, for_buckets
from repeatwise.streaming.ingest import accepted_events, parse_messages, with_batch_id
from repeatwise.streaming.run import run_query

RECORD_FIELDS = [
    StructField("broker_ts", TimestampNTZType()),
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("product_id", StringType()),
    StructField("event_type", StringType()),
    StructField("amount", DoubleType()),
    StructField("ts", TimestampNTZType()),
]
RECORD_NAMES = [f.name for f in RECORD_FIELDS]
ARRIVAL = ["broker_ts", "kafka_partition", "kafka_offset"]

BUFFER_SCHEMA = StructType(
    [StructField("user_id", StringType()), StructField("buffer", StringType()), StructField("position", IntegerType())] + RECORD_FIELDS
)
#: The state function gets times as microseconds, which hold any date; pandas' times end in 2262.
TIMES = ["broker_ts", "ts"]
UPDATE_SCHEMA = StructType([StructField(f.name, LongType() if f.name in TIMES else f.dataType) for f in BUFFER_SCHEMA.fields])
#: Types of a record's fields in the state function.
RECORD_TYPES = {"broker_ts": "int64", "kafka_partition": "int32", "kafka_offset": "int64", "product_id": "object", "event_type": "object", "amount": "float64", "ts": "int64"}
#: One list for each field of the records that a user's buffers hold.
STATE_SCHEMA = StructType([StructField(f.name, ArrayType(f.dataType)) for f in UPDATE_SCHEMA.fields if f.name in RECORD_NAMES])

BUFFER_COLUMNS = ["user_id", "buffer", "kafka_partition", "kafka_offset", "position", "product_id", "event_type", "amount", "ts"]

# The state function runs in Python workers; shipping this module's code with
# it means executors need only pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


#: Columns of equal length by name.
Columns = dict[str, np.ndarray]


def _keep(records: Columns, caps: dict[str, int]) -> tuple[Columns, Columns]:
    """Records still held by at least one buffer, newest first, and their position in each buffer (0 = not in it)."""
    order = np.lexsort([-records[name] for name in reversed(ARRIVAL)])
    kinds = records["event_type"][order]
    positions = {}
    for name in BUFFER_CAPS:
        mine = np.ones(len(order), dtype=bool) if name == "all" else kinds == name
        place = np.cumsum(mine)
        positions[name] = np.where(mine & (place <= caps[name]), place, 0)
    held = np.any(list(positions.values()), axis=0)
    order = order[held]
    return {name: values[order] for name, values in records.items()}, {name: place[held] for name, place in positions.items()}


def _buffer_rows(user_id: str, kept: Columns, positions: Columns) -> Columns:
    """One row for each record in each buffer."""
    places = [np.flatnonzero(place) for place in positions.values()]
    at = np.concatenate(places)
    columns = {
        "user_id": np.full(len(at), user_id, dtype=object),
        "buffer": np.repeat(np.array(list(positions), dtype=object), [len(place) for place in places]),
        "position": np.concatenate([place[place > 0] for place in positions.values()]).astype("int32"),
    }
    return columns | {name: values[at] for name, values in kept.items()}


def buffer_updater(caps: dict[str, int], idle_seconds: int | None = None, table: Callable = pd.DataFrame):
    """The per-user state function: merge new records, trim to the caps, emit the buffers.

    It runs once for each user of a batch, most of whom have few records, so it works on arrays: data frames take
    many times longer to set up than to fill. Spark calls it for whole buckets of users (see :mod:`repeatwise.streaming.buckets`). After ``idle_seconds`` without a record the user leaves the state,
    and a row without a buffer says so. ``table`` makes what is emitted from its columns.
    """

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (user_id,) = key
        if state.hasTimedOut:
            state.remove()
            yield table({f.name: [user_id if f.name == "user_id" else None] for f in BUFFER_SCHEMA.fields})
            return
        old = state.get if state.exists else [[]] * len(RECORD_TYPES)
        kept = {name: np.array(values, dtype=kind) for (name, kind), values in zip(RECORD_TYPES.items(), old, strict=True)}
        for batch in batches:
            # Trimmed after every part, so that a long backlog takes no more memory than the caps.
            kept, positions = _keep({name: np.concatenate([np.asarray(batch[name], dtype=kind), kept[name]]) for name, kind in RECORD_TYPES.items()}, caps)
        state.update(tuple(values.tolist() for values in kept.values()))
        if idle_seconds is not None:
            state.setTimeoutDuration(idle_seconds * 1000)
        if len(kept["ts"]):
            yield table(_buffer_rows(user_id, kept, positions))

    return update


def engine_dir(spark: SparkSession, folder: str, caps: dict[str, int] = BUFFER_CAPS, as_of: datetime | str | None = None) -> str:
    """The engine's output folder; each choice of caps and clock has its own."""
    choice = hashlib.sha1(json.dumps([sorted(caps.items()), str(as_of)]).encode()).hexdigest()[:8]
    return output_path(spark, folder, f"feature_engine-v{DERIVED_TABLE_VERSION}-{choice}")


def run_feature_engine(
    spark: SparkSession,
    messages: DataFrame,
    out_dir: str,
    caps: dict[str, int] = BUFFER_CAPS,
    as_of: datetime | str | None = None,
    trigger: dict | None = None,
    idle_seconds: int | None = None,
) -> StreamingQuery:
    """Run the engine over the available input, or with a ``trigger`` until stopped.

    Per micro-batch it writes the emitted buffers and the pair feature rows
    under ``batch_id=<n>`` (replaced on retry). The feature clock is
    ``as_of`` when given, else the latest arrival time in the batch. With
    ``idle_seconds``, users without a record for so long leave the state; this
    needs a ``trigger``, since a query that watches the clock never ends.
    """
    if idle_seconds is not None and trigger is None:
        raise ValueError("idle_seconds needs a trigger")
    events = accepted_events(parse_messages(messages)).where(F.col("user_id").isNotNull())
    events = events.select("user_id", *(epoch_micros(c).alias(c) if c in TIMES else c for c in RECORD_NAMES))
    buffers = by_bucket(events).applyInPandasWithState(
        for_buckets(buffer_updater(caps, idle_seconds, table=dict)),
        UPDATE_SCHEMA,
        bucket_schema(STATE_SCHEMA),
        "update",
        GroupStateTimeout.NoTimeout if idle_seconds is None else GroupStateTimeout.ProcessingTimeTimeout,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        held = batch.withColumns({c: from_epoch_micros(c) for c in TIMES}).persist()
        held.write.mode("overwrite").parquet(f"{out_dir}/buffers/batch_id={batch_id}")
        all_buffer = held.where(F.col("buffer") == "all")
        clock = F.lit(str(as_of)).cast("timestamp_ntz") if as_of is not None else all_buffer.agg(F.max("broker_ts")).scalar()
        feats = features_from_buffer(all_buffer, clock)
        rows = feats.select(F.lit(batch_id).cast("bigint").alias("batch_id"), *feats.columns, clock.alias("last_updated"))
        rows.write.mode("overwrite").parquet(f"{out_dir}/pair_features/batch_id={batch_id}")
        held.unpersist()

    return run_query(buffers.writeStream.outputMode("update").foreachBatch(write_batch), f"{out_dir}/_checkpoint", trigger)


def read_buffers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final buffers: for each user still in the state, the rows emitted by the last batch that touched the user."""
    rows = spark.read.schema(with_batch_id(BUFFER_SCHEMA)).parquet(f"{out_dir}/buffers")
    last = rows.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["user_id", "batch_id"], "left_semi").where(F.col("buffer").isNotNull()).select(*BUFFER_COLUMNS)


def pair_feature_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The pair feature change log the engine appends to, in the layout of the pair feature writes."""
    schema = StructType([f for f in PAIR_FEATURE_WRITES.fields if f.name != "batch_id"] + [StructField("batch_id", LongType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/pair_features").select(*[f.name for f in PAIR_FEATURE_WRITES.fields])


def stream_user_buffers(
    spark: SparkSession, folder: str, caps: dict[str, int] = BUFFER_CAPS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-user bounded buffers after consuming the whole event stream."""
    out_dir = engine_dir(spark, folder, caps)
    run_feature_engine(spark, read_stream(spark, folder, "event_messages", max_files_per_trigger), out_dir, caps)
    return read_buffers(spark, out_dir)


def stream_pair_features(
    spark: SparkSession, folder: str, as_of: datetime | str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Consume the event stream, keep pair features fresh, and return the current row of every pair
    with its write count and expiry (rows expire an hour after their last write)."""
    out_dir = engine_dir(spark, folder, as_of=as_of)
    run_feature_engine(spark, read_stream(spark, folder, "event_messages", max_files_per_trigger), out_dir, as_of=as_of)
    current = compacted_pairs(pair_feature_log(spark, out_dir))
    return current.withColumn("expires_at", F.timestamp_add("SECOND", F.lit(3600), F.col("last_updated")))


def live_stream_pair_features(spark: SparkSession, folder: str, as_of: datetime | str) -> DataFrame:
    """Pair rows of the engine's change log that are live at ``as_of``."""
    return live_pairs(pair_feature_log(spark, engine_dir(spark, folder)), as_of)


__all__ = ["run_feature_engine", "stream_user_buffers", "stream_pair_features", "stream_state_stats"]


def engine_state_stats(spark: SparkSession, out_dir: str, as_of: datetime | str, caps: dict[str, int] = BUFFER_CAPS) -> DataFrame:
    """Health counts read from the engine's checkpointed state and its pair feature log.

    The state holds, per user, every record still in one of the buffers; the
    'all' buffer is the newest ``caps['all']`` of them, so its size is
    min(records, cap), and a user holds purchases or views exactly when a
    stored record has that type.
    """
    state = spark.read.format("statestore").load(f"{out_dir}/_checkpoint")
    kinds = state.select(F.explode("value.groupState.event_type").alias("kinds"))  # one list for each user of a bucket
    per_user = kinds.select(
        F.size("kinds").alias("_n"),
        F.array_contains("kinds", "purchase").alias("_p"),
        F.array_contains("kinds", "view").alias("_v"),
    )
    users = per_user.agg(
        F.count(F.lit(1)).alias("active_users"),
        F.coalesce(F.sum(F.least(F.col("_n"), F.lit(caps["all"]))), F.lit(0)).cast("bigint").alias("retained_events"),
        F.count_if(F.col("_p") & F.lit(caps["purchase"] > 0)).alias("users_with_purchases"),
        F.count_if(F.col("_v") & F.lit(caps["view"] > 0)).alias("users_with_views"),
    )
    live = live_pairs(pair_feature_log(spark, out_dir), as_of).agg(F.count(F.lit(1)).alias("live_cache_rows"))
    return merge_single_rows(live, users)


def stream_state_stats(spark: SparkSession, folder: str, as_of: datetime | str = "2026-06-30 12:00:00") -> DataFrame:
    """Consume the event stream, then report live pair rows, active users, retained events and users
    holding purchases or views, read from the engine's own fault-tolerant state."""
    out_dir = engine_dir(spark, folder)
    run_feature_engine(spark, read_stream(spark, folder, "event_messages"), out_dir)
    return engine_state_stats(spark, out_dir, as_of)
