"""Fixed schemas of every input table; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from repeatwise.config import (
    COUNT_FEATURES,
    FEATURE_NAMES,
    USER_VIEW_COUNT_FEATURES,
    USER_VIEW_FEATURES,
)


def _field(name: str, dtype, nullable: bool = True) -> StructField:
    return StructField(name, dtype, nullable)


def feature_fields(names, count_names) -> list[StructField]:
    return [_field(n, LongType() if n in count_names else DoubleType()) for n in names]


SHOP_EVENTS = StructType(
    [
        _field("event_id", LongType()),
        _field("user_id", StringType()),
        _field("product_id", StringType()),
        _field("event_type", StringType()),
        _field("amount", DoubleType()),
        _field("ts", TimestampNTZType()),
    ]
)

EVENT_MESSAGES = StructType(
    [
        _field("topic", StringType()),
        _field("kafka_partition", IntegerType()),
        _field("kafka_offset", LongType()),
        _field("msg_key", StringType()),
        _field("msg_value", StringType()),
        _field("broker_ts", TimestampNTZType()),
    ]
)

SCORE_REQUESTS = StructType(
    [
        _field("request_id", LongType()),
        _field("user_id", StringType()),
        _field("product_id", StringType()),
        _field("requested_at", TimestampNTZType()),
        _field("current_amount", DoubleType()),
        _field("event_type", StringType()),
    ]
)

USER_FEATURE_LOG = StructType(
    [
        _field("user_id", StringType()),
        _field("feature_timestamp", TimestampNTZType()),
        _field("created_timestamp", TimestampNTZType()),
    ]
    + feature_fields(USER_VIEW_FEATURES, USER_VIEW_COUNT_FEATURES)
)

PAIR_FEATURE_WRITES = StructType(
    [
        _field("batch_id", LongType()),
        _field("user_id", StringType()),
        _field("product_id", StringType()),
    ]
    + feature_fields(FEATURE_NAMES, COUNT_FEATURES)
    + [_field("last_updated", TimestampNTZType())]
)

HOLDOUT_SCORES = StructType(
    [
        _field("row_id", LongType()),
        _field("model_version", StringType()),
        _field("user_id", StringType()),
        _field("product_id", StringType()),
        _field("cutoff_time", TimestampNTZType()),
        _field("will_repurchase", IntegerType()),
        _field("probability", DoubleType()),
    ]
)

TABLES = {
    "shop_events": SHOP_EVENTS,
    "event_messages": EVENT_MESSAGES,
    "score_requests": SCORE_REQUESTS,
    "user_feature_log": USER_FEATURE_LOG,
    "pair_feature_writes": PAIR_FEATURE_WRITES,
    "holdout_scores": HOLDOUT_SCORES,
}
