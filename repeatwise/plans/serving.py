"""Serving-profile features: what a live feature engine holds for each user.

The engine keeps, per user, the last 1,000 events by arrival (plus the last
100 purchases and 500 views). At an instant ``as_of`` it reads the buffered
events of the trailing 30 days (R, with no upper bound) and emits the 14
features for every (user, product) in the buffer. Amount statistics use only
purchases with a positive amount (R+).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repeatwise.config import (
    BUFFER_CAPS,
    FEATURE_NAMES,
    SERVING_LOOKBACK_DAYS,
    configured_chunk_width,
    output_path,
)
from repeatwise.functions.features import is_purchase, is_view, mean_or_zero, repeat_purchase_count, view_to_purchase_ratio
from repeatwise.functions.time import MICROS_PER_DAY, epoch_micros, ntz, parse_width, plus_days
from repeatwise.operators.buffers import last_n
from repeatwise.operators.chunks import busy_users
from repeatwise.operators.combine import merge_single_rows
from repeatwise.operators.running import sliding_aggregates_by_user_and_pair
from repeatwise.plans.store import live_pairs, pair_feature_writes
from repeatwise.sources.events import valid_events
from repeatwise.sources.tables import write_table

BUFFER_COLUMNS = ["user_id", "buffer", "event_id", "position", "product_id", "event_type", "amount", "ts"]


def event_buffers(valid: DataFrame, caps: dict[str, int] = BUFFER_CAPS) -> DataFrame:
    """Rows of each user's 'all', 'purchase' and 'view' buffers, position 1 = latest arrival."""
    arrival = [F.col("event_id").desc()]
    parts = []
    for name, cond in (("all", F.lit(True)), ("purchase", is_purchase()), ("view", is_view())):
        kept = last_n(valid.where(cond), ["user_id"], arrival, caps[name])
        parts.append(kept.select("user_id", F.lit(name).alias("buffer"), *BUFFER_COLUMNS[2:]))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def user_event_buffers(spark: SparkSession, folder: str, caps: dict[str, int] = BUFFER_CAPS) -> DataFrame:
    """Each user's last 1,000 events, 100 purchases and 500 views by arrival."""
    return event_buffers(valid_events(spark, folder), caps)


def features_from_buffer(buffered: DataFrame, as_of, lookback_days: int = SERVING_LOOKBACK_DAYS) -> DataFrame:
    """Serving features of every (user, product) in a buffer of events at ``as_of``.

    ``buffered`` holds the buffered events (user_id, product_id, event_type,
    amount, ts). Pair-level counts come from one group-by; user totals are a
    window over the user's pairs, which are at most the buffer size, so
    nothing is ever skewed beyond one buffer.
    """
    at = ntz(as_of) if not hasattr(as_of, "alias") else as_of
    in_r = F.col("ts") >= plus_days(at, -lookback_days)
    buy, view = is_purchase(), is_view()
    plus = in_r & buy & (F.col("amount") > 0)
    pairs = buffered.groupBy("user_id", "product_id").agg(
        F.count_if(in_r).alias("_n"),
        F.count_if(in_r & buy).alias("product_purchase_count"),
        F.count_if(in_r & view).alias("product_view_count"),
        F.max(F.when(plus, F.col("amount"))).alias("_max"),
        F.min(F.when(plus, F.col("amount"))).alias("_min"),
        F.sum(F.when(plus, F.col("amount"))).alias("_sum"),
        F.count_if(plus).alias("_np"),
        F.max(F.when(in_r & buy, F.col("ts"))).alias("_last"),
    )
    user = Window.partitionBy("user_id")
    tot = {c: F.sum(c).over(user) for c in ("_n", "product_purchase_count", "product_view_count", "_sum", "_np")}
    mx, mn, last = F.max("_max").over(user), F.min("_min").over(user), F.max("_last").over(user)
    spend = F.coalesce(tot["_sum"], F.lit(0.0))
    days = F.floor((epoch_micros(at) - epoch_micros(last)) / F.lit(MICROS_PER_DAY)).cast("bigint")
    feats = {
        "event_count": tot["_n"].cast("bigint"),
        "amount_max": F.coalesce(mx, F.lit(0.0)),
        "amount_mean": mean_or_zero(spend, tot["_np"]),
        "amount_min": F.coalesce(mn, F.lit(0.0)),
        "amount_sum": spend,
        "total_spend": spend,
        "avg_transaction_amount": mean_or_zero(spend, tot["_np"]),
        "days_since_last_purchase": F.coalesce(days, F.lit(-1).cast("bigint")),
        "repeat_purchase_count": repeat_purchase_count("product_purchase_count"),
        "purchase_count": tot["product_purchase_count"].cast("bigint"),
        "view_count": tot["product_view_count"].cast("bigint"),
        "product_view_count": F.col("product_view_count").cast("bigint"),
        "product_purchase_count": F.col("product_purchase_count").cast("bigint"),
        "view_to_purchase_ratio": view_to_purchase_ratio(tot["product_view_count"], tot["product_purchase_count"]),
    }
    return pairs.select("user_id", "product_id", *[feats[n].alias(n) for n in FEATURE_NAMES])


def serving_features(
    spark: SparkSession,
    folder: str,
    as_of: datetime | str = "2026-07-01 00:00:00",
    cap: int = BUFFER_CAPS["all"],
    lookback_days: int = SERVING_LOOKBACK_DAYS,
) -> DataFrame:
    """The 14 serving features of every (user, product) in each user's last ``cap`` events at ``as_of``."""
    buffered = last_n(valid_events(spark, folder), ["user_id"], [F.col("event_id").desc()], cap)
    return features_from_buffer(buffered, as_of, lookback_days)


_SLIDING_USER = [
    ("event_count", "sum", "_one"),
    ("purchase_count", "sum", "_purch"),
    ("view_count", "sum", "_view"),
    ("_max", "max", "_pamt"),
    ("_min", "min", "_pamt"),
    ("_sum", "sum", "_pamt"),
    ("_np", "sum", "_pone"),
    ("_last", "max", "_pts"),
]
#: Events up to which a user's trailing windows are added up for each event.
BUSY_ROWS = 1_000
_SLIDING_PAIR = [("product_purchase_count", "sum", "_purch"), ("product_view_count", "sum", "_view")]


def trailing_serving_features(valid: DataFrame, lookback_days: int = SERVING_LOOKBACK_DAYS, chunk_width=None, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """For every event, the serving features of its pair over [ts - lookback, ts], ties included."""
    buy, view = is_purchase(), is_view()
    plus = buy & (F.col("amount") > 0)
    data = valid.select(
        "event_id",
        "user_id",
        "product_id",
        "ts",
        F.lit(1).cast("bigint").alias("_one"),
        buy.cast("bigint").alias("_purch"),
        view.cast("bigint").alias("_view"),
        F.when(plus, F.col("amount")).alias("_pamt"),
        plus.cast("bigint").alias("_pone"),
        F.when(buy, epoch_micros("ts")).alias("_pts"),
    )
    width = parse_width(configured_chunk_width(valid.sparkSession, chunk_width))
    lookback = lookback_days * MICROS_PER_DAY
    data = sliding_aggregates_by_user_and_pair(
        data, busy_users(valid, busy_rows), ["user_id"], ["product_id"], "ts", lookback, _SLIDING_USER, _SLIDING_PAIR, width
    )
    spend = F.coalesce(F.col("_sum"), F.lit(0.0))
    days = F.floor((epoch_micros("ts") - F.col("_last")) / F.lit(MICROS_PER_DAY)).cast("bigint")
    feats = {
        "event_count": F.col("event_count").cast("bigint"),
        "amount_max": F.coalesce(F.col("_max"), F.lit(0.0)),
        "amount_mean": mean_or_zero(spend, F.col("_np")),
        "amount_min": F.coalesce(F.col("_min"), F.lit(0.0)),
        "amount_sum": spend,
        "total_spend": spend,
        "avg_transaction_amount": mean_or_zero(spend, F.col("_np")),
        "days_since_last_purchase": F.coalesce(days, F.lit(-1).cast("bigint")),
        "repeat_purchase_count": repeat_purchase_count("product_purchase_count"),
        "purchase_count": F.col("purchase_count").cast("bigint"),
        "view_count": F.col("view_count").cast("bigint"),
        "product_view_count": F.col("product_view_count").cast("bigint"),
        "product_purchase_count": F.col("product_purchase_count").cast("bigint"),
        "view_to_purchase_ratio": view_to_purchase_ratio("view_count", "purchase_count"),
    }
    return data.select("event_id", "user_id", "product_id", "ts", *[feats[n].alias(n) for n in FEATURE_NAMES])


def backfill_serving_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the trailing-30-day serving features of every event's pair as a feature history table."""
    history = trailing_serving_features(valid_events(spark, folder))
    out_dir = out_dir or output_path(spark, folder, "serving_feature_history")
    return write_table(history, f"{out_dir}/history")


def feature_state_stats(
    spark: SparkSession,
    folder: str,
    as_of: datetime | str = "2026-06-30 12:00:00",
    caps: dict[str, int] = BUFFER_CAPS,
) -> DataFrame:
    """Health counts of the live feature state: live pair rows, active users, retained events,
    users holding purchases and users holding views.

    Buffer sizes follow from per-user counts (a buffer holds min(count, cap)
    rows), so no buffer is materialised.
    """
    live = live_pairs(pair_feature_writes(spark, folder), as_of).agg(F.count(F.lit(1)).alias("live_cache_rows"))
    per_user = valid_events(spark, folder).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(is_purchase()).alias("_p"), F.count_if(is_view()).alias("_v")
    )
    users = per_user.agg(
        F.count(F.lit(1)).alias("active_users"),
        F.coalesce(F.sum(F.least(F.col("_n"), F.lit(caps["all"]))), F.lit(0)).cast("bigint").alias("retained_events"),
        F.count_if((F.col("_p") > 0) & F.lit(caps["purchase"] > 0)).alias("users_with_purchases"),
        F.count_if((F.col("_v") > 0) & F.lit(caps["view"] > 0)).alias("users_with_views"),
    )
    return merge_single_rows(live, users)
