"""Feature tables: the user behaviour view, its online copy, as-of retrieval,
and the per-(user, product) feature change log with one-hour expiry.

The user view holds daily snapshots (``feature_timestamp``) that may be
restated later (``created_timestamp``); the newest snapshot wins, then the
newest restatement. Pair rows expire ``PAIR_FEATURE_TTL_SECONDS`` after their
last write and are resolved last-write-wins by (last_updated, batch_id).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repeatwise.config import (
    FEATURE_NAMES,
    PAIR_FEATURE_TTL_SECONDS,
    REQUEST_VIEW_TTL_DAYS,
    USER_VIEW_COUNT_FEATURES,
    USER_VIEW_FEATURES,
    USER_VIEW_TTL_DAYS,
    configured_chunk_width,
    output_path,
    utc_now,
)
from repeatwise.functions.features import is_purchase, zero_if_missing
from repeatwise.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    epoch_micros,
    iso_text,
    ntz,
    parse_width,
    plus_days,
    plus_seconds,
)
from repeatwise.operators.latest import asof_latest, latest_per_key, within_reach
from repeatwise.plans.training import labels_of
from repeatwise.schemas import USER_FEATURE_LOG
from repeatwise.sources.events import valid_events
from repeatwise.sources.tables import (
    publish_version,
    read_days,
    read_latest_version,
    read_table,
    write_days,
    write_table,
)

PAIR = ["user_id", "product_id"]
USER_VIEW_COLUMNS = ["user_id", "feature_timestamp", "created_timestamp", *USER_VIEW_FEATURES]
SNAPSHOT_ORDER = ["feature_timestamp", "created_timestamp"]
WRITE_ORDER = ["last_updated", "batch_id"]


# ---------------------------------------------------------------- user view


def fill_missing_features(spark: SparkSession, folder: str) -> DataFrame:
    """The user feature log with null, NaN and infinite feature values replaced by 0."""
    log = read_table(spark, folder, "user_feature_log")
    return log.select(
        "user_id",
        "feature_timestamp",
        "created_timestamp",
        *[zero_if_missing(c, c not in USER_VIEW_COUNT_FEATURES).alias(c) for c in USER_VIEW_FEATURES],
    )


def latest_snapshots(log: DataFrame, end, ttl_days: int = USER_VIEW_TTL_DAYS) -> DataFrame:
    """Each user's newest snapshot stamped within [end - ttl, end]."""
    end_ts = ntz(end)
    window = log.where((F.col("feature_timestamp") >= plus_days(end_ts, -ttl_days)) & (F.col("feature_timestamp") <= end_ts))
    return latest_per_key(window.select(*USER_VIEW_COLUMNS), ["user_id"], SNAPSHOT_ORDER)


def materialize_user_features(
    spark: SparkSession,
    folder: str,
    end: datetime | str = "2026-07-01 00:00:00",
    out_dir: str | None = None,
) -> DataFrame:
    """Load each user's newest snapshot of the last 30 days before ``end`` into the online table.

    The online table is replaced atomically: a new committed version is
    written and readers switch to it as a whole.
    """
    online = latest_snapshots(read_table(spark, folder, "user_feature_log"), end)
    out_dir = out_dir or output_path(spark, folder, "online_user_features")
    version = utc_now().strftime("%Y%m%dT%H%M%S%f")
    return publish_version(online, out_dir, version)


def online_user_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The current online user table (the newest committed version)."""
    out_dir = out_dir or output_path(spark, folder, "online_user_features")
    return read_latest_version(spark, out_dir, USER_FEATURE_LOG)


def lookup_user_features(spark: SparkSession, folder: str, end: datetime | str = "2026-07-01 00:00:00") -> DataFrame:
    """Online user features of each request, looked up by user alone (the product plays no part)."""
    online = materialize_user_features(spark, folder, end)
    requests = read_table(spark, folder, "score_requests").where(F.col("user_id").isNotNull())
    row = online.select(F.col("user_id").alias("_uid"), "feature_timestamp", *USER_VIEW_FEATURES)
    joined = requests.select("request_id", "user_id").join(row, F.col("user_id") == F.col("_uid"), "left")
    return joined.select(
        "request_id", "user_id", F.col("_uid").isNotNull().alias("found"), "feature_timestamp", *USER_VIEW_FEATURES
    )


def snapshot_asof(probes: DataFrame, probe_time: str, log: DataFrame, ttl_days: int) -> DataFrame:
    """Each probe's newest user snapshot stamped within [probe_time - ttl, probe_time]."""
    return asof_latest(
        probes,
        probe_time,
        log.select(*USER_VIEW_COLUMNS),
        "feature_timestamp",
        ["user_id"],
        SNAPSHOT_ORDER,
        USER_VIEW_FEATURES,
        chunk_micros=parse_width(configured_chunk_width(log.sparkSession)),
        max_age_micros=ttl_days * MICROS_PER_DAY,
    )


def historical_feature_retrieval(spark: SparkSession, folder: str, ttl_days: int = USER_VIEW_TTL_DAYS) -> DataFrame:
    """Each request's newest user snapshot at or before the request time, within the view's TTL."""
    requests = read_table(spark, folder, "score_requests").select("request_id", "user_id", "requested_at")
    log = within_reach(read_table(spark, folder, "user_feature_log"), "feature_timestamp", requests, "requested_at", ttl_days * MICROS_PER_DAY)
    out = snapshot_asof(requests, "requested_at", log, ttl_days)
    return out.select("request_id", "user_id", "requested_at", "feature_timestamp", *USER_VIEW_FEATURES)


def feature_store_training_set(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Repurchase labels with user features from the feature store as of each first purchase."""
    labels = labels_of(valid_events(spark, folder)).select(*PAIR, "cutoff_time", "will_repurchase")
    log = read_table(spark, folder, "user_feature_log")
    rows = snapshot_asof(labels, "cutoff_time", log, USER_VIEW_TTL_DAYS).select(
        *PAIR, "cutoff_time", "will_repurchase", "feature_timestamp", *USER_VIEW_FEATURES
    )
    out_dir = out_dir or output_path(spark, folder, "feature_store_training")
    return write_table(rows, f"{out_dir}/training_set")


def request_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """What features of a request can be computed from: the request, and its user's snapshot of the last day."""
    requests = read_table(spark, folder, "score_requests").where(F.col("user_id").isNotNull())
    probes = requests.select("request_id", "user_id", "requested_at", "current_amount", F.col("event_type").alias("request_event_type"))
    log = within_reach(
        read_table(spark, folder, "user_feature_log"), "feature_timestamp", probes, "requested_at", REQUEST_VIEW_TTL_DAYS * MICROS_PER_DAY
    )
    return snapshot_asof(probes, "requested_at", log, REQUEST_VIEW_TTL_DAYS)


def on_demand_request_features(spark: SparkSession, folder: str) -> DataFrame:
    """Request amount over the user's average transaction (from a snapshot of the last day) and a purchase flag.

    Other features of :func:`request_inputs` can come from a function of the
    caller's own, see :func:`repeatwise.operators.on_demand.with_on_demand_features`.
    """
    avg = F.col("avg_transaction_amount")
    divisor = F.when(avg == 0, F.lit(1.0)).otherwise(avg)
    return request_inputs(spark, folder).select(
        "request_id",
        (F.col("current_amount") / divisor).alias("amount_vs_avg_ratio"),
        F.coalesce((F.col("request_event_type") == F.lit("purchase")).cast("int"), F.lit(0)).alias("is_purchase_event"),
    )


# ------------------------------------------------------- behaviour snapshots


def _behaviour_columns(as_of: F.Column) -> dict[str, F.Column]:
    """The 15 view features from raw per-user aggregates named _n, _sum, _max, _min, _p, _v,
    _spend, _first_p, _last_p, _weekend, _dv, _dp (timestamps in epoch micros)."""
    n, p = F.col("_n"), F.col("_p")
    days = F.floor((epoch_micros(as_of) - F.col("_last_p")) / F.lit(MICROS_PER_DAY)).cast("bigint")
    gap = (F.col("_last_p") - F.col("_first_p")) / F.lit(float(MICROS_PER_DAY))
    return {
        "event_count": n.cast("bigint"),
        "amount_max": F.coalesce(F.col("_max"), F.lit(0.0)),
        "amount_mean": F.when(n > 0, F.col("_sum") / n).otherwise(F.lit(0.0)),
        "amount_min": F.coalesce(F.col("_min"), F.lit(0.0)),
        "amount_sum": F.coalesce(F.col("_sum"), F.lit(0.0)),
        "total_spend": F.coalesce(F.col("_spend"), F.lit(0.0)),
        "avg_transaction_amount": F.when(p > 0, F.col("_spend") / p).otherwise(F.lit(0.0)),
        "days_since_last_purchase": F.coalesce(days, F.lit(-1).cast("bigint")),
        "purchase_count": p.cast("bigint"),
        "view_count": F.col("_v").cast("bigint"),
        "view_to_purchase_ratio": F.col("_v").cast("double") / F.greatest(F.lit(1), p).cast("double"),
        "distinct_products_viewed": F.col("_dv").cast("bigint"),
        "distinct_products_purchased": F.col("_dp").cast("bigint"),
        "avg_days_between_purchases": F.when(p >= 2, gap / (p - 1)).otherwise(F.lit(0.0)),
        "weekend_purchase_ratio": F.when(p > 0, F.col("_weekend") / p).otherwise(F.lit(0.0)),
    }


def user_behaviour_at(valid: DataFrame, as_of) -> DataFrame:
    """The 15 behaviour features of every user over valid events with ts <= as_of."""
    as_of_ts = ntz(as_of)
    hist = valid.where(F.col("ts") <= as_of_ts)
    buy = is_purchase()
    view = F.col("event_type") == F.lit("view")
    raw = hist.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("amount").alias("_sum"),
        F.max("amount").alias("_max"),
        F.min("amount").alias("_min"),
        F.count_if(buy).alias("_p"),
        F.count_if(view).alias("_v"),
        F.sum(F.when(buy, F.col("amount"))).alias("_spend"),
        F.min(F.when(buy, epoch_micros("ts"))).alias("_first_p"),
        F.max(F.when(buy, epoch_micros("ts"))).alias("_last_p"),
        F.count_if(buy & (F.weekday("ts") >= 5)).alias("_weekend"),
        F.count_distinct(F.when(view, F.col("product_id"))).alias("_dv"),
        F.count_distinct(F.when(buy, F.col("product_id"))).alias("_dp"),
    )
    cols = _behaviour_columns(as_of_ts)
    return raw.select("user_id", *[cols[c].alias(c) for c in USER_VIEW_FEATURES])


def refresh_user_behavior_view(
    spark: SparkSession,
    folder: str,
    as_of: datetime | str = "2026-07-01 00:00:00",
    out_dir: str | None = None,
) -> DataFrame:
    """Append a snapshot of every user's behaviour features at ``as_of`` to the view's source table."""
    run = utc_now()
    feats = user_behaviour_at(valid_events(spark, folder), as_of)
    snap = feats.select(
        "user_id", ntz(as_of).alias("feature_timestamp"), ntz(run).alias("created_timestamp"), *USER_VIEW_FEATURES
    )
    out_dir = out_dir or output_path(spark, folder, "user_behavior_view")
    path = f"{out_dir}/snapshots"
    snap.write.mode("append").parquet(path)
    table = spark.read.schema(snap.schema).parquet(path)
    return table.where((F.col("feature_timestamp") == ntz(as_of)) & (F.col("created_timestamp") == ntz(run)))


def daily_behaviour_snapshots(valid: DataFrame, start: str, end: str) -> DataFrame:
    """Raw behaviour aggregates at each day start S in [start, end] for users active in [S - 1 day, S).

    Snapshots sit on day boundaries, so the history at S is everything up to
    the end of the day before plus the events stamped exactly at S. Events
    are first summed per (user, day) (with the midnight part kept apart), then
    a running window over each user's days (at most one row per day, however
    active the user is) gives the totals through each day.
    """
    buy, view = is_purchase(), F.col("event_type") == F.lit("view")
    day = F.to_date("ts")
    midnight = F.col("ts") == day.cast("timestamp_ntz")
    us = epoch_micros("ts")
    measures = {
        "_n": (F.lit(1), "sum"),
        "_sum": (F.col("amount"), "sum"),
        "_max": (F.col("amount"), "max"),
        "_min": (F.col("amount"), "min"),
        "_p": (buy.cast("bigint"), "sum"),
        "_v": (view.cast("bigint"), "sum"),
        "_spend": (F.when(buy, F.col("amount")).otherwise(F.lit(0.0)), "sum"),
        "_first_p": (F.when(buy, us), "min"),
        "_last_p": (F.when(buy, us), "max"),
        "_weekend": ((buy & (F.weekday("ts") >= 5)).cast("bigint"), "sum"),
    }
    agg = {"sum": F.sum, "max": F.max, "min": F.min}
    daily = valid.groupBy("user_id", day.alias("_day")).agg(
        *[agg[kind](expr).alias(name) for name, (expr, kind) in measures.items()],
        *[agg[kind](F.when(midnight, expr)).alias(f"{name}_mid") for name, (expr, kind) in measures.items()],
    )
    firsts = valid.groupBy("user_id", "product_id").agg(
        F.min(F.when(view, F.col("ts"))).alias("_fv"), F.min(F.when(buy, F.col("ts"))).alias("_fp")
    )
    marks = firsts.select(
        "user_id",
        F.explode(
            F.array(
                F.struct(F.lit("v").alias("kind"), F.col("_fv").alias("t")),
                F.struct(F.lit("p").alias("kind"), F.col("_fp").alias("t")),
            )
        ).alias("m"),
    ).where(F.col("m.t").isNotNull())
    mday, mmid = F.to_date("m.t"), F.col("m.t") == F.to_date("m.t").cast("timestamp_ntz")
    marked = marks.groupBy("user_id", mday.alias("_day")).agg(
        F.count_if(F.col("m.kind") == "v").alias("_dv"),
        F.count_if(F.col("m.kind") == "p").alias("_dp"),
        F.count_if((F.col("m.kind") == "v") & mmid).alias("_dv_mid"),
        F.count_if((F.col("m.kind") == "p") & mmid).alias("_dp_mid"),
    )
    # Every first view or purchase is an event of its day, so marked days are active days.
    days = daily.join(marked, ["user_id", "_day"], "left").fillna(0, subset=["_dv", "_dp", "_dv_mid", "_dp_mid"])
    kinds = {**{n: k for n, (_, k) in measures.items()}, "_dv": "sum", "_dp": "sum"}
    through = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.select(
        "user_id",
        F.date_add("_day", 1).alias("_snap_day"),
        *[agg[k](F.col(n)).over(through).alias(n) for n, k in kinds.items()],
    ).where((F.col("_snap_day") >= F.lit(start).cast("date")) & (F.col("_snap_day") <= F.lit(end).cast("date")))
    mids = days.select("user_id", F.col("_day").alias("_snap_day"), *[F.col(f"{n}_mid").alias(f"_mid{n}") for n in kinds])
    both = totals.join(mids, ["user_id", "_snap_day"], "left")

    def plus(n: str, k: str) -> F.Column:
        if k == "sum":
            return F.col(n) + F.coalesce(F.col(f"_mid{n}"), F.lit(0))
        return (F.greatest if k == "max" else F.least)(F.col(n), F.col(f"_mid{n}"))

    return both.select(
        "user_id", F.col("_snap_day").cast("timestamp_ntz").alias("at"), *[plus(n, k).alias(n) for n, k in kinds.items()]
    )


def backfill_user_behavior_view(
    spark: SparkSession,
    folder: str,
    start: str = "2026-01-02",
    end: str = "2026-07-01",
    out_dir: str | None = None,
) -> DataFrame:
    """Daily snapshots from ``start`` to ``end``: one per user active on the day before.

    Each snapshot covers the user's whole history up to its time (see
    :func:`daily_behaviour_snapshots`); a run replaces all days of its range,
    also those that have no active user any more.
    """
    run = utc_now()
    hist = daily_behaviour_snapshots(valid_events(spark, folder), start, end)
    cols = _behaviour_columns(F.col("at"))
    snaps = hist.select(
        "user_id",
        F.col("at").alias("feature_timestamp"),
        ntz(run).alias("created_timestamp"),
        *[cols[c].alias(c) for c in USER_VIEW_FEATURES],
        F.to_date("at").alias("feature_date"),
    )
    out_dir = out_dir or output_path(spark, folder, "user_behavior_view")
    path = f"{out_dir}/daily"
    write_days(snaps, path, "feature_date", start, end)
    table = read_days(spark, path, "feature_date", snaps.schema)
    return table.where(F.col("feature_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).select(*USER_VIEW_COLUMNS)


# ------------------------------------------------------------ pair features


def pair_feature_writes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pair_feature_writes")


def compacted_pairs(writes: DataFrame) -> DataFrame:
    """One current row per pair: the last write by (last_updated, batch_id), with its distinct write count."""
    distinct = writes.dropDuplicates()
    payload = ["batch_id", *FEATURE_NAMES]
    best = F.max(F.struct(*WRITE_ORDER, *[c for c in payload if c != "batch_id"])).alias("_w")
    out = distinct.groupBy(*PAIR).agg(best, F.count(F.lit(1)).alias("write_count"))
    return out.select(
        *PAIR,
        F.col("_w.batch_id").alias("batch_id"),
        F.col("_w.last_updated").alias("last_updated"),
        "write_count",
        *[F.col(f"_w.{c}").alias(c) for c in FEATURE_NAMES],
    )


def compact_pair_feature_writes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the pair feature change log as one current row per pair (idempotent on retry)."""
    out_dir = out_dir or output_path(spark, folder, "pair_features")
    return write_table(compacted_pairs(pair_feature_writes(spark, folder)), f"{out_dir}/compacted")


def live_pairs(writes: DataFrame, as_of, ttl_seconds: int = PAIR_FEATURE_TTL_SECONDS) -> DataFrame:
    """Pairs whose latest write at or before ``as_of`` has not expired.

    Only writes of the last ``ttl_seconds`` can be live, so the scan is
    bounded on both sides of ``last_updated`` (pushed down to the files).
    """
    at = ntz(as_of)
    recent = writes.where((F.col("last_updated") <= at) & (F.col("last_updated") > plus_seconds(at, -ttl_seconds)))
    latest = latest_per_key(recent.select(*PAIR, *WRITE_ORDER, *FEATURE_NAMES), PAIR, WRITE_ORDER)
    expires = plus_seconds("last_updated", ttl_seconds)
    return latest.select(*PAIR, "last_updated", expires.alias("expires_at"), *FEATURE_NAMES).where(at < F.col("expires_at"))


def live_pair_features(spark: SparkSession, folder: str, as_of: datetime | str = "2026-06-30 12:00:00") -> DataFrame:
    """Pair feature rows still unexpired at ``as_of``."""
    return live_pairs(pair_feature_writes(spark, folder), as_of)


def cache_records(live: DataFrame) -> DataFrame:
    """Key-value records 'features:{user}:{product}' with a JSON value and an expiry."""
    value = F.to_json(
        F.struct(*[F.col(c) for c in FEATURE_NAMES], F.col("user_id"), F.col("product_id"), iso_text("last_updated").alias("last_updated"))
    )
    return live.select(
        F.concat(F.lit("features:"), F.col("user_id"), F.lit(":"), F.col("product_id")).alias("cache_key"),
        value.alias("cache_value"),
        "expires_at",
    )


def export_pair_feature_cache(
    spark: SparkSession,
    folder: str,
    as_of: datetime | str = "2026-06-30 12:00:00",
    out_dir: str | None = None,
) -> DataFrame:
    """Write every live pair as a key, JSON value and expiry to a folder sink."""
    records = cache_records(live_pair_features(spark, folder, as_of))
    out_dir = out_dir or output_path(spark, folder, "pair_feature_cache")
    return write_table(records, f"{out_dir}/records")


def pair_features_asof(probes: DataFrame, probe_time: str, writes: DataFrame, ttl_seconds: int = PAIR_FEATURE_TTL_SECONDS) -> DataFrame:
    """Each probe's latest pair write at or before ``probe_time``, if it has not expired then.

    Adds the 14 features, ``last_updated``, ``batch_id`` and ``live``.
    """
    recent = within_reach(writes, "last_updated", probes, probe_time, ttl_seconds * MICROS_PER_SECOND)
    matched = asof_latest(
        probes,
        probe_time,
        recent.select(*PAIR, *WRITE_ORDER, *FEATURE_NAMES),
        "last_updated",
        PAIR,
        WRITE_ORDER,
        FEATURE_NAMES,
        chunk_micros=parse_width(configured_chunk_width(writes.sparkSession)),
        max_age_micros=ttl_seconds * MICROS_PER_SECOND,
    )
    live = F.col("last_updated").isNotNull() & (F.col(probe_time) < plus_seconds("last_updated", ttl_seconds))
    return matched.withColumn("live", live)


__all__ = [
    "fill_missing_features",
    "materialize_user_features",
    "lookup_user_features",
    "historical_feature_retrieval",
    "feature_store_training_set",
    "on_demand_request_features",
    "refresh_user_behavior_view",
    "backfill_user_behavior_view",
    "compact_pair_feature_writes",
    "live_pair_features",
    "export_pair_feature_cache",
]
