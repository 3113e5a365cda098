"""Point-in-time history features (the training profile).

For a set of probe instants (user, product, at), H is the user's valid events
with ``ts <= at``, ties included, of any product. The features are running
aggregates over the user's timeline evaluated at the probe, plus the same for
the probe's product. Probes are unioned into the event timeline as rows that
count for nothing, so one pass answers every probe: no range join, no
per-probe scan, and no row of H is ever paired with a probe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repeatwise.config import FEATURE_NAMES, configured_chunk_width
from repeatwise.functions.features import mean_or_zero, repeat_purchase_count, view_to_purchase_ratio
from repeatwise.functions.time import MICROS_PER_DAY, epoch_micros, parse_width
from repeatwise.operators.chunks import balanced_chunks
from repeatwise.operators.running import running_aggregate, running_aggregates_by_user_and_pair

_USER_SPECS = [
    ("event_count", "sum", "_one"),
    ("amount_sum", "sum", "_amt"),
    ("amount_max", "max", "_amt"),
    ("amount_min", "min", "_amt"),
    ("purchase_count", "sum", "_purch"),
    ("view_count", "sum", "_view"),
    ("total_spend", "sum", "_pamt"),
    ("_last_purchase_us", "max", "_pts"),
]
_PAIR_SPECS = [
    ("product_purchase_count", "sum", "_purch"),
    ("product_view_count", "sum", "_view"),
]


def _timeline(events: DataFrame, probes: DataFrame, probe_cols: list[str]) -> DataFrame:
    purchase = F.col("event_type") == F.lit("purchase")
    ev = events.select(
        "user_id",
        "product_id",
        F.col("ts").alias("_t"),
        F.lit(False).alias("_is_probe"),
        F.lit(None).cast(probes.select(F.struct(*probe_cols)).schema[0].dataType).alias("_probe"),
        F.lit(1).cast("bigint").alias("_one"),
        F.col("amount").alias("_amt"),
        purchase.cast("bigint").alias("_purch"),
        (F.col("event_type") == F.lit("view")).cast("bigint").alias("_view"),
        F.when(purchase, F.col("amount")).otherwise(F.lit(0.0)).alias("_pamt"),
        F.when(purchase, epoch_micros("ts")).alias("_pts"),
    )
    pr = probes.select(
        "user_id",
        "product_id",
        F.col("at").alias("_t"),
        F.lit(True).alias("_is_probe"),
        F.struct(*probe_cols).alias("_probe"),
        F.lit(0).cast("bigint").alias("_one"),
        F.lit(None).cast("double").alias("_amt"),
        F.lit(0).cast("bigint").alias("_purch"),
        F.lit(0).cast("bigint").alias("_view"),
        F.lit(0.0).alias("_pamt"),
        F.lit(None).cast("bigint").alias("_pts"),
    )
    return ev.unionByName(pr)


def history_features(
    events: DataFrame,
    probes: DataFrame,
    probe_cols: list[str],
    chunk_width=None,
    pair: bool = True,
) -> DataFrame:
    """The 14 training-profile features of each probe.

    ``probes`` needs ``user_id``, ``product_id`` and ``at`` (timestamp_ntz)
    and the columns ``probe_cols`` to carry through. With an empty H, counts
    and amounts are 0 and ``days_since_last_purchase`` is -1. With
    ``pair=False`` the per-product pass is skipped (its two counts are 0) and
    ``product_id`` may be null.
    """
    width = parse_width(configured_chunk_width(events.sparkSession, chunk_width))
    line = _timeline(events, probes, probe_cols)
    line, chunk = balanced_chunks(line, "_t", events, width)
    if pair:
        line = running_aggregates_by_user_and_pair(line, ["user_id"], ["product_id"], "_t", _USER_SPECS, _PAIR_SPECS, chunk)
    else:
        line = running_aggregate(line, ["user_id"], "_t", _USER_SPECS, chunk)
        line = line.withColumns({out: F.lit(0).cast("bigint") for out, _, _ in _PAIR_SPECS})
    at = line.where(F.col("_is_probe"))
    n = F.col("event_count")
    days = F.floor((epoch_micros("_t") - F.col("_last_purchase_us")) / F.lit(MICROS_PER_DAY)).cast("bigint")
    feats = {
        "event_count": n.cast("bigint"),
        "amount_max": F.coalesce(F.col("amount_max"), F.lit(0.0)),
        "amount_mean": mean_or_zero(F.coalesce(F.col("amount_sum"), F.lit(0.0)), n),
        "amount_min": F.coalesce(F.col("amount_min"), F.lit(0.0)),
        "amount_sum": F.coalesce(F.col("amount_sum"), F.lit(0.0)),
        "total_spend": F.col("total_spend").cast("double"),
        "avg_transaction_amount": mean_or_zero(F.col("total_spend"), F.col("purchase_count")),
        "days_since_last_purchase": F.coalesce(days, F.lit(-1).cast("bigint")),
        "repeat_purchase_count": repeat_purchase_count("product_purchase_count"),
        "purchase_count": F.col("purchase_count").cast("bigint"),
        "view_count": F.col("view_count").cast("bigint"),
        "product_view_count": F.col("product_view_count").cast("bigint"),
        "product_purchase_count": F.col("product_purchase_count").cast("bigint"),
        "view_to_purchase_ratio": view_to_purchase_ratio("view_count", "purchase_count"),
    }
    return at.select(
        *[F.col(f"_probe.{c}").alias(c) for c in probe_cols],
        *[feats[name].alias(name) for name in FEATURE_NAMES],
    )

