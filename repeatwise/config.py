"""Shared constants, defaults and the location of written tables."""

from __future__ import annotations

import hashlib
import os
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# The 14 model features, in the order the model reads them.
FEATURE_NAMES = [
    "event_count",
    "amount_max",
    "amount_mean",
    "amount_min",
    "amount_sum",
    "total_spend",
    "avg_transaction_amount",
    "days_since_last_purchase",
    "repeat_purchase_count",
    "purchase_count",
    "view_count",
    "product_view_count",
    "product_purchase_count",
    "view_to_purchase_ratio",
]

# Which of the 14 features are whole counts (stored as bigint).
COUNT_FEATURES = {
    "event_count",
    "days_since_last_purchase",
    "repeat_purchase_count",
    "purchase_count",
    "view_count",
    "product_view_count",
    "product_purchase_count",
}

# The 15 features of the user behaviour view, in stored order.
USER_VIEW_FEATURES = [
    "event_count",
    "amount_max",
    "amount_mean",
    "amount_min",
    "amount_sum",
    "total_spend",
    "avg_transaction_amount",
    "days_since_last_purchase",
    "purchase_count",
    "view_count",
    "view_to_purchase_ratio",
    "distinct_products_viewed",
    "distinct_products_purchased",
    "avg_days_between_purchases",
    "weekend_purchase_ratio",
]

USER_VIEW_COUNT_FEATURES = {
    "event_count",
    "days_since_last_purchase",
    "purchase_count",
    "view_count",
    "distinct_products_viewed",
    "distinct_products_purchased",
}

# Fallback feature vectors used when a request has no live features, in
# FEATURE_NAMES order. The default profile uses 7 for days_since_last_purchase,
# the alternative profile 5.
FALLBACK_FEATURES = [5.0, 250.0, 150.0, 50.0, 750.0, 750.0, 150.0, 7.0, 1.0, 3.0, 8.0, 2.0, 1.0, 2.67]
FALLBACK_FEATURES_ALT = [5.0, 250.0, 150.0, 50.0, 750.0, 750.0, 150.0, 5.0, 1.0, 3.0, 8.0, 2.0, 1.0, 2.67]

# Columns the user feature view accepts from a training table.
FEATURE_VIEW_ALLOW_LIST = [
    "view_count",
    "purchase_count",
    "total_spend",
    "avg_transaction_amount",
    "view_to_purchase_ratio",
    "days_since_last_purchase",
    "amount_mean",
    "amount_max",
    "amount_min",
    "amount_sum",
    "event_count",
]

PURCHASE = "purchase"
VIEW = "view"

LABEL_HORIZON_DAYS = 30
SERVING_LOOKBACK_DAYS = 30
BUFFER_CAPS = {"all": 1000, "purchase": 100, "view": 500}
PAIR_FEATURE_TTL_SECONDS = 3600
USER_VIEW_TTL_DAYS = 30
REQUEST_VIEW_TTL_DAYS = 1

# Forest parameters of the repurchase model.
FOREST_PARAMS = {
    "n_estimators": 100,
    "max_depth": 10,
    "min_samples_leaf": 2,
    "min_samples_split": 5,
    "random_state": 42,
    "class_weight": "balanced",
}
SPLIT_SEED = 42
TEST_SHARE = 0.2
CV_FOLDS = 5

# Width of the time chunks that running and sliding aggregates are split into,
# so that one very active key is spread over many tasks. A session can choose
# another width (for example "1 hour" when single keys are very hot) with
# spark.repeatwise.chunkWidth.
DEFAULT_CHUNK = "1 day"
CHUNK_CONF = "spark.repeatwise.chunkWidth"

WORKSPACE_CONF = "spark.repeatwise.workspace"

# Part of the name of every table derived once per input version (valid
# events, training rows, cross-validation results) and of every stream's
# output folder; change it whenever the logic that builds them or a stream's
# state layout changes, so older copies and checkpoints are never reused.
DERIVED_TABLE_VERSION = "5"


def workspace(spark: SparkSession) -> str:
    """Shared folder for written tables, models and stream checkpoints.

    Taken from ``spark.repeatwise.workspace`` if set, else from the session's
    checkpoint folder (``spark.checkpoint.dir``), which a cluster points at
    shared storage.
    """
    folder = spark.conf.get(WORKSPACE_CONF, None)
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        folder = jdir.get() if jdir.isDefined() else None
    if not folder:
        raise ValueError(
            "No shared folder configured: set spark.checkpoint.dir (or "
            f"{WORKSPACE_CONF}) to storage every executor can reach"
        )
    return folder.rstrip("/")


def configured_chunk_width(spark: SparkSession, width=None):
    """The chunk width to use: the argument if given, else the session setting, else one day."""
    if width is not None:
        return width
    return spark.conf.get(CHUNK_CONF, None) or DEFAULT_CHUNK


def source_tag(folder: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    norm = folder.rstrip("/")
    base = os.path.basename(norm) or "root"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    return f"{safe}-{digest}"


def output_path(spark: SparkSession, source_folder: str, name: str) -> str:
    """Where a job over ``source_folder`` writes its table ``name``."""
    return f"{workspace(spark)}/repeatwise/{source_tag(source_folder)}/{name}"


def utc_now() -> datetime:
    """Wall-clock time in UTC without zone, to the microsecond."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
