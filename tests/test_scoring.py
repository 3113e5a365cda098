"""Confidence bands, request validation, live lookups and fallbacks."""

from __future__ import annotations

from datetime import datetime

import pytest

from repeatwise.config import FEATURE_NAMES
from repeatwise.functions.features import three_band, two_band
from repeatwise.plans import store
from repeatwise.schemas import PAIR_FEATURE_WRITES, SCORE_REQUESTS

BANDS = [
    (0.29, "high", "high"),
    (0.3, "medium", "medium"),
    (0.375, "medium", "medium"),
    (0.4, "low", "medium"),
    (0.6, "low", "medium"),
    (0.61, "medium", "medium"),
    (0.7, "medium", "medium"),
    (0.71, "high", "high"),
]


def test_band_rules(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in BANDS], "p double")
    got = df.select(three_band("p").alias("a"), two_band("p").alias("b")).collect()
    assert [(r["a"], r["b"]) for r in got] == [(a, b) for _, a, b in BANDS]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("scoring"))
    feats = list(range(1, 15))
    write = (7, "u1", "p1", *[int(v) if n in {"event_count", "days_since_last_purchase", "repeat_purchase_count", "purchase_count", "view_count", "product_view_count", "product_purchase_count"} else float(v) for n, v in zip(FEATURE_NAMES, feats)], datetime(2024, 2, 1, 10, 0))
    spark.createDataFrame([write], PAIR_FEATURE_WRITES).write.parquet(f"{path}/pair_feature_writes.parquet")
    requests = [
        (1, "u1", "p1", datetime(2024, 2, 1, 10, 30), None, "view"),
        (2, "u1", "p9", datetime(2024, 2, 1, 10, 30), None, "view"),
        (3, "u9", "p9", datetime(2024, 2, 1, 10, 30), None, "view"),
        (4, "u1", "p1", datetime(2024, 2, 1, 11, 0, 1), None, "view"),
        (5, None, "p1", datetime(2024, 2, 1, 10, 30), None, "view"),
        (6, "u1", None, datetime(2024, 2, 1, 10, 30), None, "view"),
        (7, "U1 ", "p1", datetime(2024, 2, 1, 10, 30), None, "view"),
        (8, "u1", "p1", datetime(2024, 2, 1, 9, 59), None, "view"),
    ]
    spark.createDataFrame(requests, SCORE_REQUESTS).write.parquet(f"{path}/score_requests.parquet")
    return path


def test_live_rows_expire_after_an_hour(spark, folder):
    assert store.live_pair_features(spark, folder, as_of="2024-02-01 10:59:59").count() == 1
    assert store.live_pair_features(spark, folder, as_of="2024-02-01 11:00:00").count() == 0
    cache = store.export_pair_feature_cache(spark, folder, as_of="2024-02-01 10:30:00").first()
    assert cache["cache_key"] == "features:u1:p1"
    assert '"last_updated":"2024-02-01T10:00:00"' in cache["cache_value"]
