"""Hand-built events that sit on the edges: ties at the cutoff, the exact
30-day label bound, zero amounts, a view-only user and a window lower bound."""

from __future__ import annotations

from datetime import datetime

import pytest

from repeatwise.config import FEATURE_NAMES
from repeatwise.plans import evaluation, events, serving, store, training
from repeatwise.schemas import SHOP_EVENTS

ROWS = [
    (1, "u1", "p1", "view", 0.0, "2024-01-01 10:00:00"),
    (2, "u1", "p1", "purchase", 100.0, "2024-01-02 10:00:00"),
    (3, "u1", "p2", "view", 0.0, "2024-01-05 09:00:00"),
    (4, "u1", "p2", "purchase", 50.0, "2024-01-06 12:00:00"),
    (5, "u1", "p1", "purchase", 120.0, "2024-02-01 10:00:00"),
    (6, "u1", "p2", "purchase", 40.0, "2024-02-05 12:00:01"),
    (7, "u2", "p1", "purchase", 30.0, "2024-01-10 08:00:00"),
    (8, "u2", "p1", "purchase", 30.0, "2024-01-10 08:00:00"),
    (9, "u2", "p3", "purchase", 0.0, "2024-01-10 08:00:00"),
    (10, "u3", "p2", "view", 0.0, "2024-02-04 00:00:00"),
]

TRAINING = {
    ("u1", "p1"): ([2, 100, 50, 0, 100, 100, 100, 0, 0, 1, 1, 1, 1, 1], 1),
    ("u1", "p2"): ([4, 100, 37.5, 0, 150, 150, 75, 0, 0, 2, 2, 1, 1, 1], 0),
    ("u2", "p1"): ([3, 30, 20, 0, 60, 60, 20, 0, 1, 3, 0, 0, 2, 0], 0),
    ("u2", "p3"): ([3, 30, 20, 0, 60, 60, 20, 0, 0, 3, 0, 0, 1, 0], 0),
}

SERVING = {
    ("u1", "p1"): [2, 120, 80, 40, 160, 160, 80, 3, 0, 2, 0, 0, 1, 0],
    ("u1", "p2"): [2, 120, 80, 40, 160, 160, 80, 3, 0, 2, 0, 0, 1, 0],
    ("u2", "p1"): [3, 30, 30, 30, 60, 60, 30, 30, 1, 3, 0, 0, 2, 0],
    ("u2", "p3"): [3, 30, 30, 30, 60, 60, 30, 30, 0, 3, 0, 0, 1, 0],
    ("u3", "p2"): [1, 0, 0, 0, 0, 0, 0, -1, 0, 0, 1, 1, 0, 1],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("boundary"))
    rows = [(i, u, p, t, a, datetime.fromisoformat(ts)) for i, u, p, t, a, ts in ROWS]
    spark.createDataFrame(rows, SHOP_EVENTS).coalesce(1).write.parquet(f"{path}/shop_events.parquet")
    return path


def by_pair(df):
    return {(r["user_id"], r["product_id"]): r for r in df.collect()}


def test_training_rows_at_first_purchases(spark, folder):
    got = by_pair(training.build_training_set(spark, folder))
    assert set(got) == set(TRAINING)
    for pair, (feats, label) in TRAINING.items():
        assert [got[pair][n] for n in FEATURE_NAMES] == pytest.approx(feats)
        assert got[pair]["will_repurchase"] == label


def test_serving_features_on_the_lower_bound(spark, folder):
    got = by_pair(serving.serving_features(spark, folder, as_of="2024-02-09 08:00:00"))
    assert set(got) == set(SERVING)
    for pair, feats in SERVING.items():
        assert [got[pair][n] for n in FEATURE_NAMES] == pytest.approx(feats)


def test_serving_features_one_second_later(spark, folder):
    got = by_pair(serving.serving_features(spark, folder, as_of="2024-02-09 08:00:01"))
    for pair in (("u2", "p1"), ("u2", "p3")):
        values = {n: got[pair][n] for n in FEATURE_NAMES}
        assert values.pop("days_since_last_purchase") == -1
        assert all(v == 0 for v in values.values())


def test_profile_and_repeat_summary(spark, folder):
    row = events.profile_event_log(spark, folder).first()
    assert (row["total_events"], row["views"], row["purchases"], row["revenue"]) == (10, 3, 7, 370.0)
    assert (row["purchased_pairs"], row["repeat_pairs"], row["repeat_events"]) == (4, 3, 3)
    assert (row["purchasing_users"], row["repeat_users"]) == (2, 2)


def test_user_behaviour_over_whole_log(spark, folder):
    rows = {r["user_id"]: r for r in store.refresh_user_behavior_view(spark, folder, as_of="2024-03-01 00:00:00").collect()}
    u1 = rows["u1"]
    assert (u1["distinct_products_viewed"], u1["distinct_products_purchased"]) == (2, 2)
    assert u1["avg_days_between_purchases"] == pytest.approx(11.3611, abs=1e-4)
    assert u1["weekend_purchase_ratio"] == pytest.approx(0.25)


def test_backfill_snapshot_equals_refresh_at_same_time(spark, folder):
    daily = store.backfill_user_behavior_view(spark, folder, start="2024-01-02", end="2024-03-01")
    day = daily.where("feature_timestamp = timestamp_ntz'2024-02-06 00:00:00'").collect()
    assert {r["user_id"] for r in day} == {"u1"}
    snap = store.refresh_user_behavior_view(spark, folder, as_of="2024-02-06 00:00:00")
    ref = {r["user_id"]: r for r in snap.collect()}["u1"]
    for c in ("event_count", "total_spend", "purchase_count", "distinct_products_viewed", "avg_days_between_purchases", "days_since_last_purchase"):
        assert day[0][c] == pytest.approx(ref[c])


def test_labels_with_short_horizon_and_maturity(spark, folder):
    rows = by_pair(training.repurchase_labels(spark, folder, horizon_days=7))
    assert rows[("u1", "p1")]["will_repurchase"] == 0
    assert rows[("u2", "p1")]["will_repurchase"] == 0
    assert rows[("u1", "p1")]["label_mature"] is True


def test_purchase_gap_ignores_tied_purchases(spark, folder):
    gaps = {r["event_id"]: r for r in events.purchase_gap_days(spark, folder).collect()}
    assert gaps[7]["prev_ts"] is None and gaps[8]["prev_ts"] is None and gaps[9]["prev_ts"] is None
    assert gaps[4]["gap_days"] == 4
    assert gaps[5]["gap_days"] == 25  # 25 days 22 hours after event 4


def test_backfill_includes_events_stamped_exactly_at_the_snapshot(spark, tmp_path):
    rows = [
        (1, "m1", "p1", "purchase", 10.0, datetime(2024, 3, 1, 15, 0)),
        (2, "m1", "p2", "view", 0.0, datetime(2024, 3, 2, 0, 0)),
        (3, "m1", "p1", "purchase", 5.0, datetime(2024, 3, 2, 0, 0)),
        (4, "m1", "p3", "view", 0.0, datetime(2024, 3, 2, 0, 0, 1)),
    ]
    folder = str(tmp_path)
    spark.createDataFrame(rows, SHOP_EVENTS).write.parquet(f"{folder}/shop_events.parquet")
    snaps = {r["feature_timestamp"]: r for r in store.backfill_user_behavior_view(spark, folder, start="2024-03-01", end="2024-03-03").collect()}
    first = snaps[datetime(2024, 3, 2)]
    assert (first["event_count"], first["purchase_count"], first["total_spend"]) == (3, 2, 15.0)
    assert (first["distinct_products_viewed"], first["distinct_products_purchased"]) == (1, 1)
    assert first["days_since_last_purchase"] == 0
    second = snaps[datetime(2024, 3, 3)]
    assert (second["event_count"], second["distinct_products_viewed"]) == (4, 2)


def test_backfill_rerun_empties_days_that_lost_their_events(spark, tmp_path):
    out = str(tmp_path / "view")
    logs = {"before": [datetime(2024, 3, 1, 9), datetime(2024, 3, 2, 9)], "after": [datetime(2024, 3, 2, 9)]}
    for name, times in logs.items():
        rows = [(i, "m1", "p1", "purchase", 10.0, ts) for i, ts in enumerate(times)]
        spark.createDataFrame(rows, SHOP_EVENTS).write.parquet(f"{tmp_path}/{name}/shop_events.parquet")
    args = {"start": "2024-03-01", "end": "2024-03-04", "out_dir": out}
    assert store.backfill_user_behavior_view(spark, f"{tmp_path}/before", **args).count() == 2
    rows = store.backfill_user_behavior_view(spark, f"{tmp_path}/after", **args).collect()
    assert [(r["feature_timestamp"], r["event_count"]) for r in rows] == [(datetime(2024, 3, 3), 1)]
    one_day = store.backfill_user_behavior_view(spark, f"{tmp_path}/before", start="2024-03-02", end="2024-03-02", out_dir=out)
    assert [r["feature_timestamp"] for r in one_day.collect()] == [datetime(2024, 3, 2)]


def test_training_and_serving_agree_on_what_both_define_alike(spark, folder):
    rows = {r["feature"]: r for r in evaluation.training_serving_skew(spark, folder).collect()}
    assert set(rows) == set(FEATURE_NAMES) and {r["pairs"] for r in rows.values()} == {4}
    for name in ("days_since_last_purchase", "product_purchase_count", "repeat_purchase_count"):
        assert rows[name]["differing_pairs"] == 0
    assert rows["amount_min"]["differing_pairs"] == 4  # views and free purchases lower only the training value
