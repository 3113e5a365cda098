"""Request-time features, user lookups, sampled cutoffs and the appended event table, against brute force."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from repeatwise.config import USER_VIEW_FEATURES
from repeatwise.operators.on_demand import with_on_demand_features
from repeatwise.plans import store, training
from repeatwise.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


def newest(log: list, start: datetime, end: datetime) -> list:
    """The snapshots that tie as the newest within a time range."""
    rows = [r for r in log if start <= r["feature_timestamp"] <= end]
    order = lambda r: (r["feature_timestamp"], r["created_timestamp"] or datetime.min)
    return [r for r in rows if order(r) == max(map(order, rows))]


def same(a, b) -> bool:
    return a == b or (isinstance(a, float) and isinstance(b, float) and (math.isnan(a) and math.isnan(b) or math.isclose(a, b)))


@pytest.fixture(scope="module")
def snapshots(spark, folder):
    found = {}
    for row in read_table(spark, folder, "user_feature_log").collect():
        found.setdefault(row["user_id"], []).append(row)
    return found


def test_on_demand_request_features(spark, folder, snapshots):
    got = {r["request_id"]: r for r in store.on_demand_request_features(spark, folder).collect()}
    requests = [r for r in read_table(spark, folder, "score_requests").collect() if r["user_id"] is not None]
    assert got.keys() == {r["request_id"] for r in requests}
    ratios = 0
    for r in requests:
        averages = [x["avg_transaction_amount"] for x in newest(snapshots.get(r["user_id"], []), r["requested_at"] - timedelta(days=1), r["requested_at"])]
        amount = r["current_amount"]
        want = [None if amount is None or avg is None else amount / (avg or 1.0) for avg in averages] or [None]
        assert any(same(got[r["request_id"]]["amount_vs_avg_ratio"], x) for x in want)
        assert got[r["request_id"]]["is_purchase_event"] == (r["event_type"] == "purchase")
        ratios += want != [None]
    assert ratios


def test_lookup_user_features(spark, folder, snapshots):
    end = datetime(2026, 7, 1)
    got = store.lookup_user_features(spark, folder).collect()
    assert len(got) == read_table(spark, folder, "score_requests").where("user_id is not null").count()
    for r in got:
        want = newest(snapshots.get(r["user_id"], []), end - timedelta(days=30), end)
        assert r["found"] == bool(want)
        columns = ["feature_timestamp", *USER_VIEW_FEATURES]
        assert any(all(same(r[c], x[c]) for c in columns) for x in want) if want else all(r[c] is None for c in columns)
    assert {r["found"] for r in got} == {True, False}


def test_a_sample_of_cutoffs_depends_on_the_seed_only(spark, folder):
    everything = set(map(tuple, training.first_purchase_cutoffs(spark, folder).collect()))
    draw = lambda n, seed=42: [tuple(r) for r in training.sample_cutoffs(spark, folder, n, seed).collect()]
    n = len(everything) // 3
    first = draw(n)
    assert len(set(first)) == len(first) == n and set(first) <= everything
    width = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    try:
        assert set(draw(n)) == set(first)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)
    # Two independent thirds share about a third of their rows.
    assert 0.15 * n < len(set(first) & set(draw(n, 7))) < 0.55 * n
    assert set(draw(len(everything) + 1)) == everything


def test_a_callers_function_is_held_to_its_schema(spark, folder):
    rows = store.request_inputs(spark, folder).select("request_id", "current_amount", "avg_transaction_amount", "request_event_type")
    inputs = ["current_amount", "avg_transaction_amount", "request_event_type"]
    ratio = lambda t: t["current_amount"] / t["avg_transaction_amount"].replace(0, 1)
    flag = lambda t: (t["request_event_type"] == "purchase").astype(int)
    compute = lambda t: t.assign(flag=flag(t), ratio=ratio(t))[["flag", "ratio"]]
    got = {r["request_id"]: r for r in with_on_demand_features(rows, compute, "ratio double, flag int", inputs).collect()}
    for want in store.on_demand_request_features(spark, folder).collect():
        row = got[want["request_id"]]
        undefined = row["ratio"] is None and (want["amount_vs_avg_ratio"] is None or math.isnan(want["amount_vs_avg_ratio"]))
        assert row["flag"] == want["is_purchase_event"] and (undefined or same(row["ratio"], want["amount_vs_avg_ratio"]))
    wrong = {
        "are declared": lambda t: t.assign(other=1)[["other"]],
        "flag is": lambda t: t.assign(flag="yes", ratio=1.0)[["flag", "ratio"]],
        "does not fit": lambda t: t.assign(flag=0.5, ratio=1.0)[["flag", "ratio"]],
        "rows of features": lambda t: t.assign(flag=1, ratio=1.0)[["flag", "ratio"]].head(1),
    }
    for message, function in wrong.items():
        with pytest.raises(Exception, match=message):
            with_on_demand_features(rows, function, "ratio double, flag int", inputs).collect()
    with pytest.raises(ValueError, match="request_id"):
        with_on_demand_features(rows, compute, "request_id long", inputs)
