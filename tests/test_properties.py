"""Generated event logs and snapshots against brute-force Python: the training
profile, the trailing window, as-of snapshot lookup, and their independence of
chunk width and partitioning."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repeatwise.config import CHUNK_CONF, FEATURE_NAMES, USER_VIEW_COUNT_FEATURES, USER_VIEW_FEATURES
from repeatwise.functions.time import chunk_of, parse_width
from repeatwise.operators.running import running_aggregates_by_user_and_pair
from repeatwise.plans.serving import trailing_serving_features
from repeatwise.plans.store import snapshot_asof
from repeatwise.plans.training import training_rows
from repeatwise.schemas import SHOP_EVENTS, USER_FEATURE_LOG

BASE = datetime(2026, 1, 1)
# A small set of instants makes ties and exact 30-day gaps common.
INSTANTS = [BASE + timedelta(days=d, hours=h) for d in (0, 1, 5, 30, 31, 35, 60) for h in (0, 12)]

event = st.tuples(
    st.sampled_from(["u0", "u1", "u2"]),
    st.sampled_from(["p0", "p1", "p2"]),
    st.sampled_from(["view", "purchase", "purchase", "click", "Purchase"]),
    st.sampled_from([0.0, 10.5, 99.0]),
    st.sampled_from(INSTANTS),
)


def brute_training(rows):
    out = {}
    for u, p in {(r[1], r[2]) for r in rows if r[3] == "purchase"}:
        cut = min(r[5] for r in rows if (r[1], r[2], r[3]) == (u, p, "purchase"))
        h = [r for r in rows if r[1] == u and r[5] <= cut]
        buys = [r for r in h if r[3] == "purchase"]
        views = [r for r in h if r[3] == "view"]
        ppc = sum(1 for r in buys if r[2] == p)
        amounts = [r[4] for r in h]
        spend = sum(r[4] for r in buys)
        last = max((r[5] for r in buys), default=None)
        feats = [
            len(h), max(amounts), sum(amounts) / len(h), min(amounts), sum(amounts), spend,
            spend / len(buys) if buys else 0.0,
            (cut - last) // timedelta(days=1) if last else -1,
            max(0, ppc - 1), len(buys), len(views), sum(1 for r in views if r[2] == p), ppc,
            len(views) / max(1, len(buys)),
        ]
        label = int(any((r[1], r[2], r[3]) == (u, p, "purchase") and cut < r[5] <= cut + timedelta(days=30) for r in rows))
        out[(u, p)] = (feats, label)
    return out


def brute_trailing(rows):
    out = {}
    for e in rows:
        r = [x for x in rows if x[1] == e[1] and e[5] - timedelta(days=30) <= x[5] <= e[5]]
        buys = [x for x in r if x[3] == "purchase"]
        plus = [x[4] for x in buys if x[4] > 0]
        last = max((x[5] for x in buys), default=None)
        ppc = sum(1 for x in buys if x[2] == e[2])
        views = [x for x in r if x[3] == "view"]
        mean = sum(plus) / len(plus) if plus else 0.0
        out[e[0]] = [
            len(r), max(plus, default=0.0), mean, min(plus, default=0.0), sum(plus), sum(plus), mean,
            (e[5] - last) // timedelta(days=1) if last else -1,
            max(0, ppc - 1), len(buys), len(views), sum(1 for x in views if x[2] == e[2]), ppc,
            len(views) / max(1, len(buys)),
        ]
    return out


@pytest.mark.parametrize("width,partitions", [("1 day", 8), ("6 hours", 3), ("10 days", 1)])
@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=30))
def test_training_and_trailing_match_brute_force(spark, width, partitions, events):
    rows = [(i + 1, *e) for i, e in enumerate(events)]
    spark.conf.set(CHUNK_CONF, width)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        df = spark.createDataFrame(rows, SHOP_EVENTS).repartition(partitions)
        got = {(r["user_id"], r["product_id"]): ([r[n] for n in FEATURE_NAMES], r["will_repurchase"]) for r in training_rows(df).collect()}
        want = brute_training(rows)
        assert set(got) == set(want)
        for key, (feats, label) in want.items():
            assert got[key][0] == pytest.approx(feats)
            assert got[key][1] == label
        trail = {r["event_id"]: [r[n] for n in FEATURE_NAMES] for r in trailing_serving_features(df).collect()}
        expected = brute_trailing(rows)
        assert set(trail) == set(expected)
        for key, feats in expected.items():
            assert trail[key] == pytest.approx(feats)
    finally:
        spark.conf.unset(CHUNK_CONF)
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=25), st.lists(event, min_size=1, max_size=10))
def test_later_events_never_change_training_features(spark, events, later):
    rows = [(i + 1, *e) for i, e in enumerate(events)]
    end = max(r[5] for r in rows)
    extra = [(100 + i, u, p, t, a, end + timedelta(days=90) + (ts - BASE)) for i, (u, p, t, a, ts) in enumerate(later)]
    base = {(r["user_id"], r["product_id"]): [r[n] for n in FEATURE_NAMES] for r in training_rows(spark.createDataFrame(rows, SHOP_EVENTS)).collect()}
    more = {(r["user_id"], r["product_id"]): [r[n] for n in FEATURE_NAMES] for r in training_rows(spark.createDataFrame(rows + extra, SHOP_EVENTS)).collect()}
    for key, feats in base.items():
        assert more[key] == pytest.approx(feats)


snapshot = st.tuples(
    st.sampled_from(["u0", "u1", None]),
    st.sampled_from([BASE + timedelta(days=d) for d in (0, 1, 2, 29, 30, 31, 45)]),
    st.sampled_from([None, BASE + timedelta(days=50), BASE + timedelta(days=51)]),
    st.sampled_from([1.0, 2.0, float("nan")]),
)
request = st.tuples(st.sampled_from(["u0", "u1", "U0", None]), st.sampled_from([BASE + timedelta(days=d, hours=h) for d in (0, 1, 30, 31, 32, 60) for h in (0, 6)]))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(snapshot, min_size=1, max_size=20), st.lists(request, min_size=1, max_size=10))
def test_asof_snapshot_matches_brute_force(spark, snapshots, requests):
    log_rows = [(u, ft, ct, *[1 if n in USER_VIEW_COUNT_FEATURES else v for n in USER_VIEW_FEATURES]) for u, ft, ct, v in snapshots]
    log = spark.createDataFrame([r for r in log_rows if r[0] is not None], USER_FEATURE_LOG)
    probes = spark.createDataFrame([(i, u, at) for i, (u, at) in enumerate(requests)], "request_id long, user_id string, requested_at timestamp_ntz")
    got = {r["request_id"]: (r["feature_timestamp"], r["created_timestamp"]) for r in snapshot_asof(probes, "requested_at", log, 30).collect()}
    for i, (u, at) in enumerate(requests):
        cands = [(ft, ct) for uu, ft, ct, _ in snapshots if uu is not None and uu == u and at - timedelta(days=30) <= ft <= at]
        if not cands:
            assert got[i] == (None, None)
            continue
        best_ft = max(ft for ft, _ in cands)
        cts = [ct for ft, ct in cands if ft == best_ft]
        best_ct = max((ct for ct in cts if ct is not None), default=None)
        assert got[i] == (best_ft, best_ct)


row = st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["x", "y", None]), st.sampled_from(INSTANTS), st.sampled_from([1.0, 2.5, -3.0]))


@pytest.mark.parametrize("width", ["6 hours", "1 day", "10 days"])
@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_user_and_pair_running_totals_match_brute_force(spark, width, rows):
    data = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, u string, p string, t timestamp_ntz, v double")
    out = running_aggregates_by_user_and_pair(
        data.withColumn("one", F.lit(1).cast("bigint")),
        ["u"],
        ["p"],
        "t",
        [("n", "sum", "one"), ("vmax", "max", "v"), ("vmin", "min", "v")],
        [("pn", "sum", "one"), ("psum", "sum", "v")],
        chunk_of("t", parse_width(width)),
    )
    got = {r["id"]: (r["n"], r["vmax"], r["vmin"], r["pn"], r["psum"]) for r in out.collect()}
    for i, (u, p, t, _) in enumerate(rows):
        mine = [r for r in rows if r[0] == u and r[2] <= t]
        pair = [r for r in mine if r[1] == p]
        want = (len(mine), max(r[3] for r in mine), min(r[3] for r in mine), len(pair), sum(r[3] for r in pair))
        assert got[i] == pytest.approx(want)
