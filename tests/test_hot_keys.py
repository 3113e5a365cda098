"""Users and values that hold most rows are dealt to many tasks, with unchanged results. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from repeatwise.config import FEATURE_NAMES
from repeatwise.functions.time import parse_width
from repeatwise.operators import history
from repeatwise.operators.chunks import balanced_chunks
from repeatwise.operators.running import running_aggregate, sliding_aggregate
from repeatwise.plans import events, training
from repeatwise.plans.serving import trailing_serving_features
from repeatwise.sources.events import valid_events

DAY = parse_width("1 day")


def crowded_log(spark):
    """One user has half of all events on one day, many of them at equal times; others have a few a day."""
    start = datetime(2026, 3, 1)
    times = np.random.default_rng(6).integers(0, 86_400, 3000) // 20 * 20
    rows = [("hot", start + timedelta(days=1, seconds=int(s))) for s in times]
    rows += [(f"user{i % 50}", start + timedelta(days=i % 3, seconds=i)) for i in range(3000)] + [("hot", start), ("hot", start + timedelta(days=2))]
    return spark.createDataFrame(rows, "user_id string, ts timestamp_ntz").withColumn("one", F.lit(1).cast("long"))


def test_a_crowded_day_is_divided(spark):
    log = crowded_log(spark)
    line, chunk = balanced_chunks(log, "ts", log, DAY, crowded_rows=500)
    sizes = line.groupBy("user_id", chunk.alias("chunk")).agg(F.count("*").alias("n"), F.countDistinct("ts").alias("times"), F.min("ts"), F.max("ts")).collect()
    assert max(r["n"] for r in sizes) < log.count() / 10
    assert len([r for r in sizes if r["user_id"] == "hot"]) > 50
    hot = sorted((r for r in sizes if r["user_id"] == "hot"), key=lambda r: r["chunk"])
    assert all(a[5] < b[4] for a, b in zip(hot, hot[1:]))
    got = running_aggregate(line, ["user_id"], "ts", [("n", "sum", "one")], chunk).groupBy("user_id", "ts").agg(F.max("n"), F.min("n")).collect()
    counts = {}
    for user, at in sorted((r["user_id"], r["ts"]) for r in log.collect()):
        counts.setdefault(user, []).append(at)
    assert all(r[2] == r[3] == np.searchsorted(np.array(counts[r["user_id"]]), r["ts"], "right") for r in got)


def test_usual_days_stay_whole(spark):
    log = crowded_log(spark)
    assert balanced_chunks(log, "ts", log, DAY)[0] is log


def test_a_trailing_window_adds_each_row_once(spark):
    log = crowded_log(spark).where("user_id = 'hot'")
    got = sliding_aggregate(log, ["user_id"], "ts", DAY, [("n", "sum", "one")], DAY)
    assert "unboundedfollowing" not in got._jdf.queryExecution().optimizedPlan().toString().lower()
    times = np.sort(np.array([r["ts"] for r in log.collect()], dtype="datetime64[us]"))
    count = lambda at: np.searchsorted(times, at, "right") - np.searchsorted(times, at - np.timedelta64(1, "D"), "left")
    assert all(r["n"] == count(np.datetime64(r["ts"])) for r in got.collect())


def test_only_busy_users_are_cut_into_chunks(spark):
    log = crowded_log(spark)
    line, chunk = balanced_chunks(log, "ts", log, DAY, crowded_rows=500)
    assert {r["user_id"] for r in line.groupBy("user_id").agg(F.countDistinct(chunk).alias("n")).where("n > 1").collect()} == {"hot"}
    plan = running_aggregate(line, ["user_id"], "ts", [("n", "sum", "one")], chunk)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" not in plan  # earlier totals come with the rows


@pytest.mark.parametrize("busy_rows", [0, 40])
def test_trailing_features_are_the_same_for_busy_and_other_users(spark, data_dir, busy_rows):
    valid = valid_events(spark, f"{data_dir}/sf0.001")
    features = lambda df: {r["event_id"]: [r[name] for name in FEATURE_NAMES] for r in df.collect()}
    alone = trailing_serving_features(valid, busy_rows=10**9)
    assert "_copy" not in alone._jdf.queryExecution().optimizedPlan().toString()  # no event is sent twice
    got, want = features(trailing_serving_features(valid, busy_rows=busy_rows)), features(alone)
    assert got.keys() == want.keys() and all(got[event] == pytest.approx(want[event]) for event in want)


@pytest.mark.parametrize("job", [training.point_in_time_features, training.running_history, training.running_distinct_products, events.purchase_gap_days])
def test_jobs_give_the_same_with_divided_days(spark, data_dir, monkeypatch, job):
    # Sums of amounts depend on their order in the last digits.
    rounded = lambda df: df.select(*(F.round(c, 6).alias(c) if t == "double" else c for c, t in df.dtypes))
    whole = rounded(job(spark, f"{data_dir}/sf0.001")).collect()
    for module in (history, training, events):
        monkeypatch.setattr(module, "balanced_chunks", partial(balanced_chunks, crowded_rows=3))
    divided = rounded(job(spark, f"{data_dir}/sf0.001"))
    assert "_part" in divided._jdf.queryExecution().analyzed().toString()
    assert sorted(map(repr, divided.collect())) == sorted(map(repr, whole))
