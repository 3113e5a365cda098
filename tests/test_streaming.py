"""Stream jobs across several micro-batches and a restart equal their batch forms."""

from __future__ import annotations

import math
import os
import time

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from repeatwise.plans.store import compacted_pairs
from repeatwise.sources.tables import read_stream
from repeatwise.streaming import buckets, engine


def split_messages(source: str, target: str, parts: int) -> list[str]:
    """Copy the message table into ``parts`` files in folders of their own, in offset order."""
    table = pq.read_table(f"{source}/event_messages.parquet")
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = f"{target}/event_messages.parquet/day={i}/part-{i}.parquet"
        os.makedirs(os.path.dirname(path))
        paths.append((path, table.slice(lo, hi - lo)))
    return paths


@pytest.fixture()
def stream_folder(data_dir, scratch_dir):
    inbox = f"{scratch_dir}/in"
    os.makedirs(inbox)
    return split_messages(f"{data_dir}/sf0.001", inbox, 3), inbox


def test_buffers_hold_the_newest_records_of_each_kind():
    """Made-up records, in two parts and with older ones in the state."""

    class State:
        hasTimedOut, exists = False, True
        get = ([1, 5], [0, 0], [0, 1], ["a", "b"], ["purchase", "view"], [1.0, 0.0], [1, 5])

        def update(self, value):
            self.kept = value

    def part(times, kinds):
        n = len(times)
        return pd.DataFrame({"broker_ts": times, "kafka_partition": 1, "kafka_offset": times, "product_id": "c", "event_type": kinds, "amount": 2.0, "ts": times}, index=range(n))

    state = State()
    parts = [part([3, 2], ["purchase", "view"]), part([4], ["other"])]
    (rows,) = engine.buffer_updater({"all": 2, "purchase": 1, "view": 2})(("u",), iter(parts), state)
    found = {name: rows[rows["buffer"] == name].sort_values("position")["broker_ts"].tolist() for name in ("all", "purchase", "view")}
    assert found == {"all": [5, 4], "purchase": [3], "view": [5, 2]}
    assert state.kept[0] == [5, 4, 3, 2]


def test_users_share_state_values(spark, scratch_dir):
    # Made-up records of many more users than buckets, in two batches; the second has every other user again.
    count = 2 * buckets.BUCKETS
    value = F.concat(F.lit('{"user_id":"u'), "id", F.lit('","product_id":"p","event_type":"view","timestamp":"2026-06-01T10:00:00"}'))
    for day, step in enumerate((1, 2)):
        spark.range(0, count, step, 1).select(
            F.lit("shop-events").alias("topic"), F.lit(0).alias("kafka_partition"), (F.col("id") + day * count).alias("kafka_offset"), F.lit("u").alias("msg_key"),
            value.alias("msg_value"), F.lit(f"2026-06-0{day + 1}").cast("timestamp_ntz").alias("broker_ts"),
        ).write.parquet(f"{scratch_dir}/in/event_messages.parquet/day={day}")
    out = f"{scratch_dir}/out"
    query = engine.run_feature_engine(spark, read_stream(spark, f"{scratch_dir}/in", "event_messages", max_files_per_trigger=1), out)
    assert max(p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators) <= buckets.BUCKETS
    held = engine.read_buffers(spark, out).where("buffer = 'all'").groupBy("user_id").count()
    assert {r["count"]: r["users"] for r in held.groupBy("count").agg(F.count("*").alias("users")).collect()} == {1: count // 2, 2: count // 2}
    assert engine.engine_state_stats(spark, out, "2026-06-02 00:00:00").first()["retained_events"] == 3 * count // 2
