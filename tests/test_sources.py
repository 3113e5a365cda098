"""CSV round trip of the event log and aggregate primitives by name."""

from __future__ import annotations

import pytest

from repeatwise.functions.primitives import primitive_aggregates
from repeatwise.sources.tables import read_csv_table, read_table, write_csv_table


def test_event_log_csv_round_trip(spark, data_dir, scratch_dir):
    events = read_table(spark, f"{data_dir}/sf0.001", "shop_events")
    write_csv_table(events, f"{scratch_dir}/events_csv")
    back = read_csv_table(spark, f"{scratch_dir}/events_csv", "shop_events")
    assert back.schema == events.schema
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0


def test_missing_csv_is_an_error(spark, scratch_dir):
    with pytest.raises(Exception):
        read_csv_table(spark, f"{scratch_dir}/absent.csv", "shop_events").count()


def test_primitives_by_name(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0)], "k string, v double")
    got = {r["k"]: r for r in df.groupBy("k").agg(*primitive_aggregates("v", ["count", "max", "mean", "min", "sum"])).collect()}
    assert (got["a"]["COUNT(v)"], got["a"]["MAX(v)"], got["a"]["MEAN(v)"], got["a"]["MIN(v)"], got["a"]["SUM(v)"]) == (2, 3.0, 2.0, 1.0, 4.0)
    with pytest.raises(ValueError):
        primitive_aggregates("v", ["median"])
    assert df.agg(*primitive_aggregates("v", ["num_unique"], {"num_unique": "n"})).first()["n"] == 3
