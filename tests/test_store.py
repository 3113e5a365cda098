"""Laws of the feature-store jobs on the dirty test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from repeatwise.config import USER_VIEW_FEATURES
from repeatwise.plans import pair_table, store
from tests.conftest import duck


def test_latest_snapshot_times(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {r["user_id"]: (r["feature_timestamp"], r["created_timestamp"]) for r in store.materialize_user_features(spark, folder).collect()}
    want = duck(folder).sql(
        """SELECT user_id, max(feature_timestamp) AS ft FROM user_feature_log
           WHERE feature_timestamp BETWEEN TIMESTAMP '2026-06-01' AND TIMESTAMP '2026-07-01' GROUP BY user_id"""
    ).fetchall()
    assert {u: ft for u, ft in want} == {u: v[0] for u, v in got.items()}


def test_asof_never_uses_later_or_stale_snapshots(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = store.historical_feature_retrieval(spark, folder)
    bad = rows.where(
        (F.col("feature_timestamp") > F.col("requested_at"))
        | (F.col("feature_timestamp") < F.timestamp_add("DAY", F.lit(-30), F.col("requested_at")))
    )
    assert bad.count() == 0
    assert rows.count() == duck(folder).sql("SELECT count(*) FROM score_requests").fetchall()[0][0]
    want = dict(
        duck(folder).sql(
            """SELECT r.request_id, max(l.feature_timestamp) FROM score_requests r LEFT JOIN user_feature_log l
               ON l.user_id = r.user_id AND l.feature_timestamp <= r.requested_at AND l.feature_timestamp >= r.requested_at - INTERVAL 30 DAY
               GROUP BY r.request_id"""
        ).fetchall()
    )
    assert {r["request_id"]: r["feature_timestamp"] for r in rows.collect()} == want


def test_compaction_keeps_one_latest_write_per_pair(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = store.compact_pair_feature_writes(spark, folder)
    want = duck(folder).sql(
        "SELECT user_id, product_id, max(last_updated), count(DISTINCT (batch_id, last_updated, event_count, amount_max, amount_mean, amount_min, amount_sum, total_spend, avg_transaction_amount, days_since_last_purchase, repeat_purchase_count, purchase_count, view_count, product_view_count, product_purchase_count, view_to_purchase_ratio)) FROM pair_feature_writes GROUP BY ALL"
    ).fetchall()
    got = {(r["user_id"], r["product_id"]): (r["last_updated"], r["write_count"]) for r in rows.collect()}
    assert got == {(u, p): (t, n) for u, p, t, n in want}


def test_fill_leaves_no_missing_values(spark, data_dir):
    rows = store.fill_missing_features(spark, f"{data_dir}/odd")
    cond = F.lit(False)
    for c in USER_VIEW_FEATURES:
        cond = cond | F.col(c).isNull() | F.isnan(F.col(c).cast("double"))
    assert rows.where(cond).count() == 0


def test_merged_writes_equal_a_full_compaction(spark, data_dir, scratch_dir):
    writes = store.pair_feature_writes(spark, f"{data_dir}/sf0.001")
    low, high = writes.agg(F.percentile_approx("batch_id", [0.3, 0.99])).first()[0]
    for last in (low, high, high, None):
        known = writes if last is None else writes.where(F.col("batch_id") <= last)
        got, want = pair_table.merge_writes(known, scratch_dir, buckets=16), store.compacted_pairs(known)
        key = [*store.PAIR, "last_updated", "batch_id", "write_count"]
        assert got.columns == want.columns and got.count() == want.count()
        assert got.select(key).exceptAll(want.select(key)).count() == 0
    runs = spark.read.parquet(f"{scratch_dir}/merges").orderBy("run").collect()
    assert len(runs) == 3 and len(runs[2]["buckets"]) < len(runs[1]["buckets"])


def test_a_merge_rewrites_only_the_buckets_of_new_writes(spark, data_dir, scratch_dir):
    writes = store.pair_feature_writes(spark, f"{data_dir}/sf0.001")
    pair_table.merge_writes(writes, scratch_dir)
    one = writes.limit(1).withColumn("batch_id", F.lit(10**9).cast("long")).withColumn("event_count", F.lit(77).cast("long"))
    one = one.withColumn("last_updated", F.lit("2027-01-01 00:00:00").cast("timestamp_ntz"))
    got = pair_table.merge_writes(writes.unionByName(one), scratch_dir)
    assert got.where("event_count = 77 and batch_id = 1000000000").count() == 1
    assert got.count() == store.compacted_pairs(writes).count()
    assert min(len(r["buckets"]) for r in spark.read.parquet(f"{scratch_dir}/merges").collect()) == 1
