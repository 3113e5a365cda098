"""Training-set jobs: cutoffs, repurchase labels and point-in-time features.

For each user's first purchase of each product (the cutoff) the job computes
the user's history at that instant and whether the same product was bought
again within the horizon. Features come from one pass over each user's
timeline (see :mod:`repeatwise.operators.history`); labels from one join of
each pair's purchase instants to its cutoff.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatwise.config import (
    FEATURE_NAMES,
    FEATURE_VIEW_ALLOW_LIST,
    LABEL_HORIZON_DAYS,
    configured_chunk_width,
    output_path,
    source_tag,
    workspace,
)
from repeatwise.functions.features import is_purchase, repeat_purchase_count
from repeatwise.functions.time import ntz, parse_width, plus_days
from repeatwise.operators.chunks import balanced_chunks
from repeatwise.operators.history import history_features
from repeatwise.operators.running import running_aggregate, running_aggregates_by_user_and_pair
from repeatwise.sources.events import quarantined_events_of, raw_events, valid_events
from repeatwise.sources.tables import materialized, read_table, table_path, write_table

PAIR = ["user_id", "product_id"]
TRAINING_COLUMNS = ["user_id", "product_id", "cutoff_time", *FEATURE_NAMES, "will_repurchase"]


def purchase_instants(valid: DataFrame) -> DataFrame:
    """Distinct purchase times of each (user, product), with how many purchases share each."""
    return valid.where(is_purchase()).groupBy(*PAIR, "ts").agg(F.count(F.lit(1)).alias("n"))


def cutoffs_of(valid: DataFrame) -> DataFrame:
    """Earliest purchase of each purchased pair and the number of purchases tied at it."""
    return purchase_instants(valid).groupBy(*PAIR).agg(
        F.min("ts").alias("cutoff_time"),
        F.min_by("n", "ts").cast("bigint").alias("tied_purchases"),
    )


def pair_cutoff_stats(valid: DataFrame, horizon_days: int = LABEL_HORIZON_DAYS) -> DataFrame:
    """Per purchased pair: its cutoff (first purchase), the repurchase label and the pair's own history at the cutoff.

    The pair's purchases and views are first collapsed to one row per
    (pair, instant); each instant is joined to its pair's cutoff, and one
    grouped pass gives the next purchase after the cutoff (the label), the
    purchases tied at it and the views up to it. Because the cutoff is the
    pair's first purchase, those two counts are the pair's purchase and view
    counts in the history at the cutoff.
    """
    buy, view = is_purchase(), F.col("event_type") == F.lit("view")
    instants = valid.where(buy | view).groupBy(*PAIR, "ts").agg(
        F.count_if(buy).alias("_buys"), F.count_if(view).alias("_views")
    )
    cut = instants.where(F.col("_buys") > 0).groupBy(*PAIR).agg(
        F.min("ts").alias("cutoff_time"), F.min_by("_buys", "ts").cast("bigint").alias("tied_purchases")
    )
    after = F.col("ts") > F.col("cutoff_time")
    stats = instants.join(cut, PAIR).groupBy(*PAIR, "cutoff_time", "tied_purchases").agg(
        F.min(F.when(after & (F.col("_buys") > 0), F.col("ts"))).alias("next_purchase"),
        F.sum(F.when(~after, F.col("_views")).otherwise(F.lit(0))).cast("bigint").alias("views_to_cutoff"),
    )
    end = plus_days("cutoff_time", horizon_days)
    last_ts = valid.agg(F.max("ts")).scalar()
    return stats.select(
        *PAIR,
        "cutoff_time",
        F.coalesce(F.col("next_purchase") <= end, F.lit(False)).cast("int").alias("will_repurchase"),
        (end <= last_ts).alias("label_mature"),
        "tied_purchases",
        "views_to_cutoff",
    )


def labels_of(valid: DataFrame, horizon_days: int = LABEL_HORIZON_DAYS) -> DataFrame:
    """Repurchase label of each purchased pair.

    1 when the pair has a purchase in (cutoff, cutoff + horizon]; purchases
    tied with the cutoff do not count. ``label_mature`` says whether the log
    reaches the end of the horizon.
    """
    return pair_cutoff_stats(valid, horizon_days).select(*PAIR, "cutoff_time", "will_repurchase", "label_mature")


def training_rows(valid: DataFrame, horizon_days: int = LABEL_HORIZON_DAYS) -> DataFrame:
    """One row per purchased pair: the 14 features at its cutoff and its label.

    User-level history comes from one running pass over each user's timeline;
    the pair-level counts come with the labels (see :func:`pair_cutoff_stats`).
    """
    stats = pair_cutoff_stats(valid, horizon_days)
    probes = stats.select(
        *PAIR, F.col("cutoff_time").alias("at"), "cutoff_time", "will_repurchase", "tied_purchases", "views_to_cutoff"
    )
    feats = history_features(
        valid, probes, [*PAIR, "cutoff_time", "will_repurchase", "tied_purchases", "views_to_cutoff"], pair=False
    )
    return feats.withColumns(
        {
            "product_purchase_count": F.col("tied_purchases"),
            "product_view_count": F.col("views_to_cutoff"),
            "repeat_purchase_count": repeat_purchase_count("tied_purchases"),
        }
    ).select(*TRAINING_COLUMNS)


def first_purchase_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest purchase time of every purchased (user, product) pair."""
    return cutoffs_of(valid_events(spark, folder))


def distinct_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user, cutoff) instants, with how many purchased pairs share each."""
    return (
        cutoffs_of(valid_events(spark, folder))
        .groupBy("user_id", "cutoff_time")
        .agg(F.count(F.lit(1)).alias("pairs"))
        .select(F.col("user_id").alias("instance_id"), F.col("cutoff_time").alias("time"), "pairs")
    )


def repurchase_labels(spark: SparkSession, folder: str, horizon_days: int = LABEL_HORIZON_DAYS) -> DataFrame:
    """Repurchase label of each purchased pair, with a flag for fully observed horizons."""
    return labels_of(valid_events(spark, folder), horizon_days)


def auto_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Count, max, mean, min and sum of amounts over each user's history at each cutoff instant."""
    valid = valid_events(spark, folder)
    instants = cutoffs_of(valid).select("user_id", "cutoff_time").distinct()
    probes = instants.select(
        "user_id",
        F.lit(None).cast("string").alias("product_id"),
        F.col("cutoff_time").alias("at"),
        F.col("user_id").alias("instance_id"),
        F.col("cutoff_time").alias("time"),
    )
    feats = history_features(valid, probes, ["instance_id", "time"], pair=False)
    return feats.select("instance_id", "time", "event_count", "amount_max", "amount_mean", "amount_min", "amount_sum")


def build_training_set(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The training table: 14 point-in-time features and a 30-day repurchase label per purchased pair.

    Rows without ``ts`` or ``product_id`` are written to a quarantine table
    with their reason; the training table replaces the previous one.
    """
    out_dir = out_dir or output_path(spark, folder, "training")
    quarantined_events_of(raw_events(spark, folder)).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return write_table(training_rows(valid_events(spark, folder)), f"{out_dir}/training_set")


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """The training rows of this version of the event log, computed once and read from the workspace.

    Model preparation, splitting, weighting and fitting all start from this
    table, so the point-in-time pass over the log runs once for all of them.
    """
    table_dir = f"{workspace(spark)}/repeatwise/{source_tag(folder)}/training_rows"
    return materialized(spark, table_dir, [table_path(folder, "shop_events")], lambda: training_rows(valid_events(spark, folder)))


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Size and class balance of the training set."""
    rows = training_set(spark, folder)
    return rows.agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("will_repurchase") == 0).alias("negatives"),
        F.count_if(F.col("will_repurchase") == 1).alias("positives"),
    ).select(
        "samples",
        "negatives",
        "positives",
        F.try_divide(F.col("positives").cast("double"), F.col("samples").cast("double")).alias("positive_ratio"),
    )


def sample_cutoffs(spark: SparkSession, folder: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A seeded, uniform sample of exactly ``n`` purchase cutoffs (all of them when there are fewer).

    Rows are ranked by a seeded hash of their key, so the sample depends only
    on the data and the seed, never on partitioning; the top-n is taken per
    partition first, then merged.
    """
    cut = cutoffs_of(valid_events(spark, folder))
    h = F.xxhash64(F.lit(seed), F.col("user_id"), F.col("product_id"))
    return (
        cut.withColumn("_h", h)
        .orderBy("_h", "user_id", "product_id")
        .limit(n)
        .select("user_id", "product_id", "cutoff_time", "tied_purchases")
    )


def stamp_feature_rows(
    spark: SparkSession,
    folder: str,
    as_of: datetime | str = "2026-07-01 00:00:00",
    out_dir: str | None = None,
) -> DataFrame:
    """Training rows turned into feature-view source rows, stamped with ``as_of``."""
    rows = training_set(spark, folder)
    keep = [c for c in FEATURE_VIEW_ALLOW_LIST if c in rows.columns]
    stamped = rows.select(
        F.col("user_id").cast("string").alias("user_id"),
        ntz(as_of).alias("feature_timestamp"),
        ntz(as_of).alias("created_timestamp"),
        *keep,
    )
    out_dir = out_dir or output_path(spark, folder, "feature_view_source")
    return write_table(stamped, f"{out_dir}/stamped_training_rows")


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training-profile features of each request's pair as of the request time."""
    valid = valid_events(spark, folder)
    requests = read_table(spark, folder, "score_requests").where(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    )
    probes = requests.select(
        "user_id", "product_id", F.col("requested_at").alias("at"), "request_id", "requested_at"
    )
    return history_features(valid, probes, ["request_id", "user_id", "product_id", "requested_at"])


def running_history(spark: SparkSession, folder: str, chunk_width=None) -> DataFrame:
    """Per event, the user's and the pair's running activity totals up to and including its ts."""
    valid = valid_events(spark, folder)
    buy, view = is_purchase(), F.col("event_type") == F.lit("view")
    data = valid.select(
        "event_id",
        "user_id",
        "product_id",
        "ts",
        F.lit(1).cast("bigint").alias("_one"),
        buy.cast("bigint").alias("_purch"),
        view.cast("bigint").alias("_view"),
        F.when(buy, F.col("amount")).otherwise(F.lit(0.0)).alias("_spend"),
    )
    data, chunk = balanced_chunks(data, "ts", valid, parse_width(configured_chunk_width(spark, chunk_width)))
    data = running_aggregates_by_user_and_pair(
        data,
        ["user_id"],
        ["product_id"],
        "ts",
        [
            ("run_event_count", "sum", "_one"),
            ("run_purchase_count", "sum", "_purch"),
            ("run_view_count", "sum", "_view"),
            ("run_spend", "sum", "_spend"),
        ],
        [("run_product_purchase_count", "sum", "_purch"), ("run_product_view_count", "sum", "_view")],
        chunk,
    )
    counts = ["run_event_count", "run_purchase_count", "run_view_count", "run_product_purchase_count", "run_product_view_count"]
    return data.select(
        "event_id",
        "user_id",
        "product_id",
        "ts",
        *[F.col(c).cast("bigint").alias(c) for c in counts[:3]],
        F.col("run_spend").cast("double").alias("run_spend"),
        *[F.col(c).cast("bigint").alias(c) for c in counts[3:]],
    )


def running_distinct_products(spark: SparkSession, folder: str, chunk_width=None) -> DataFrame:
    """Per event, how many distinct products the user had viewed and purchased up to its ts.

    Each (user, product) contributes one marker at its first view and one at
    its first purchase; a running sum of markers is the running distinct count.
    """
    valid = valid_events(spark, folder)
    buy, view = is_purchase(), F.col("event_type") == F.lit("view")
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    events = valid.select("event_id", "user_id", "ts", zero.alias("_dv"), zero.alias("_dp"))
    firsts = valid.groupBy("user_id", "product_id").agg(
        F.min(F.when(view, F.col("ts"))).alias("_fv"), F.min(F.when(buy, F.col("ts"))).alias("_fp")
    )
    none = F.lit(None).cast("bigint")
    fv = firsts.where(F.col("_fv").isNotNull()).select(none.alias("event_id"), "user_id", F.col("_fv").alias("ts"), one.alias("_dv"), zero.alias("_dp"))
    fp = firsts.where(F.col("_fp").isNotNull()).select(none.alias("event_id"), "user_id", F.col("_fp").alias("ts"), zero.alias("_dv"), one.alias("_dp"))
    line, chunk = balanced_chunks(events.unionByName(fv).unionByName(fp), "ts", valid, parse_width(configured_chunk_width(spark, chunk_width)))
    line = running_aggregate(
        line,
        ["user_id"],
        "ts",
        [("distinct_products_viewed", "sum", "_dv"), ("distinct_products_purchased", "sum", "_dp")],
        chunk,
    )
    return line.where(F.col("event_id").isNotNull()).select(
        "event_id",
        "user_id",
        "ts",
        F.col("distinct_products_viewed").cast("bigint").alias("distinct_products_viewed"),
        F.col("distinct_products_purchased").cast("bigint").alias("distinct_products_purchased"),
    )
