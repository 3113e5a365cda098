"""The current pair features as a table in key buckets, which new writes are merged into.

Compacting the whole change log again costs more the longer it grows. A merge reads the writes since the last one and
the buckets of their pairs, and rewrites only those.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from repeatwise.config import FEATURE_NAMES, output_path, utc_now
from repeatwise.plans.store import PAIR, WRITE_ORDER, compacted_pairs, pair_feature_writes
from repeatwise.sources.tables import path_exists

BUCKETS = 256

_MERGES = "run string, merged_to bigint, buckets array<int>"


def _merges(spark: SparkSession, table_dir: str) -> DataFrame:
    if not path_exists(spark, f"{table_dir}/merges"):
        return spark.createDataFrame([], _MERGES)
    return spark.read.schema(_MERGES).parquet(f"{table_dir}/merges")


def _rows(spark: SparkSession, table_dir: str, like: DataFrame) -> DataFrame:
    """The current rows: each bucket from the newest merge that rewrote it."""
    if not path_exists(spark, f"{table_dir}/merges"):
        return like.limit(0)
    newest = _merges(spark, table_dir).select("run", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.max("run").alias("run"))
    # One row a bucket at most.
    rows = spark.read.schema(StructType([*like.schema.fields, StructField("run", StringType())])).parquet(f"{table_dir}/rows")
    return rows.join(F.broadcast(newest), ["run", "bucket"], "left_semi").select(*like.columns)


def merge_writes(writes: DataFrame, table_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge the writes of batches after the last merged one into the table at ``table_dir``; returns its current rows.

    The result equals :func:`compacted_pairs` of all writes so far. Batches must arrive whole and in the order of
    their ``batch_id``; replays of a write carry its batch's id. A merge takes effect with its last step, one row that
    names the rewritten buckets, so a failed merge changes nothing and a repeated one finds nothing to do.
    ``buckets`` must stay the same for a table.
    """
    spark = writes.sparkSession
    merged_to = _merges(spark, table_dir).agg(F.max("merged_to")).first()[0]
    fresh = writes if merged_to is None else writes.where(F.col("batch_id") > merged_to)
    bucket = F.pmod(F.xxhash64(*PAIR), F.lit(buckets)).cast("int")
    span = fresh.agg(F.max("batch_id").alias("last"), F.collect_set(bucket).alias("buckets")).first()
    like = compacted_pairs(writes).withColumn("bucket", bucket)
    columns = [c for c in like.columns if c != "bucket"]
    if span["last"] is not None:
        # Later batches may arrive meanwhile; they are left for the next merge.
        delta = compacted_pairs(fresh.where(F.col("batch_id") <= span["last"])).withColumn("bucket", bucket)
        before = _rows(spark, table_dir, like).where(F.col("bucket").isin(span["buckets"]))
        latest = F.max(F.struct(*WRITE_ORDER, *FEATURE_NAMES)).alias("w")
        merged = before.unionByName(delta).groupBy("bucket", *PAIR).agg(latest, F.sum("write_count").alias("write_count"))
        values = [F.col(c) if c in (*PAIR, "write_count") else F.col(f"w.{c}").alias(c) for c in columns]
        run = f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        merged.select(*values, "bucket").hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{table_dir}/rows/run={run}")
        spark.createDataFrame([(run, span["last"], span["buckets"])], _MERGES).coalesce(1).write.mode("append").parquet(f"{table_dir}/merges")
    return _rows(spark, table_dir, like).select(*columns)


def merge_pair_feature_writes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Bring the bucketed table of current pair features up to date with the change log."""
    return merge_writes(pair_feature_writes(spark, folder), out_dir or output_path(spark, folder, "pair_table"))
