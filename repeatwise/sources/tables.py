"""Reading input tables with their fixed schemas, and writing result tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from repeatwise.config import DERIVED_TABLE_VERSION, utc_now
from repeatwise.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema. A missing table is an error."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream from its first record.

    A table that is a folder is watched with all folders in it, so files added
    later become later micro-batches. A table of one file is read as it is.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    fs, hpath, _ = _fs(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.option("recursiveFileLookup", True).parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, read back.

    Reading back cuts the lineage: later stages start from the files, so a
    lost executor never forces the whole upstream plan to run again.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else df.sparkSession.read.parquet(path)


def write_days(df: DataFrame, table_dir: str, day: str, start: str, end: str) -> None:
    """Replace the days ``start`` to ``end`` of a table of daily rows by those of ``df``.

    Every run writes its own folder, partitioned by ``day``, and then one row
    that says which days it covers. :func:`read_days` takes each day from the
    newest run that covers it, so a day without rows in ``df`` becomes empty,
    a failed run changes nothing, and readers never see half a run.
    """
    spark = df.sparkSession
    run = f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    # Few files a day; adaptive execution still splits a day that is too large for one task.
    df.hint("rebalance", day).write.partitionBy(day).parquet(f"{table_dir}/rows/run={run}")
    covered = spark.range(1).select(F.lit(run).alias("run"), F.lit(start).cast("date").alias("first_day"), F.lit(end).cast("date").alias("last_day"))
    covered.write.mode("append").parquet(f"{table_dir}/runs")


def read_days(spark: SparkSession, table_dir: str, day: str, schema: StructType) -> DataFrame:
    """The current rows of a table written by :func:`write_days`: each day from the newest run that covers it."""
    covered = spark.read.schema("run string, first_day date, last_day date").parquet(f"{table_dir}/runs")
    current = covered.select("run", F.explode(F.sequence("first_day", "last_day")).alias(day)).groupBy(day).agg(F.max("run").alias("run"))
    rows = spark.read.schema(StructType([*schema.fields, StructField("run", StringType())])).parquet(f"{table_dir}/rows")
    return rows.join(current, ["run", day], "left_semi").select(*schema.names)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def publish_version(df: DataFrame, table_dir: str, version: str) -> DataFrame:
    """Write a new complete version of a table; readers switch to it only once it is committed.

    Each version is its own folder ``version=<id>``. A folder becomes visible
    to :func:`read_latest_version` only after Spark's job commit writes its
    ``_SUCCESS`` marker, so a reader sees the old or the new table, never a mix.
    """
    path = f"{table_dir.rstrip('/')}/version={version}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_latest_version(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """Read the newest committed version of a table written by :func:`publish_version`."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        raise FileNotFoundError(table_dir)
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(name)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    latest = max(versions)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{table_dir.rstrip('/')}/{latest}")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the input files' names, sizes and modification times, and of the library's derived-table version."""
    parts = [f"version:{DERIVED_TABLE_VERSION}"]
    for path in paths:
        fs, hpath, _ = _fs(spark, path)
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            parts.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:16]


def materialized(spark: SparkSession, table_dir: str, inputs: list[str], build) -> DataFrame:
    """Return the table ``build()`` computes from ``inputs``, computing and writing it at most once per input version.

    The table lives under ``table_dir/<fingerprint of the inputs>``; it is
    written to a staging folder and renamed into place, so readers never see a
    partial table, and a change to any input file gives a new fingerprint.
    """
    target = f"{table_dir.rstrip('/')}/{input_fingerprint(spark, inputs)}"
    fs, hpath, jvm = _fs(spark, target)
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(target, "_SUCCESS")):
        df = build()
        staging = f"{target}.staging-{uuid.uuid4().hex}"
        df.write.mode("overwrite").parquet(staging)
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), hpath) and not fs.exists(hpath):
            raise OSError(f"could not publish {target}")
        schema = df.schema
    else:
        schema = None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(target)


def read_csv_table(spark: SparkSession, path: str, name: str, timestamp_format: str | None = None) -> DataFrame:
    """Read a CSV export (with header) of one of the input tables with its declared schema.

    Timestamps are parsed with ``timestamp_format`` when given (Spark's
    default ISO parsing otherwise); a missing file is an error.
    """
    reader = spark.read.schema(TABLES[name]).option("header", True).option("mode", "PERMISSIVE")
    if timestamp_format:
        reader = reader.option("timestampNTZFormat", timestamp_format)
    return reader.csv(path)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header (timestamps as ISO text).

    Values keep their leading and trailing spaces, since ids and event types
    are compared exactly.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )
