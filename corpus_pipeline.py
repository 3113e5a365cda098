"""Cleaning of a document corpus for language-model training, in stages that are each written and read again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatwise.config import workspace
from repeatwise.llm.contamination import contaminated_documents
from repeatwise.llm.language import fit_language_model, identify_languages
from repeatwise.llm.mixing import mixed_texts
from repeatwise.llm.near_duplicates import near_duplicates
from repeatwise.llm.personal_data import find_personal_data
from repeatwise.llm.tables import broadcast_if_small, read, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in none of the languages that the labelled documents have, and texts without letters."""
    found = identify_languages(docs, fit_language_model(docs))
    return found.filter(F.col(found.columns[-1])["accepted"]).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; rows that repeat an id and a text stay once.

    An id may have several texts: only those with a near-duplicate are dropped.
    """
    found = near_duplicates(docs).filter("not kept").select(F.col("doc_id").alias("hit"), "text_hash").distinct()
    dropped = broadcast_if_small(written(found, "dropped"))
    repeated = broadcast_if_small(written(docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id"), "repeated"))
    left = docs.join(dropped, (docs["doc_id"] == F.col("hit")) & (F.xxhash64(docs["text"]) == F.col("text_hash")), "left_anti")
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, also with one of them inserted, dropped or changed."""
    found = written(contaminated_documents(docs, read(spark, folder, "benchmark")).select(F.col("doc_id").alias("hit"), "text_hash"), "dropped")
    same = docs["doc_id"].eqNullSafe(F.col("hit")) & (F.xxhash64(docs["text"]) == F.col("text_hash"))
    return docs.join(broadcast_if_small(found), same, "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets."""
    found = find_personal_data(docs, masked_text=True)
    return found.withColumn("n_chars", F.when(F.size(found.columns[-1]) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: blocks of words from every source, as often as its weight asks for."""
    return mixed_texts(docs)


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the whole table `documents`; each result is written to the shared checkpoint folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        path = f"{workspace(spark)}/corpus/{name.replace(' ', '-')}-{uuid.uuid4().hex}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
