"""Text quality by a sparse ensemble of rules.

Small decision trees are grown on statistics of labelled texts. Every path of a tree is a rule: a conjunction
of thresholds. A logistic regression with an L1 penalty weighs the rules and drops most. What is left is
compiled into one Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatwise.llm.tables import read, written
from repeatwise.llm.words import grams, slices, split_words

#: Labelled texts that rules are learned from at most.
TRAINING_ROWS = 20_000
TREES, DEPTH = 12, 3
PENALTY = 0.002
#: Least score of a good text.
GOOD = 0.7

STATISTICS = [
    "log_words", "word_length", "upper_share", "digit_share", "symbol_share", "sentence_share",
    "new_line_share", "non_ascii_share", "distinct_share", "repeat_share", "distinct_trigram_share",
]

_BYTES = np.zeros((6, 256), dtype=bool)
_BYTES[0, 65:91] = True
_BYTES[1, 48:58] = True
_BYTES[2, [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"()-"]] = True
_BYTES[3, [ord("."), ord(",")]] = True
_BYTES[4, 10] = True
_BYTES[5, 128:] = True


class Rule(NamedTuple):
    """A text that meets every condition (statistic, is above, threshold) gains `weight` log odds."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float


class QualityModel(NamedTuple):
    rules: list[Rule]
    intercept: float


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of `values` between neighbouring offsets."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _distinct(values: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[new], minlength=texts)


def _statistics(texts: pa.Array) -> np.ndarray:
    words = split_words(texts, fold_case=True)
    n, count, owner = len(texts), words.count(), words.text_of_word()
    offsets = np.concatenate([[0], np.cumsum(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False))]).astype(np.int64)
    kinds = [_per_text(table[words.data], offsets) for table in _BYTES]
    size, some = np.maximum(np.diff(offsets), 1), np.maximum(count, 1)
    repeats = np.zeros(len(owner), dtype=bool)
    repeats[1:] = (words.hash[1:] == words.hash[:-1]) & (owner[1:] == owner[:-1])
    triples = grams(words.hash, 3)
    inside = owner[: len(triples)] == owner[2:] if len(triples) else np.zeros(0, dtype=bool)
    distinct_triples = _distinct(triples[inside], owner[: len(triples)][inside], n)
    return np.column_stack(
        [
            np.log1p(count),
            _per_text(words.end - words.start, words.first) / some,
            *(kind / size for kind in kinds),
            _distinct(words.hash, owner, n) / some,
            _per_text(repeats, words.first) / some,
            np.where(count > 2, distinct_triples / np.maximum(count - 2, 1), 1.0),
        ]
    )


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of `docs` other than the text, and a struct `statistics` of numbers about the whole text. A null text is empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text)):
            values = _statistics(batch.column(text))
            found = pa.StructArray.from_arrays([pa.array(column) for column in values.T], STATISTICS)
            rest = [c for c in batch.schema.names if c != text]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), found], [*rest, "statistics"])

    kind = f"struct<{', '.join(f'{name}: double' for name in STATISTICS)}>"
    return docs.mapInArrow(measure, docs.drop(text).withColumn("statistics", F.lit(None).cast(kind)).schema)


def _paths(tree: str) -> list[tuple]:
    """The conditions on the way to each leaf of a printed tree; both sides of a split are printed in turn."""
    paths, way = [], []
    for line in tree.splitlines():
        depth = (len(line) - len(line.lstrip())) // 1
        if split := re.match(r"\s*(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            way = [x for x in way if x[0] < depth] + [(depth, (STATISTICS[int(split[1])], split[2] == ">", float(split[3])))]
        elif "Predict" in line and way:
            paths.append(tuple(condition for indent, condition in way if indent < depth))
    return paths


def _holds(conditions: tuple) -> Column:
    value = lambda name: F.col(f"statistics.{name}")
    return reduce(Column.__and__, (value(name) > at if above else value(name) <= at for name, above, at in conditions))


def fit_quality_model(labelled: DataFrame, label: str = "label") -> QualityModel:
    """Rules from texts' statistics with a label of 0 or 1. Without both labels there are no rules: the score is the share of ones."""
    labelled = written(labelled.filter(F.col(label).isin(0, 1)).select("statistics", F.col(label).cast("double").alias("label")), "labelled")
    ones, rows = labelled.agg(F.sum("label"), F.count("*")).first()
    if not rows or ones in (0, rows):
        share = min(max((ones or 0) / max(rows, 1), 0.01), 0.99) if rows else 0.5
        return QualityModel([], float(np.log(share / (1 - share))))
    labelled = labelled.filter(F.pmod(F.xxhash64("statistics"), F.lit(1_000_000)) < int(min(1, TRAINING_ROWS / rows) * 1_000_000))
    vector = VectorAssembler(inputCols=STATISTICS, outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=5, minInstancesPerNode=5).fit(vector.transform(labelled.select("label", "statistics.*")))
    rules = sorted({path for tree in forest.trees for path in _paths(tree.toDebugString)})
    if not rules:
        return QualityModel([], float(np.log(ones / (rows - ones))))
    held = labelled.select("label", *(_holds(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)))
    vector = VectorAssembler(inputCols=held.columns[1:], outputCol="features")
    lasso = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=60).fit(vector.transform(held))
    return QualityModel([Rule(rule, float(w)) for rule, w in zip(rules, lasso.coefficients, strict=True) if w], float(lasso.intercept))


def quality_score(model: QualityModel) -> Column:
    """The model as an expression over the column `statistics`: the probability of a good text."""
    odds = reduce(Column.__add__, (F.when(_holds(rule.conditions), rule.weight).otherwise(0.0) for rule in model.rules), F.lit(model.intercept))
    return 1 / (1 + F.exp(-odds))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every text of `documents`, learned from three quarters of the labelled ones."""
    measured = written(text_statistics(read(spark, folder, "documents").select("doc_id", "text")), "statistics")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).dropna().dropDuplicates(["doc_id"])
    model = fit_quality_model(measured.filter(~held_out).join(labels, "doc_id"))
    return measured.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score")).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
