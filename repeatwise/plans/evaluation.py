"""Evaluation of scored holdout rows of trained models, per model version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatwise.config import FEATURE_NAMES
from repeatwise.functions.features import three_band, two_band
from repeatwise.operators.metrics import binned_auc, class_metrics, confusion_counts, exact_auc
from repeatwise.plans.serving import trailing_serving_features
from repeatwise.plans.training import training_set
from repeatwise.sources.events import valid_events
from repeatwise.sources.tables import read_table

VERSION = ["model_version"]


def scored_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout rows with a probability, and the predicted class (1 when probability > 0.5)."""
    rows = read_table(spark, folder, "holdout_scores").where(F.col("probability").isNotNull())
    return rows.withColumn("predicted", (F.col("probability") > 0.5).cast("int"))


def report_rows(metrics: DataFrame, groups) -> DataFrame:
    """Per-class, accuracy, macro and weighted rows of a classification report."""
    null = F.lit(None).cast("double")

    def entry(label, precision, recall, f1, support):
        return F.struct(
            F.lit(label).alias("row_label"),
            precision.alias("precision"),
            recall.alias("recall"),
            f1.alias("f1"),
            support.cast("bigint").alias("support"),
        )

    c = F.col
    entries = F.array(
        entry("0", c("precision_0"), c("recall_0"), c("f1_0"), c("support_0")),
        entry("1", c("precision_1"), c("recall_1"), c("f1_1"), c("support_1")),
        entry("accuracy", null, null, c("accuracy"), c("n")),
        entry("macro avg", c("macro_precision"), c("macro_recall"), c("macro_f1"), c("n")),
        entry("weighted avg", c("weighted_precision"), c("weighted_recall"), c("weighted_f1"), c("n")),
    )
    return metrics.select(*groups, F.inline(entries)).select(
        *groups, "row_label", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support")
    )


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with accuracy and averages, per model version."""
    counts = confusion_counts(scored_holdout(spark, folder), VERSION, "will_repurchase", "predicted")
    return report_rows(class_metrics(counts), VERSION)


def confusion_rows(counts: DataFrame, groups) -> DataFrame:
    def cell(actual, predicted, count):
        return F.struct(F.lit(actual).alias("actual"), F.lit(predicted).alias("predicted"), F.col(count).alias("count"))

    cells = F.array(cell(0, 0, "tn"), cell(0, 1, "fp"), cell(1, 0, "fn"), cell(1, 1, "tp"))
    return counts.select(*groups, F.inline(cells)).select(
        *groups, F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("count").cast("bigint")
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Actual against predicted class counts per model version, all four cells present."""
    counts = confusion_counts(scored_holdout(spark, folder), VERSION, "will_repurchase", "predicted")
    return confusion_rows(counts, VERSION)


def holdout_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of each model version's holdout probabilities (ties count half)."""
    return exact_auc(scored_holdout(spark, folder), VERSION, "will_repurchase", "probability")


def holdout_roc_auc_binned(spark: SparkSession, folder: str, bins: int = 200) -> DataFrame:
    """ROC AUC of each model version from probabilities cut into bins of equal mass; counts are exact."""
    return binned_auc(scored_holdout(spark, folder), VERSION, "will_repurchase", "probability", bins)


def confidence_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Both band rules applied to every scored probability."""
    rows = read_table(spark, folder, "holdout_scores").where(F.col("probability").isNotNull())
    return rows.select(
        "row_id", "model_version", "probability", three_band("probability").alias("three_band"), two_band("probability").alias("two_band")
    )


def feature_skew(training: DataFrame, serving: DataFrame) -> DataFrame:
    """Per feature: pairs, pairs whose two values differ, and both means.

    ``serving`` holds the features of events; events of a pair tied at the
    cutoff have equal features, so any one of them stands for the pair.
    """
    keys = ["user_id", "product_id", "cutoff_time"]
    served = serving.withColumnRenamed("ts", "cutoff_time").select(*keys, F.struct(*FEATURE_NAMES).alias("_served"))
    once = training.select(*keys, *FEATURE_NAMES).join(served, keys).groupBy(*keys).agg(
        F.first(F.struct(*FEATURE_NAMES)).alias("_trained"), F.first("_served").alias("_served")
    )
    totals, cells = [F.count(F.lit(1)).alias("pairs")], []
    for name in FEATURE_NAMES:
        a, b = (F.col(f"{side}.{name}").cast("double") for side in ("_trained", "_served"))
        differs = F.abs(a - b) > 1e-6 * F.greatest(F.abs(a), F.abs(b))
        totals += [F.count_if(differs).alias(f"_d_{name}"), F.avg(a).alias(f"_t_{name}"), F.avg(b).alias(f"_s_{name}")]
        cells.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.col("pairs"),
                F.col(f"_d_{name}").alias("differing_pairs"),
                F.col(f"_t_{name}").alias("training_mean"),
                F.col(f"_s_{name}").alias("serving_mean"),
            )
        )
    return once.agg(*totals).select(F.inline(F.array(*cells)))


def training_serving_skew(spark: SparkSession, folder: str) -> DataFrame:
    """How the features that the model is trained on differ from those that serving computes at the same moment."""
    return feature_skew(training_set(spark, folder), trailing_serving_features(valid_events(spark, folder)))
