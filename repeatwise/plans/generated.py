"""Features generated from lists of primitive names, so that a new feature needs no new code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatwise.config import output_path
from repeatwise.functions.primitives import primitive_aggregates, primitive_time_parts
from repeatwise.sources.events import valid_events

TARGET_KEYS = {"users": "user_id", "products": "product_id", "events": "event_id"}
AGGREGATES = ("sum", "mean", "count", "max", "min")
TIME_PARTS = ("day", "month", "weekday")


def feature_definitions(targets: Sequence[str], aggregates: Sequence[str], time_parts: Sequence[str]) -> list[tuple[str, str, str, str | None]]:
    """(name, target, primitive, input column) of every feature; counting reads no column."""
    found = []
    for target in dict.fromkeys(targets):
        if target not in TARGET_KEYS:
            raise ValueError(f"unknown target {target!r}; known: {sorted(TARGET_KEYS)}")
        if target == "events":
            found += [(f"{p.upper()}(ts)", target, p, "ts") for p in dict.fromkeys(time_parts)]
        else:
            found += [
                ("COUNT(events)", target, p, None) if p == "count" else (f"{p.upper()}(events.amount)", target, p, "amount")
                for p in dict.fromkeys(aggregates)
            ]
    return found


def generated_features(valid: DataFrame, definitions: Sequence[tuple[str, str, str, str | None]]) -> DataFrame | None:
    """One row per target, instance and feature; None without definitions.

    All features of a target come from one pass over the events, combined
    before the shuffle, and are then unfolded into rows.
    """
    result = None
    for target, key in TARGET_KEYS.items():
        names = {primitive: name for name, of, primitive, _ in definitions if of == target}
        if not names:
            continue
        if target == "events":
            wide = valid.select(key, *primitive_time_parts("ts", list(names), names))
        else:
            wide = valid.groupBy(key).agg(*primitive_aggregates("amount", list(names), names))
        cells = [F.struct(F.lit(n).alias("feature"), F.col(f"`{n}`").cast("double").alias("value")) for n in names.values()]
        rows = wide.select(F.lit(target).alias("target"), F.col(key).cast("string").alias("instance_id"), F.inline(F.array(*cells)))
        result = rows if result is None else result.unionByName(rows)
    return result


def generate_features(
    spark: SparkSession,
    folder: str,
    targets: Sequence[str] = tuple(TARGET_KEYS),
    agg_primitives: Sequence[str] = AGGREGATES,
    trans_primitives: Sequence[str] = TIME_PARTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Features of users, products and events from primitive names; their definitions are saved as a table.

    Leaving a primitive or target out removes its rows alone. Names that repeat
    count once, and an unknown name is an error.
    """
    valid = valid_events(spark, folder)
    primitive_aggregates("amount", agg_primitives)
    primitive_time_parts("ts", trans_primitives)
    definitions = feature_definitions(targets, agg_primitives, trans_primitives)
    table = spark.createDataFrame(definitions, "name string, target string, primitive string, input_column string")
    table.coalesce(1).write.mode("overwrite").parquet(f"{out_dir or output_path(spark, folder, 'generated_features')}/definitions")
    found = generated_features(valid, definitions)
    return found if found is not None else spark.createDataFrame([], "target string, instance_id string, feature string, value double")
