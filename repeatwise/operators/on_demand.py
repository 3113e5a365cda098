"""Features that are computed when a request arrives, by a function that the caller brings."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_on_demand_features(rows: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str, inputs: list[str]) -> DataFrame:
    """``rows`` with the features that ``function`` computes for them, as new last columns.

    The function gets ``inputs`` for a batch of rows at a time and returns a
    table with one row for each, in the same order, whose columns and types are
    those of ``schema``; anything else is an error that names the column. A
    value that is missing in pandas is null.
    """
    declared = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    if taken := {f.name.lower() for f in declared.fields} & {c.lower() for c in rows.columns}:
        raise ValueError(f"features are named like columns of the rows: {', '.join(sorted(taken))}")
    fields = list(to_arrow_schema(declared))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = function(batch.select(inputs).to_pandas())
            names = [f.name for f in fields]
            if sorted(found.columns) != sorted(names):
                raise ValueError(f"features {sorted(found.columns)} were computed where {sorted(names)} are declared")
            if len(found) != len(batch):
                raise ValueError(f"{len(found)} rows of features were computed for {len(batch)} requests")
            yield pa.RecordBatch.from_arrays([*batch.columns, *(_typed(found[f.name], f) for f in fields)], [*batch.schema.names, *names])

    return rows.mapInArrow(compute, StructType([*rows.schema.fields, *declared.fields]))


def _typed(values: pd.Series, field: pa.Field) -> pa.Array:
    found = pa.Array.from_pandas(values)
    kind = lambda t: "number" if pa.types.is_integer(t) or pa.types.is_floating(t) else str(t).removeprefix("large_")
    if not pa.types.is_null(found.type) and kind(found.type) != kind(field.type):
        raise TypeError(f"feature {field.name} is {found.type}, but {field.type} is declared")
    try:
        return found.cast(field.type)
    except pa.ArrowInvalid as error:
        raise TypeError(f"feature {field.name} does not fit {field.type}: {error}") from error
