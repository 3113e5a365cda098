"""Comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.conftest import duck


def assert_same(df, sql: str, folder: str, keys: list[str], atol: float = 1e-6) -> None:
    got = df.toPandas()
    want = duck(folder).sql(sql).df()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    got = got.sort_values(keys).reset_index(drop=True)
    want = want.sort_values(keys).reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b) and not pd.api.types.is_bool_dtype(a):
            x = pd.to_numeric(a, errors="coerce").astype("float64").to_numpy()
            y = pd.to_numeric(b, errors="coerce").astype("float64").to_numpy()
            assert np.isclose(x, y, atol=atol, equal_nan=True).all(), c
        else:
            assert (a.astype(str) == b.astype(str)).all(), c
