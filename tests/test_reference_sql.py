"""Every query with a DuckDB statement returns exactly what the statement returns."""

from __future__ import annotations

import pytest

from repeatwise.plans import evaluation


def test_binned_auc_is_within_bound(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {r["model_version"]: r for r in evaluation.holdout_roc_auc(spark, folder).collect()}
    for r in evaluation.holdout_roc_auc_binned(spark, folder).collect():
        e = exact[r["model_version"]]
        assert (r["positives"], r["negatives"]) == (e["positives"], e["negatives"])
        assert (r["roc_auc"] is None) == (e["roc_auc"] is None)
        if r["roc_auc"] is not None:
            assert abs(r["roc_auc"] - e["roc_auc"]) <= 0.01
