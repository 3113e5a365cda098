"""Feature formulas, value cleaning, confidence bands and feature vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from repeatwise.config import FEATURE_NAMES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def view_to_purchase_ratio(views, purchases) -> Column:
    """Views per purchase, dividing by at least one."""
    return (_col(views).cast("double") / F.greatest(F.lit(1), _col(purchases)).cast("double"))


def repeat_purchase_count(product_purchases) -> Column:
    """Purchases of the product beyond the first, never below zero."""
    return F.greatest(F.lit(0), _col(product_purchases) - 1).cast("bigint")


def mean_or_zero(total, count) -> Column:
    """total / count, or 0.0 when count is 0 or missing."""
    return F.when(F.coalesce(_col(count), F.lit(0)) > 0, _col(total) / _col(count)).otherwise(F.lit(0.0))


def zero_if_missing(c, is_double: bool = True) -> Column:
    """Null, NaN and both infinities become 0; other values are unchanged."""
    c = _col(c)
    if not is_double:
        return F.coalesce(c, F.lit(0)).cast("bigint")
    bad = c.isNull() | F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))
    return F.when(bad, F.lit(0.0)).otherwise(c)


def three_band(p) -> Column:
    """'high' below 0.3 or above 0.7, 'low' within [0.4, 0.6], else 'medium'."""
    p = _col(p)
    return (
        F.when((p < 0.3) | (p > 0.7), F.lit("high"))
        .when((p >= 0.4) & (p <= 0.6), F.lit("low"))
        .otherwise(F.lit("medium"))
    )


def two_band(p) -> Column:
    """'high' below 0.3 or above 0.7, else 'medium'."""
    p = _col(p)
    return F.when((p < 0.3) | (p > 0.7), F.lit("high")).otherwise(F.lit("medium"))


def feature_vector(names=FEATURE_NAMES, clean: bool = True) -> Column:
    """The named columns as an array<double> in the given order."""
    parts = [F.col(n).cast("double") for n in names]
    if clean:
        parts = [zero_if_missing(p) for p in parts]
    return F.array(*parts)


def features_map(vector, names=FEATURE_NAMES) -> Column:
    """Name-to-value map of a feature vector in model order."""
    return F.map_from_arrays(F.array(*[F.lit(n) for n in names]), _col(vector))


def is_purchase(event_type="event_type") -> Column:
    return _col(event_type) == F.lit("purchase")


def is_view(event_type="event_type") -> Column:
    return _col(event_type) == F.lit("view")
