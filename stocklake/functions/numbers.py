"""Numeric cleaning: NaN, missing volume and integer truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so aggregates skip it instead of turning NaN themselves."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def volume_or_zero(c) -> Column:
    """Missing volume (NULL or NaN) is 0; other values are truncated toward zero."""
    return F.coalesce(nan_to_null(c).try_cast("long"), F.lit(0).cast("long"))


def volume_or_null(c) -> Column:
    """Missing volume (NULL or NaN) stays NULL; other values are truncated toward zero."""
    return nan_to_null(c).try_cast("long")
