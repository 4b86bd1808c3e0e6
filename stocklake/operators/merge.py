"""Keyed merges on immutable parquet tables.

Parquet has no MERGE; a merge here is a pair of joins whose result is written as
a new table version.  Both merges are idempotent for non-NULL keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Matched keys take every source value (NULLs included); unmatched rows of both
    sides survive.  ``source`` must hold one row per key."""
    kept = target.join(source.select(key).where(F.col(key).isNotNull()), on=key, how="left_anti")
    return kept.unionByName(source.select(*target.columns))


def insert_new(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Source rows whose key is not in the target.  A NULL key never matches, so
    NULL-key source rows are always inserted, as a row-by-row SQL MERGE would."""
    present = target.select(key).where(F.col(key).isNotNull()).distinct()
    return source.join(present, on=key, how="left_anti")
