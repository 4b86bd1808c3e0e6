"""Newest-row-per-key selection as one grouped aggregation.

Landed feeds repeat rows: every poll resends the whole session, and reruns land
the same day twice.  Picking the newest landing per key is a ``max`` over a
struct whose leading fields are the ordering (for example ``fetched_at`` and the
tie-breaking measures) and whose trailing fields carry the row.  Spark orders
struct fields left to right, NULL below every value and NaN above every number,
so "greatest, NULLs last, NaN above every number" is exactly ``max``.  Being an
aggregate, it combines map-side before the shuffle, so a key landed thousands of
times (a hot ticker) costs one row per partition in the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _packed(order: Sequence, others: Sequence[str]) -> Column:
    """The ordering, then the remaining columns; a column that takes part in the ordering is carried once."""
    fields, seen = [], set()
    for i, o in enumerate(order):
        if not isinstance(o, str) or o not in others:
            fields.append(_col(o).alias(f"_order{i}"))
        elif o not in seen:
            seen.add(o)
            fields.append(F.col(o))
    return F.struct(*fields, *[F.col(c) for c in others if c not in seen])


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, *, newest: bool = True,
                 count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest (or, with ``newest=False``, the
    smallest) ``order`` tuple, ties broken by the remaining columns.

    ``count_as`` adds the number of rows that shared the key.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    packed = _packed(order, others)
    pick = F.max if newest else F.min
    aggs = [pick(packed).alias("_winner")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col("_winner")[c].alias(c) for c in others],
                      *([count_as] if count_as else []))


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence,
                   count_as: str | None = None) -> DataFrame:
    return pick_per_key(df, keys, order, newest=True, count_as=count_as)


def newest_version_per_key(df: DataFrame, keys: Sequence[str], time: str, tie_break: Sequence[str] = (),
                           count_as: str | None = None) -> DataFrame:
    """``newest_per_key`` by ``time``, then ``tie_break``, for feeds that land the same values again and again.

    Rows alike in all but ``time`` are first combined into one with the greatest ``time``.  Its
    state is a time and a count, so Spark hashes the rows instead of sorting every landing,
    and a task holds one row per version of a key.  Only those versions are sorted, once,
    after they have been brought together by key.
    """
    keys = list(keys)
    carried = [c for c in df.columns if c not in keys]
    versions = df.groupBy(*keys, *[c for c in carried if c != time]).agg(F.max(time).alias(time), F.count(F.lit(1)).alias("_rows"))
    out = versions.repartition(*keys).groupBy(*keys).agg(F.max(_packed([time, *tie_break], carried)).alias("_winner"), F.sum("_rows").alias("_rows"))
    return out.select(*keys, *[F.col("_winner")[c].alias(c) for c in carried], *([F.col("_rows").alias(count_as)] if count_as else []))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    return pick_per_key(df, keys, order, newest=False)


def top_one(df: DataFrame, order: Sequence) -> DataFrame:
    """The single greatest row of ``df`` by ``order``; no row when ``df`` is empty.

    A global aggregate: every partition keeps its own best row and one final task
    compares one row per partition.
    """
    others = list(df.columns)
    packed = _packed(order, others)
    best = df.agg(F.max(packed).alias("_winner")).where(F.col("_winner").isNotNull())
    return best.select(*[F.col("_winner")[c].alias(c) for c in others])
