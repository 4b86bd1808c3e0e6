"""As-of join: attach to each left row the latest right row at or before its time.

Spark has no as-of join operator.  Both sides are unioned into one stream per
key, sorted by time with right rows first on equal times, and a running
``last(..., ignorenulls)`` window carries the latest right row forward.  This is
one shuffle on the key and a sort inside each partition; no pairs are formed, so
the cost stays linear however many right rows a key has.  All rows of one key
meet in one task, so it is meant for series whose rows per key are bounded
(daily candles, daily snapshots, macro observations); for finer series add a
coarser time bucket to the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(left: DataFrame, right: DataFrame, by: Sequence[str], on: str,
                right_cols: Sequence[str], right_on_as: str) -> DataFrame:
    """For each ``left`` row, the ``right`` row with the same ``by`` keys and the
    greatest ``on`` at or before the left row's ``on``.

    ``right`` must already hold one row per (``by``, ``on``).  The matched right
    columns are added under their own names, with the right ``on`` as
    ``right_on_as``; with no match they are NULL.  As in an equality join, a
    NULL key never matches.
    """
    by = list(by)
    for c in by:
        right = right.where(F.col(c).isNotNull())
    left_cols = [c for c in left.columns if c not in by and c != on]
    lhs = left.select(*by, on, F.lit(1).alias("_side"), F.struct(*left_cols).alias("_left"))
    rhs = right.select(*by, on, F.lit(0).alias("_side"),
                       F.struct(F.col(on).alias(right_on_as), *[F.col(c) for c in right_cols]).alias("_right"))
    w = (Window.partitionBy(*by).orderBy(F.col(on), F.col("_side"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = lhs.unionByName(rhs, allowMissingColumns=True)
    carried = both.withColumn("_match", F.last("_right", ignorenulls=True).over(w))
    out = carried.where(F.col("_side") == 1)
    return out.select(*by, on, *[F.col("_left")[c].alias(c) for c in left_cols],
                      F.col("_match")[right_on_as].alias(right_on_as),
                      *[F.col("_match")[c].alias(c) for c in right_cols])
