"""Provider responses shaped as wide frames.

A price download for several tickers comes back with two-level column labels:
one column per (measure, ticker), e.g. ``Close`` -> ``AAA``.  In Spark that is a
struct column per measure with one field per ticker.  These operators flatten
the labels, find the OHLCV columns by name, and turn a wide frame into long bars
(one row per ticker and time) without looping over tickers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OHLCV = ["Volume", "Open", "High", "Low", "Close"]


def flatten_columns(df: DataFrame, sep: str = "_") -> DataFrame:
    """Join two-level labels with ``sep``: struct column ``Close`` with field ``AAA``
    becomes ``Close_AAA``.  Flat frames pass through unchanged."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StructType):
            cols += [F.col(field.name)[sub.name].alias(f"{field.name}{sep}{sub.name}".strip(sep))
                     for sub in field.dataType.fields]
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def resolve_ohlcv_columns(columns: Sequence[str], measures: Sequence[str] = OHLCV) -> dict[str, str] | None:
    """For each measure, the first column whose name contains it (case-sensitive).

    Returns ``{measure: column}``, or None when a measure has no column (the
    ticker is then skipped).  The first hit wins, so an earlier ``Adj Close_X``
    is taken for ``Close``, and ``Close_LOW`` is not taken for ``Low``
    unless no better column comes first.  Only names are inspected, never rows.
    """
    found = {}
    for m in measures:
        hit = next((c for c in columns if m in c), None)
        if hit is None:
            return None
        found[m] = hit
    return found


def rename_ohlcv(df: DataFrame, time_col: str = "Datetime") -> DataFrame | None:
    """Rename the resolved OHLCV columns to their measure names and keep them with the
    time column; None when a measure is missing."""
    mapping = resolve_ohlcv_columns(df.columns)
    if mapping is None:
        return None
    return df.select(F.col(time_col), *[F.col(src).alias(m) for m, src in mapping.items()])


def tag_ticker(df: DataFrame, ticker: str) -> DataFrame:
    """Add the ticker a single-ticker frame belongs to."""
    return df.withColumn("ticker", F.lit(ticker))


def wide_to_long(wide: DataFrame, time_col: str = "Datetime", measures: Sequence[str] = OHLCV) -> DataFrame:
    """Turn a wide frame (one struct column per measure, one field per ticker) into long
    bars: one row per (time, ticker) with the measures as columns.

    One ``inline`` over an array of per-ticker structs: a single narrow
    projection, whatever the number of tickers.  Tickers missing a measure are
    left out, as a per-ticker download lacking a column would be.
    """
    per_measure = {m: wide.schema[m].dataType for m in measures if m in wide.columns}
    if len(per_measure) < len(measures):
        return wide.sparkSession.createDataFrame([], f"{time_col} string, ticker string, "
                                                 + ", ".join(f"{m} double" for m in measures))
    tickers = [f.name for f in per_measure[measures[0]].fields]
    complete = [t for t in tickers if all(t in per_measure[m].fieldNames() for m in measures)]
    rows = F.array(*[F.struct(F.lit(t).alias("ticker"),
                              *[F.col(m)[t].cast("double").alias(m) for m in measures]) for t in complete])
    return wide.select(F.col(time_col), F.inline(rows))


def union_frames(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames by column name, keeping duplicates; missing columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
