"""Chart indicators of each ticker's daily closes: moving averages and relative strength."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklake import schemas
from stocklake.operators.candles import daily_candles
from stocklake.plans.bars import intraday_rows
from stocklake.sources.landed import read_table

# Functions of this module travel with their tasks, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Days averaged by the simple and the exponential averages, and by the relative strength index.
SIMPLE, EXPONENTIAL, STRENGTH = (5, 20), (12, 26), 14


def moving_average(days: int):
    """Mean of this close and the ones before it; NULL while there are fewer than ``days``."""
    last = Window.partitionBy("ticker").orderBy("date").rowsBetween(1 - days, Window.currentRow)
    return F.when(F.count("close").over(last) == days, F.avg("close").over(last))


def exponential_average(closes: list[float], days: int) -> list[float]:
    """Starts at the first close and moves towards each later one by 2 / (days + 1) of the gap."""
    out = [closes[0]]
    for close in closes[1:]:
        out.append(out[-1] + (close - out[-1]) * 2 / (days + 1))
    return out


def relative_strength(closes: list[float], days: int = STRENGTH) -> list[float | None]:
    """Share of gains in all recent movement, in percent; None for the first ``days`` closes and where nothing moved.

    The averages start as plain means of the first ``days`` movements and then move on by
    one part in ``days``.
    """
    moves = [after - before for before, after in zip(closes, closes[1:])]
    gains, losses = [max(m, 0.0) for m in moves], [max(-m, 0.0) for m in moves]
    out: list[float | None] = [None] * min(days, len(closes))
    gain, loss = sum(gains[:days]) / days, sum(losses[:days]) / days
    for i in range(days - 1, len(moves)):
        if i >= days:
            gain, loss = ((days - 1) * gain + gains[i]) / days, ((days - 1) * loss + losses[i]) / days
        out.append(100 * gain / (gain + loss) if gain + loss > 0 else None)
    return out


def _recursive(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("date")
    closes = rows["close"].tolist()
    return rows.assign(**{f"ema_{n}": exponential_average(closes, n) for n in EXPONENTIAL},
                       **{f"rsi_{STRENGTH}": pd.array(relative_strength(closes), "Float64")})


def indicators(daily: DataFrame) -> DataFrame:
    """All indicators for each candle with a close, in date order per ticker; missing days are not filled.

    The exponential averages and relative strength build on their own previous value,
    which no window function can do, so each ticker's closes (one a trading day) are
    walked in Python.  The simple averages use the same partitioning.
    """
    closes = daily.where(F.col("close").isNotNull()).select("ticker", "date", "close")
    simple = closes.select("*", *[moving_average(n).alias(f"sma_{n}") for n in SIMPLE])
    names = [*simple.columns, *[f"ema_{n}" for n in EXPONENTIAL], f"rsi_{STRENGTH}"]
    schema = schemas.StructType([schemas.StructField("ticker", schemas.S), schemas.StructField("date", schemas.DT),
                                 *[schemas.StructField(name, schemas.D) for name in names[2:]]])
    return simple.groupBy("ticker").applyInPandas(_recursive, schema)


def technical_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators(daily_candles(intraday_rows(read_table(spark, base_dir, "bar_feed"), read_table(spark, base_dir, "ticker_master"))))
