"""Scans of landed provider responses and stored tables, always with a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed or stored table by name from ``base_dir`` with its explicit schema."""
    return spark.read.schema(schemas.LANDED[name]).parquet(table_path(base_dir, name))


def scan_tickers(ticker_master: DataFrame) -> DataFrame:
    """The ticker column as stored: no order, no deduplication."""
    return ticker_master.select("ticker")


def universe(ticker_master: DataFrame) -> DataFrame:
    """The ticker universe: distinct non-NULL tickers, compared exactly.

    The result has one row per listed company, so Catalyst can broadcast it into
    joins with bar or fundamentals feeds when its size estimate is under the
    broadcast threshold, and falls back to a shuffle join beyond it.
    """
    return ticker_master.where(F.col("ticker").isNotNull()).select("ticker").distinct()


def in_universe(df: DataFrame, ticker_master: DataFrame, key: str = "ticker") -> DataFrame:
    """Keep rows whose ``key`` equals a universe ticker exactly (a left-semi join).

    A semi join never repeats a row, so the ticker list needs no deduplication
    (and no shuffle) first.  It has one row per listed company, so Catalyst
    broadcasts it while its size estimate is under the broadcast threshold and
    uses a shuffle join beyond it.
    """
    tickers = ticker_master.where(F.col("ticker").isNotNull()).select("ticker")
    if key != "ticker":
        tickers = tickers.withColumnRenamed("ticker", key)
    return df.join(tickers, on=key, how="left_semi")
