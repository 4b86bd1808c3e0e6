import datetime as dt

from pyspark.sql import functions as F

from stocklake.functions.times import format_iso, run_date
from stocklake.operators.wide import (flatten_columns, rename_ohlcv, resolve_ohlcv_columns, tag_ticker,

# Provider frames below are made up for the test.
                                      union_frames, wide_to_long)

WIDE = ("Datetime string, Close struct<AAA: double, BBB: double>, High struct<AAA: double, BBB: double>, "
        "Low struct<AAA: double, BBB: double>, Open struct<AAA: double, BBB: double>, "
        "Volume struct<AAA: double, BBB: double>")


def test_flatten_and_resolve(spark):
    df = spark.createDataFrame([("2024-03-04T09:30:00-05:00", (1.0, 2.0), (1.5, 2.5), (0.5, 1.5), (0.9, 1.9),
                                 (10.0, None))], WIDE)
    flat = flatten_columns(df)
    assert flat.columns == ["Datetime", "Close_AAA", "Close_BBB", "High_AAA", "High_BBB", "Low_AAA", "Low_BBB",
                            "Open_AAA", "Open_BBB", "Volume_AAA", "Volume_BBB"]
    assert flatten_columns(flat).columns == flat.columns


def test_resolve_rules():
    assert resolve_ohlcv_columns(["Close_LOW", "High_LOW", "Low_LOW", "Open_LOW", "Volume_LOW"])["Low"] == "Low_LOW"
    assert resolve_ohlcv_columns(["Adj Close_AAA", "Close_AAA", "High_AAA", "Low_AAA", "Open_AAA",
                                  "Volume_AAA"])["Close"] == "Adj Close_AAA"
    assert resolve_ohlcv_columns(["Close_AAA", "High_AAA", "Low_AAA", "Open_AAA"]) is None
    assert resolve_ohlcv_columns(["close_aaa", "High", "Low", "Open", "Volume"]) is None


def test_single_ticker_path(spark):
    df = spark.createDataFrame([("t", 1.0, 2.0, 0.5, 1.5, 7.0)],
                               "Datetime string, Open_X double, High_X double, Low_X double, Close_X double, Volume_X double")
    bars = tag_ticker(rename_ohlcv(df), "X")
    assert bars.columns == ["Datetime", "Volume", "Open", "High", "Low", "Close", "ticker"]
    assert rename_ohlcv(df.drop("Volume_X")) is None


def test_wide_to_long_and_union(spark):
    df = spark.createDataFrame([("t1", (1.0, 2.0), (1.5, 2.5), (0.5, 1.5), (0.9, 1.9), (10.0, None))], WIDE)
    long = wide_to_long(df)
    rows = sorted(map(tuple, long.collect()))
    assert rows == [("t1", "AAA", 10.0, 0.9, 1.5, 0.5, 1.0), ("t1", "BBB", None, 1.9, 2.5, 1.5, 2.0)]
    both = union_frames([long, long.drop("Volume")])
    assert both.count() == 4 and both.where(F.col("Volume").isNull()).count() == 3


def test_iso_format_and_run_date(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 4, 9, 30),)], "ts timestamp_ntz")
    assert df.select(format_iso("ts")).first()[0] == "2024-03-04T09:30:00"
    assert df.select(run_date("2024-03-10")).first()[0] == dt.date(2024, 3, 10)
