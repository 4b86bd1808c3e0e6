import datetime as dt

import pytest
from pyspark.sql import functions as F

from stocklake import schemas
from stocklake.plans.bars import bar_export, load_hourly, load_intraday, stage_csv
from stocklake.sinks import tables

# Landed rows below are made up for the test.

FETCHED = dt.datetime(2024, 3, 4, 21, 0, 0, 123456)
DAY = dt.date(2024, 3, 4)
MASTER = [("AAA", "A Inc", "Tech", None, None, None, None, None), (None, "No ticker", None, None, None, None, None, None)]


def landed(ticker, interval, text, price=1.0, volume=10.5):
    return (ticker, interval, text, price, price, price, price, volume, FETCHED, DAY)


def test_intraday_load_rejects_and_counts(spark, tmp_path):
    feed = spark.createDataFrame([landed("AAA", "15m", "2024-03-04T09:30:00-05:00"),
                                  landed("AAA", "15m", "2024-03-04T09:30:00-05:00"),   # repeat kept
                                  landed("AAA", "15m", None), landed("AAA", "15m", "N/A"),
                                  landed("AAA", "1h", "2024-03-04 09:30:00-05:00"),
                                  landed("ZZZ", "15m", "2024-03-04T09:30:00-05:00")], schemas.BAR_FEED)
    master = spark.createDataFrame(MASTER, schemas.TICKERS)
    report = load_intraday(feed, master, str(tmp_path / "bars"), str(tmp_path / "rejects"))
    assert (report.rows_read, report.rows_stored, report.rows_rejected) == (4, 2, 2)
    stored = tables.read_stored(spark, report.target, schemas.BARS).collect()
    assert [r.volume for r in stored] == [10, 10]
    reasons = sorted(r.reason for r in spark.read.parquet(report.rejects).collect())
    assert reasons == ["missing time", "unreadable time"]


def test_empty_intraday_input_leaves_target_untouched(spark, tmp_path):
    feed = spark.createDataFrame([landed("ZZZ", "15m", "2024-03-04T09:30:00-05:00")], schemas.BAR_FEED)
    master = spark.createDataFrame(MASTER, schemas.TICKERS)
    report = load_intraday(feed, master, str(tmp_path / "bars"), str(tmp_path / "rejects"))
    assert report.rows_read == 0 and not (tmp_path / "bars").exists()
    assert tables.read_stored(spark, report.target, schemas.BARS).count() == 0


def test_hourly_load_is_all_or_nothing(spark, tmp_path):
    master = spark.createDataFrame(MASTER, schemas.TICKERS)
    target = str(tmp_path / "bars")
    good = spark.createDataFrame([landed("AAA", "1h", "2024-03-04 09:30:00-05:00", volume=float("nan"))],
                                 schemas.BAR_FEED)
    assert load_hourly(good, master, target).rows_stored == 1
    bad = spark.createDataFrame([landed("AAA", "1h", "2024-03-04 10:30:00-05:00"),
                                 landed("AAA", "1h", "2024-03-04 25:30:00-05:00")], schemas.BAR_FEED)
    assert load_hourly(bad, master, target).failed_runs == (DAY,)
    after = tables.read_stored(spark, target, schemas.BARS).collect()
    assert len(after) == 1 and after[0].volume is None


def test_csv_staging_round_trip(spark, tmp_path):
    rows = [("AAA", dt.datetime(2024, 3, 4, 9, 30), 1.1, None, 0.1 + 0.2, -0.0, 0, FETCHED, "15m", DAY),
            ("AAA", dt.datetime(2024, 3, 4, 9, 30), 1.1, None, 0.1 + 0.2, -0.0, 0, FETCHED, "15m", DAY),
            ("B,C", dt.datetime(2024, 3, 4, 9, 45, 0, 1), 1e300, 5e-324, 2.0, 3.0, None, FETCHED, "15m", DAY)]
    df = spark.createDataFrame(rows, schemas.BARS)
    back = stage_csv(df, str(tmp_path / "staged"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    # made-up tickers: padded, blank and multi-line text, and text that looks like an escape
    odd = ["AAA ", " AAA", "", " ", "A\nB", "A\r\nB", "%", "%0A", 'A"B', "\\n", None]
    texts = spark.createDataFrame([(t, *rows[0][1:]) for t in odd], schemas.BARS)
    back = stage_csv(texts, str(tmp_path / "staged"))
    assert sorted((r.ticker for r in back.collect()), key=repr) == sorted(odd, key=repr)
    again = stage_csv(df.limit(1), str(tmp_path / "staged"))
    assert again.count() == 1
    # the earlier copies are gone from the folder, not only left unread
    lines = [line for part in (tmp_path / "staged").rglob("*.csv") for line in part.read_text().splitlines()]
    assert len(lines) == 2 and lines[0].startswith("ticker,ts,")


def test_export_replaces_an_earlier_one(spark, tmp_path):
    def folder(name, *rows):
        spark.createDataFrame(list(rows), schemas.BAR_FEED).write.parquet(str(tmp_path / name / "bar_feed.parquet"))
        spark.createDataFrame(MASTER, schemas.TICKERS).write.parquet(str(tmp_path / name / "ticker_master.parquet"))
        return str(tmp_path / name)

    nan = float("nan")
    both = folder("both", landed("AAA", "15m", "2024-03-04T09:30:00-05:00", volume=nan), landed("AAA", "1h", "2024-03-04 09:30:00-05:00", nan, nan))
    target = str(tmp_path / "export")
    got = sorted(map(tuple, bar_export(spark, both, target).collect()))
    assert got == [("AAA", "15m", "2024-03-04T09:30:00", 1.0, 1.0, 1.0, 1.0, 0), ("AAA", "1h", "2024-03-04T09:30:00", None, None, None, None, None)]
    one = folder("one", landed("AAA", "15m", "2024-03-05T10:00:00-05:00"))
    assert bar_export(spark, one, target).count() == spark.read.parquet(target).count() == 1
