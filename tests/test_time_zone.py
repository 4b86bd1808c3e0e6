"""Wall-clock arithmetic must not depend on the session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stocklake.functions.times import format_iso, hhmm, micros_between, utc_instant
from stocklake.operators.candles import session_hour_start


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_time_arithmetic_ignores_session_zone(new_york):
    spark = new_york
    # 2026-03-08 02:30 does not exist in New York; 2026-11-01 01:30 exists twice.
    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 10, 45), dt.datetime(2026, 3, 8, 1, 0),
                                 dt.datetime(2026, 3, 8, 4, 0), dt.datetime(2026, 3, 8, 2, 30)),
                                (dt.datetime(2026, 11, 1, 15, 59), dt.datetime(2026, 11, 1, 0, 0),
                                 dt.datetime(2026, 11, 1, 3, 0), dt.datetime(2026, 11, 1, 1, 30))],
                               "ts timestamp_ntz, a timestamp_ntz, b timestamp_ntz, gap timestamp_ntz")
    rows = df.select(session_hour_start("ts").alias("h"), micros_between("b", "a").alias("d"),
                     hhmm("gap").alias("t"), format_iso("gap").alias("iso")).collect()
    assert [r.h for r in rows] == [dt.datetime(2026, 3, 8, 10, 30), dt.datetime(2026, 11, 1, 15, 30)]
    assert [r.d for r in rows] == [3 * 3_600_000_000, 3 * 3_600_000_000]
    assert [r.t for r in rows] == ["02:30", "01:30"]
    assert [r.iso for r in rows] == ["2026-03-08T02:30:00", "2026-11-01T01:30:00"]
    text = spark.createDataFrame([("2026-03-08T01:30:00-05:00",)], "s string")
    assert text.select(utc_instant("s")).first()[0] == dt.datetime(2026, 3, 8, 6, 30)
