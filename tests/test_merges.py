import datetime as dt

from stocklake import schemas
from stocklake.operators.merge import insert_new, upsert
from stocklake.plans.constituents import new_members
from stocklake.plans.index import merge_index

# Index rows and member rows below are made up for the test.


def d(day):
    return dt.date(2024, 3, day)


def test_index_upsert_replaces_all_measures(spark):
    history = spark.createDataFrame([(d(1), 1.0, 2.0, 0.5, 1.5, 0.0), (d(2), 1.0, 2.0, 0.5, 1.5, None)],
                                    schemas.INDEX_HISTORY)
    source = spark.createDataFrame([(d(2), 3.0, 4.0, 2.5, None, 0.0), (d(3), 5.0, 6.0, 4.5, 5.5, 0.0)],
                                   schemas.INDEX_HISTORY)
    once = merge_index(history, source)
    twice = merge_index(once, source)
    expect = [(d(1), 1.0, 2.0, 0.5, 1.5, 0.0), (d(2), 3.0, 4.0, 2.5, None, 0.0), (d(3), 5.0, 6.0, 4.5, 5.5, 0.0)]
    assert sorted(map(tuple, once.collect())) == expect
    assert sorted(map(tuple, twice.collect())) == expect


def member(ticker, company, page=1, row=1):
    return (page, row, ticker, company, "S", "I", "L", "D", "C", "F")


def test_insert_only_merge(spark):
    stored = spark.createDataFrame([("AAA", "Old name", None, None, None, None, None, None)], schemas.TICKERS)
    parsed = spark.createDataFrame(
        [member("AAA", "New name", 1, 1), member("BBB", "First", 1, 2), member("BBB", "Second", 2, 1),
         member(None, "No ticker", 1, 3), member(None, "No ticker", 2, 2)],
        "page_id long, row_no int, ticker string, company string, sector string, sub_industry string, "
        "location string, date_added string, cik string, founded string")
    inserted = sorted((r.ticker or "", r.company) for r in new_members(parsed, stored).collect())
    assert inserted == [("", "No ticker"), ("", "No ticker"), ("BBB", "First")]


def test_insert_new_never_matches_null(spark):
    target = spark.createDataFrame([("A",), (None,)], "k string")
    source = spark.createDataFrame([("A",), ("B",), (None,)], "k string")
    assert sorted((r.k or "") for r in insert_new(target, source, "k").collect()) == ["", "B"]
    assert sorted((r.k or "") for r in upsert(target, source.where("k = 'B'"), "k").collect()) == ["", "A", "B"]
