import datetime as dt
import random

from stocklake.operators.asof import asof_latest
from stocklake.operators.latest import first_per_key, newest_per_key, newest_version_per_key, top_one

# Rows below are made up for the test.
NAN = float("nan")


def test_newest_per_key_orders_nulls_low_and_nan_high(spark):
    df = spark.createDataFrame([("a", 1, None, "x"), ("a", 1, 5.0, "y"), ("a", 0, 9.0, "z"),
                                ("b", 2, 5.0, "p"), ("b", 2, NAN, "q"), ("c", None, None, "r")],
                               "k string, t int, m double, v string")
    got = {r.k: (r.t, r.v, r.n) for r in newest_per_key(df, ["k"], ["t", "m"], count_as="n").collect()}
    assert got == {"a": (1, "y", 3), "b": (2, "q", 2), "c": (None, "r", 1)}
    first = {r.k: r.v for r in first_per_key(df, ["k"], ["t", "m"]).collect()}
    assert first == {"a": "z", "b": "p", "c": "r"}


def test_newest_version_equals_newest_row(spark):
    draw = random.Random(3)
    rows = [(draw.choice("ab"), draw.choice([None, 1, 2, 3]), draw.choice([None, 1.0, NAN]), draw.choice("xy")) for _ in range(60)]
    df = spark.createDataFrame(rows + rows[:9], "k string, t int, m double, v string").repartition(4)
    for keys in (["k"], ["k", "v"]):
        expected = newest_per_key(df, keys, ["t", "m"], count_as="n").collect()
        assert sorted(map(repr, newest_version_per_key(df, keys, "t", ["m"], count_as="n").collect())) == sorted(map(repr, expected))


def test_top_one_and_empty_input(spark):
    df = spark.createDataFrame([(1, "a"), (3, "b"), (2, "c")], "t int, v string")
    assert [tuple(r) for r in top_one(df, ["t"]).collect()] == [(3, "b")]
    assert top_one(df.where("t > 5"), ["t"]).count() == 0


def d(day):
    return dt.date(2024, 3, day)


def test_asof_latest(spark):
    left = spark.createDataFrame([("A", d(1), 10.0), ("A", d(3), 11.0), ("A", d(5), 12.0), ("B", d(2), 20.0),
                                  (None, d(4), 30.0)], "k string, date date, close double")
    right = spark.createDataFrame([("A", d(3), 1.0), ("A", d(4), 2.0), ("B", d(3), 5.0), (None, d(1), 9.0)],
                                  "k string, date date, eps double")
    out = asof_latest(left, right, by=["k"], on="date", right_cols=["eps"], right_on_as="snap_date")
    got = sorted((r.k or "", r.date.day, r.close, r.snap_date.day if r.snap_date else None, r.eps)
                 for r in out.collect())
    # same-day snapshots count; no earlier snapshot gives NULLs; a NULL key never matches
    assert got == [("", 4, 30.0, None, None), ("A", 1, 10.0, None, None), ("A", 3, 11.0, 3, 1.0),
                   ("A", 5, 12.0, 4, 2.0), ("B", 2, 20.0, None, None)]
