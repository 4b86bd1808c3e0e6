import datetime as dt
import math

from pyspark.sql import functions as F

from stocklake.functions.formatting import format_money, format_ratio
from stocklake.functions.json_fields import json_object_keys_or_null, number_fields
from stocklake.functions.numbers import nan_to_null, volume_or_null, volume_or_zero
from stocklake.functions.text import blank_to_null, clean_cell, normalize_ticker, strip_text
from stocklake.functions.times import utc_instant, wall_clock


def one_column(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_text_removes_unicode_space(spark):
    got = one_column(spark, [" \t AB ", "\n x y  ", "\x1cq\x1f", None], "string", strip_text)
    assert got == ["AB", "x y", "q", None]


def test_blank_to_null_keeps_text_unchanged(spark):
    got = one_column(spark, ["   ", "O'Neil", "0000012345", " padded "], "string", blank_to_null)
    assert got == [None, "O'Neil", "0000012345", " padded "]


def test_ticker_cleaning(spark):
    got = one_column(spark, [" AB.C ", "BRK.B", ""], "string", lambda c: clean_cell(normalize_ticker(c)))
    assert got == ["AB-C", "BRK-B", None]


def test_wall_clock_reading(spark):
    values = ["2024-03-04T09:30:00-05:00", "2024-03-04 10:30:00-04:00", "2024-03-04T09:30:00",
              "2026-03-02T25:00:00-05:00", "2026-02-30T09:30:00", "03/02/2026 09:30", "N/A", "", None,
              "2024-03-04"]
    got = one_column(spark, values, "string", wall_clock)
    assert got[:3] == [dt.datetime(2024, 3, 4, 9, 30), dt.datetime(2024, 3, 4, 10, 30), dt.datetime(2024, 3, 4, 9, 30)]
    assert got[3:] == [None] * 7


def test_utc_instant_applies_offset(spark):
    got = one_column(spark, ["2024-03-04T09:30:00-05:00", "2024-03-04T09:30:00+05:30", "2024-03-04T09:30:00"],
                     "string", utc_instant)
    assert got == [dt.datetime(2024, 3, 4, 14, 30), dt.datetime(2024, 3, 4, 4, 0), dt.datetime(2024, 3, 4, 9, 30)]


def test_volume_rules(spark):
    values = [float("nan"), None, 12.9, -3.7]
    assert one_column(spark, values, "double", volume_or_zero) == [0, 0, 12, -3]
    assert one_column(spark, values, "double", volume_or_null) == [None, None, 12, -3]


def test_nan_becomes_null(spark):
    assert one_column(spark, [float("nan"), 1.5, None], "double", nan_to_null) == [None, 1.5, None]


def test_money_format(spark):
    got = one_column(spark, [391035000000.0, -1200.0, None, 1234.5678, 0.0625, float("nan")], "double", format_money)
    assert got == ["$391,035,000,000", "$-1,200", "$", "$1,234.568", "$0.063", "$NaN"]


def test_ratio_format_rounds_exact_binary_value(spark):
    got = one_column(spark, [1234.5, 1.005, None, 0.125, -0.125, 2.675, 19.999], "double", format_ratio)
    # 1.005 and 2.675 are stored just below the tie; 0.125 is an exact tie.
    assert got == ["1234.50", "1.00", None, "0.13", "-0.13", "2.67", "20.00"]


def test_json_numbers_only(spark):
    # Payloads are made up for the test.
    payloads = ['{"a": 1.5, "b": "Infinity", "c": "123", "d": null, "e": true, "A": 2}', '{}', '{"a": 1',
                '[1, 2]', '{"a": 7} trailing', '{"a":1} {"b":2}', '{"a":1} junk}', "{'a':1}", '{"a":1}], [{"b":2}']
    df = spark.createDataFrame([(p,) for p in payloads], "p string")
    rows = df.select(json_object_keys_or_null("p").alias("k"),
                     number_fields("p", ["a", "b", "c", "d", "e"]).alias("m")).collect()
    assert rows[0]["k"] is not None and rows[1]["k"] == []
    assert all(r["k"] is None for r in rows[2:])
    m = rows[0]["m"]
    assert (m["a"], m["b"], m["c"], m["d"], m["e"]) == (1.5, None, None, None, None)
    assert not any(math.isnan(v) for v in m if isinstance(v, float))


def test_time_layout_is_exact(spark):
    got = one_column(spark, ["2026-03-02T09:30:00\n", "2026-03-02T09:30:00+99:99", "2026-03-02T09:30:00-05:60"], "string", wall_clock)
    assert got == [None, None, None]


def test_garbage_time_text_is_rejected_not_raised(spark):
    # 25 characters of made-up garbage, the length of a time with an offset
    got = one_column(spark, ["abcdefghijklmnopqrstuvwxy", "2026-03-02T09:30:00-0x:00"], "string", utc_instant)
    assert got == [None, None]


def test_formatting_matches_duckdb_on_tricky_values(spark):
    import duckdb
    values = [1.005, 2.675, 0.125, -0.125, 0.375, 1.0005, 1234.5625, -1234.0625, 123456789.125, 0.0,
              -0.004, 999.995, 1e15 + 0.5, 7.0 / 3.0, -2.5e-7, 1.5]
    got = one_column(spark, values, "double", lambda c: F.struct(format_money(c), format_ratio(c)))
    con = duckdb.connect()
    con.execute("CREATE TABLE v(x DOUBLE)")
    con.executemany("INSERT INTO v VALUES (?)", [(v,) for v in values])
    want = con.execute("""
        SELECT CASE WHEN x = trunc(x) THEN '$' || format('{:,}', CAST(x AS HUGEINT))
                    WHEN x * 16 = floor(x * 16) AND (x * 16) % 2 <> 0
                         THEN '$' || rtrim(rtrim(format('{:,.3f}', CAST(round(CAST(x AS DECIMAL(38, 4)), 3) AS DOUBLE)), '0'), '.')
                    ELSE '$' || rtrim(rtrim(format('{:,.3f}', x), '0'), '.') END,
               CASE WHEN x * 8 = floor(x * 8) AND (x * 8) % 2 <> 0
                         THEN printf('%.2f', CAST(round(CAST(x AS DECIMAL(38, 3)), 2) AS DOUBLE))
                    ELSE printf('%.2f', x) END
        FROM v""").fetchall()
    assert [tuple(g) for g in got] == want
