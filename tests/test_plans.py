"""Physical-plan checks: filters reach the scan, and only HTML parsing runs Python."""

import pytest

from stocklake.plans import bars, candles, fundamentals, quality, risk


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_interval_filter_reaches_parquet_scan(spark, data_root):
    df = candles.daily_returns(spark, str(data_root / "sf0.001"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(interval), EqualTo(interval,15m)" in text
    assert "Python" not in text and "ArrowEval" not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    df = quality.active_tickers(spark.read.parquet(str(data_root / "sf0.001" / "bar_feed.parquet")))
    text = plan_text(df)
    assert "ReadSchema: struct<ticker:string,date:date>" in text


def test_lookup_plan_has_no_python(spark, data_root):
    df = fundamentals.stock_report(spark, str(data_root / "sf0.001"))
    assert "Python" not in plan_text(df)


def test_universe_join_is_broadcast_semi_join(spark, data_root):
    df = bars.bar_rejects(spark, str(data_root / "sf0.001"))
    df.collect()
    text = plan_text(df)
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_only_html_parsing_runs_python(spark, data_root):
    from stocklake.plans import constituents
    base = str(data_root / "sf0.001")
    assert "MapInPandas" in plan_text(constituents.parse_constituent_pages(spark, base))
    for df in (candles.daily_vwap(spark, base), fundamentals.symbol_lookup(spark, base),
               quality.bar_gap_report(spark, base)):
        assert "Python" not in plan_text(df) and "Pandas" not in plan_text(df)


@pytest.mark.parametrize("report", [
    quality.approx_bar_volume_quantiles,
    lambda spark, folder: bars.latest_revision(bars.read_table(spark, folder, "bar_feed")),
    candles.bar_volume_profile,
    candles.daily_vwap,
    candles.hourly_resample,
    candles.interval_reconciliation,
    risk.volatility_forecast,
    risk.realized_volatility,
])
def test_landings_are_combined_without_sorting_them(spark, data_root, report):
    lines = plan_text(report(spark, str(data_root / "sf0.001"))).splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet [ticker" in line)
    shuffle = max(i for i in range(scan) if "Exchange" in lines[i])
    stage = "\n".join(lines[shuffle + 1:scan])
    assert "HashAggregate" in stage and "Sort" not in stage
