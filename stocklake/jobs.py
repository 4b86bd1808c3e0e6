"""Registry of the batch and streaming jobs, and a command-line runner.

    python -m stocklake JOB FOLDER [--show N]

runs one job over a folder holding the landed and stored tables
(``bar_feed.parquet``, ``ticker_master.parquet``, ...) and prints the first rows
of its result.  On a cluster, submit the same module with ``spark-submit`` and
set ``spark.checkpoint.dir`` to shared storage.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stocklake.plans import (bars, candles, constituents, fundamentals, index, indicators, macro, performance, portfolios, quality,
                             research, risk, roster, suggestions, universe)
from stocklake.streaming import alerts as stream_alerts
from stocklake.streaming import bars as stream_bars
from stocklake.streaming import fundamentals as stream_funds
from stocklake.streaming import index as stream_index

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "intraday_bar_load": bars.intraday_bar_load, "hourly_bar_load": bars.hourly_bar_load,
    "bar_rejects": bars.bar_rejects, "bar_load_counts": bars.bar_load_counts,
    "bar_csv_staging": bars.bar_csv_staging, "bar_export": bars.bar_export,
    "bar_latest_revision": bars.bar_latest_revision,
    "daily_candle_rollup": candles.daily_candle_rollup, "daily_edge_rollup": candles.daily_edge_rollup,
    "day_edge_bars": candles.day_edge_bars, "hourly_resample": candles.hourly_resample,
    "interval_reconciliation": candles.interval_reconciliation, "daily_vwap": candles.daily_vwap,
    "daily_returns": candles.daily_returns, "top_volume_per_day": candles.top_volume_per_day,
    "sector_volume": candles.sector_volume, "daily_market_summary": candles.daily_market_summary,
    "daily_candles_enriched": candles.daily_candles_enriched,
    "fundamentals_snapshot_load": fundamentals.fundamentals_snapshot_load,
    "failed_fetch_report": fundamentals.failed_fetch_report,
    "fundamental_feed_audit": fundamentals.fundamental_feed_audit,
    "latest_fundamentals": fundamentals.latest_fundamentals,
    "latest_fundamentals_all": fundamentals.latest_fundamentals_all,
    "fundamentals_daily_dedup": fundamentals.fundamentals_daily_dedup,
    "symbol_lookup": fundamentals.symbol_lookup, "stock_report": fundamentals.stock_report,
    "lookup_miss_report": fundamentals.lookup_miss_report,
    "top_requested_symbols": fundamentals.top_requested_symbols,
    "fundamentals_changes": fundamentals.fundamentals_changes,
    "top_market_cap_per_sector": fundamentals.top_market_cap_per_sector,
    "approx_sector_pe_median": fundamentals.approx_sector_pe_median,
    "index_upsert": index.index_upsert, "index_session_bars": index.index_session_bars,
    "latest_index_bar": index.latest_index_bar, "index_history_gaps": index.index_history_gaps,
    "constituents_load": constituents.constituents_load,
    "parse_constituent_pages": constituents.parse_constituent_pages,
    "preview_constituents": constituents.preview_constituents,
    "constituent_changes": constituents.constituent_changes, "current_members": constituents.current_members,
    "macro_series_load": macro.macro_series_load, "macro_latest": macro.macro_latest,
    "macro_asof_daily": macro.macro_asof_daily, "roster_messages": roster.roster_messages,
    "limit_universe": universe.limit_universe, "list_tickers": universe.list_tickers,
    "sector_membership_counts": universe.sector_membership_counts,
    "ticker_master_audit": universe.ticker_master_audit, "universe_coverage": universe.universe_coverage,
    "feed_freshness": universe.feed_freshness,
    "bar_sanity_check": quality.bar_sanity_check, "bar_gap_report": quality.bar_gap_report,
    "late_arrival_report": quality.late_arrival_report, "bar_revisions": quality.bar_revisions,
    "approx_active_tickers_per_day": quality.approx_active_tickers_per_day,
    "approx_bar_volume_quantiles": quality.approx_bar_volume_quantiles,
    "stream_intraday_bars": stream_bars.stream_intraday_bars,
    "stream_daily_candles": stream_bars.stream_daily_candles,
    "stream_index_upsert": stream_index.stream_index_upsert,
    "stream_fundamentals": stream_funds.stream_fundamentals,
    "stream_symbol_lookup": stream_funds.stream_symbol_lookup,
    "bar_volume_profile": candles.bar_volume_profile,
    "sector_daily_returns": candles.sector_daily_returns,
    "fundamentals_staleness": candles.fundamentals_staleness,
    "point_in_time_panel": research.point_in_time_panel,
    "stream_price_alerts": stream_alerts.stream_price_alerts,
    "technical_indicators": indicators.technical_indicators,
    "return_peers": risk.return_peers, "symbol_suggestions": suggestions.symbol_suggestions,
    "momentum_backtest": portfolios.momentum_backtest, "cap_weighted_index": portfolios.cap_weighted_index,
    "membership_history": constituents.membership_history, "performance_report": performance.performance_report,
    "candle_history": candles.candle_history, "refetch_plan": quality.refetch_plan,
    "volatility_forecast": risk.volatility_forecast, "minimum_variance_portfolio": portfolios.minimum_variance_portfolio,
    "stock_betas": risk.stock_betas, "realized_volatility": risk.realized_volatility,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stocklake", description="Run one stocklake job over a folder of tables.")
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB",
                        help="job to run: " + ", ".join(sorted(JOBS)))
    parser.add_argument("folder", help="folder holding the landed and stored tables")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)
    from stocklake.session import build_session
    spark = SparkSession.getActiveSession() or build_session()
    JOBS[args.job](spark, args.folder).show(args.show, truncate=False)
