"""stocklake: market-data jobs on Spark.

Turns landed provider responses (intraday price bars, company fundamentals, a
volatility index, macroeconomic series, HTML member listings and a roster feed)
into typed tables, keeps them current with appends and keyed merges, rolls bars
up into daily candles and answers latest-snapshot lookups.  Batch jobs use the
DataFrame API; incremental jobs use Structured Streaming.
"""

__all__ = ["session", "schemas"]
