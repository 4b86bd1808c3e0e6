"""Explicit schemas of the landed inputs and of the stored tables.

Every read names its schema: nothing is inferred from data, so a drifting
provider response fails loudly instead of silently changing a column type.
"""

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, TS, DT, L, I = StringType(), DoubleType(), TimestampNTZType(), DateType(), LongType(), IntegerType()

# ---- landed provider responses -------------------------------------------------
BAR_FEED = _schema(("ticker", S), ("interval", S), ("Datetime", S), ("Open", D), ("High", D),
                   ("Low", D), ("Close", D), ("Volume", D), ("fetched_at", TS), ("date", DT))
FUNDAMENTAL_FEED = _schema(("ticker", S), ("payload", S), ("error", S), ("fetched_at", TS))
CONSTITUENT_PAGES = _schema(("page_id", L), ("url", S), ("fetched_at", TS), ("html", S))
INDEX_FEED = _schema(("symbol", S), ("Date", S), ("Open", D), ("High", D), ("Low", D), ("Close", D),
                     ("Volume", D), ("Dividends", D), ("Splits", D), ("fetched_at", TS))
MACRO_FEED = _schema(("series_id", S), ("date", DT), ("value", S), ("fetched_at", TS))
ROSTER_FEED = _schema(("request_id", L), ("payload", S), ("error", S), ("fetched_at", TS))
LOOKUP_REQUESTS = _schema(("request_id", L), ("symbol", S), ("requested_at", TS))

# ---- stored tables ---------------------------------------------------------------
TICKERS = _schema(("ticker", S), ("company", S), ("sector", S), ("sub_industry", S), ("location", S),
                  ("date_added", S), ("cik", S), ("founded", S))
MEMBER_COLUMNS = [f.name for f in TICKERS.fields]
BARS = _schema(("ticker", S), ("ts", TS), ("open", D), ("high", D), ("low", D), ("close", D),
               ("volume", L), ("fetched_at", TS), ("interval", S), ("date", DT))
BAR_COLUMNS = [f.name for f in BARS.fields]
BAR_REJECTS = StructType(BAR_FEED.fields + [StructField("reason", S, True)])
DAILY_BARS = _schema(("ticker", S), ("date", DT), ("open", D), ("high", D), ("low", D), ("close", D),
                     ("volume", L))
CANDLE_HISTORY = _schema(("ticker", S), ("date", DT), ("known_from", TS), ("known_to", TS), ("open", D),
                         ("high", D), ("low", D), ("close", D), ("volume", L))
FUNDAMENTALS = _schema(("symbol", S), ("date", DT), ("revenue", D), ("eps", D), ("pe_ratio", D),
                       ("market_cap", D), ("debt_to_equity", D))
MEASURES = ["revenue", "eps", "pe_ratio", "market_cap", "debt_to_equity"]
INDEX_HISTORY = _schema(("date", DT), ("vix_open", D), ("vix_high", D), ("vix_low", D),
                        ("vix_close", D), ("vix_volume", D))
MACRO_SERIES = _schema(("series_id", S), ("date", DT), ("value", D))
COMPACT_BARS = _schema(("ticker", S), ("interval", S), ("ts", TS), ("open", D), ("high", D), ("low", D),
                       ("close", D), ("volume", L), ("fetched_at", TS), ("landings", L))

LANDED = {
    "bar_feed": BAR_FEED,
    "fundamental_feed": FUNDAMENTAL_FEED,
    "constituent_pages": CONSTITUENT_PAGES,
    "ticker_master": TICKERS,
    "fundamentals_history": FUNDAMENTALS,
    "index_history": INDEX_HISTORY,
    "index_feed": INDEX_FEED,
    "macro_feed": MACRO_FEED,
    "roster_feed": ROSTER_FEED,
    "lookup_requests": LOOKUP_REQUESTS,
}

