"""The daily volatility index: stamping landed responses and upserting them.

Each daily run lands the provider's recent history of the index.  A response is
the set of rows sharing one ``fetched_at``; its bar is the row with the latest
session date.  The stored table is keyed by the *run* date, so weekends get rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake import schemas
from stocklake.functions.numbers import nan_to_null
from stocklake.functions.times import session_date
from stocklake.operators.latest import newest_per_key, top_one
from stocklake.operators.merge import upsert
from stocklake.session import work_path
from stocklake.sinks import tables
from stocklake.sources.landed import read_table, table_path

# Provider symbol of the CBOE volatility index.
INDEX_SYMBOL = "^VIX"
# Equal landings prefer the greatest prices, then volume, NULLs losing.
PRICE_TIE_BREAK = ["Close", "High", "Low", "Open", "Volume"]


def index_rows(index_feed: DataFrame, symbol: str = INDEX_SYMBOL) -> DataFrame:
    return (index_feed.where(F.col("symbol") == F.lit(symbol))
            .withColumn("session_date", session_date("Date")))


def run_bars(index_feed: DataFrame, symbol: str = INDEX_SYMBOL) -> DataFrame:
    """One stamped bar per run date, in the stored index layout.

    Per run date (the calendar date of ``fetched_at``) the latest response wins,
    and within it the row with the latest session date (ties to the greatest
    Close, High, Low, Open, Volume).  NaN becomes NULL.
    """
    rows = index_rows(index_feed, symbol).withColumn("run_date", F.to_date("fetched_at"))
    picked = newest_per_key(rows.select("run_date", "fetched_at", "session_date", *PRICE_TIE_BREAK),
                            ["run_date"], ["fetched_at", "session_date", *PRICE_TIE_BREAK])
    return picked.select(F.col("run_date").alias("date"),
                         *[nan_to_null(src).alias(f"vix_{src.lower()}") for src in
                           ["Open", "High", "Low", "Close", "Volume"]])


def merge_index(history: DataFrame, bars: DataFrame) -> DataFrame:
    """Upsert on date: a source date replaces all five measures, even with NULL."""
    return upsert(history.select(*schemas.INDEX_HISTORY.names), bars, "date")


def upsert_index(index_feed: DataFrame, history_path: str, target: str) -> str:
    """Merge the stamped bars into the table at ``history_path`` and write the result
    as a new version at ``target``.  An empty source writes nothing and returns
    ``history_path`` unchanged."""
    spark = index_feed.sparkSession
    tables.create_if_absent(spark, history_path, schemas.INDEX_HISTORY)
    bars = run_bars(index_feed)
    if bars.isEmpty():
        return history_path
    history = tables.read_stored(spark, history_path, schemas.INDEX_HISTORY)
    tables.write_new(merge_index(history, bars), target)
    return target


def index_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the whole landing to the stored index table; return the new version."""
    target = f"{work_path(spark, 'index')}/index_history"
    current = upsert_index(read_table(spark, base_dir, "index_feed"), table_path(base_dir, "index_history"), target)
    return tables.read_stored(spark, current, schemas.INDEX_HISTORY)


def _bar_layout(df: DataFrame, *extra: str) -> DataFrame:
    return df.select("session_date", *[nan_to_null(src).alias(src.lower()) for src in
                                       ["Open", "High", "Low", "Close", "Volume"]], "fetched_at", *extra)


def session_bars(index_feed: DataFrame) -> DataFrame:
    """One bar per session date from the newest landing (ties to the greatest Close,
    High, Low, Open); ``landings`` counts every row of that session date."""
    rows = index_rows(index_feed).select("session_date", "fetched_at", *PRICE_TIE_BREAK)
    picked = newest_per_key(rows, ["session_date"], ["fetched_at", "Close", "High", "Low", "Open"],
                            count_as="landings")
    return _bar_layout(picked, "landings")


def index_session_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return session_bars(read_table(spark, base_dir, "index_feed"))


def latest_bar(index_feed: DataFrame, as_of=None) -> DataFrame:
    """The latest bar landed on or before ``as_of`` (a date or 'YYYY-MM-DD'); no row
    when none qualifies."""
    rows = index_rows(index_feed)
    if as_of is not None:
        rows = rows.where(F.col("session_date") <= F.lit(as_of).cast("date"))
    best = top_one(rows.select("session_date", "fetched_at", *PRICE_TIE_BREAK),
                   ["session_date", "fetched_at", "Close", "High", "Low", "Open"])
    return _bar_layout(best)


def latest_index_bar(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return latest_bar(read_table(spark, base_dir, "index_feed"), as_of)


def missing_dates(table: DataFrame) -> DataFrame:
    """Calendar dates strictly between the table's first and last date that have no row."""
    span = table.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.join(table.select("date"), on="date", how="left_anti")


def index_history_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_dates(index_upsert(spark, base_dir))
