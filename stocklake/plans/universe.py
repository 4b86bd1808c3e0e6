"""The ticker universe: listings, audits and per-ticker feed coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklake import schemas
from stocklake.sources.landed import read_table, universe


def _master(spark, base_dir):
    return read_table(spark, base_dir, "ticker_master")


def first_tickers(ticker_master: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` distinct tickers in code-point order, with positions 1..n."""
    top = universe(ticker_master).orderBy("ticker").limit(n)
    return top.select(F.row_number().over(Window.orderBy("ticker")).alias("position"), "ticker")


def limit_universe(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return first_tickers(_master(spark, base_dir), n)


def list_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    return universe(_master(spark, base_dir))


def members_per_sector(ticker_master: DataFrame) -> DataFrame:
    return ticker_master.groupBy("sector").agg(F.count_distinct("ticker").alias("members"))


def sector_membership_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return members_per_sector(_master(spark, base_dir))


AUDIT_COLUMNS = ["company", "sector", "sub_industry", "location", "date_added", "cik", "founded"]


def audit(ticker_master: DataFrame) -> DataFrame:
    """Rows breaking each rule of the ticker table, always one row per rule."""
    t = F.col("ticker")
    per_row = ticker_master.agg(
        F.count_if(t.isNull()).alias("null_ticker"),
        F.count_if(t.isNotNull() & t.rlike(r"(?U)[.\p{Ll}\s]")).alias("unnormalized_ticker"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in AUDIT_COLUMNS])
    repeated_ticker = (ticker_master.where(t.isNotNull()).groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
                       .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("repeated_ticker")))
    repeated_row = (ticker_master.groupBy(*schemas.MEMBER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
                    .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_row")))
    row_rules = ["null_ticker", "unnormalized_ticker", *[f"null_{c}" for c in AUDIT_COLUMNS]]
    cells = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("rows")) for r in row_rules])
    return (per_row.select(F.inline(cells))
            .unionByName(repeated_ticker.select(F.lit("repeated_ticker").alias("rule"),
                                                F.col("repeated_ticker").cast("long").alias("rows")))
            .unionByName(repeated_row.select(F.lit("repeated_row").alias("rule"),
                                             F.col("repeated_row").cast("long").alias("rows"))))


def ticker_master_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit(_master(spark, base_dir))


def _bar_stats(bar_feed: DataFrame) -> DataFrame:
    return bar_feed.groupBy("ticker").agg(F.count(F.lit(1)).alias("bar_rows"),
                                          F.max("fetched_at").alias("last_bar_fetched_at"))


def _fundamental_stats(fundamental_feed: DataFrame) -> DataFrame:
    """Successful responses per ticker; a ticker whose every fetch failed has none, but is still seen."""
    ok = F.col("error").isNull() & F.col("payload").isNotNull()
    return fundamental_feed.groupBy("ticker").agg(F.count_if(ok).alias("fundamental_rows"),
                                                  F.max(F.when(ok, F.col("fetched_at"))).alias("last_fundamentals_fetched_at"))


def coverage(ticker_master: DataFrame, bar_feed: DataFrame, fundamental_feed: DataFrame) -> DataFrame:
    """Per ticker seen anywhere: universe membership and how much data landed."""
    members = universe(ticker_master).withColumn("in_master", F.lit(True))
    joined = (members.join(_bar_stats(bar_feed), "ticker", "full_outer")
              .join(_fundamental_stats(fundamental_feed), "ticker", "full_outer"))
    return joined.where(F.col("ticker").isNotNull()).select(
        "ticker", F.coalesce("in_master", F.lit(False)).alias("in_master"),
        F.coalesce("bar_rows", F.lit(0)).cast("long").alias("bar_rows"),
        F.coalesce("fundamental_rows", F.lit(0)).cast("long").alias("fundamental_rows"),
        "last_bar_fetched_at")


def universe_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return coverage(_master(spark, base_dir), read_table(spark, base_dir, "bar_feed"),
                    read_table(spark, base_dir, "fundamental_feed"))


def freshness(ticker_master: DataFrame, bar_feed: DataFrame, fundamental_feed: DataFrame) -> DataFrame:
    """When prices and fundamentals last landed for every universe ticker."""
    return (universe(ticker_master)
            .join(_bar_stats(bar_feed).select("ticker", "last_bar_fetched_at"), "ticker", "left")
            .join(_fundamental_stats(fundamental_feed).select("ticker", "last_fundamentals_fetched_at"),
                  "ticker", "left"))


def feed_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    return freshness(_master(spark, base_dir), read_table(spark, base_dir, "bar_feed"),
                     read_table(spark, base_dir, "fundamental_feed"))
