"""Fact sheets of stocks: what they returned, how much they varied, and their deepest fall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklake.plans.candles import stored_daily
from stocklake.plans.macro import align_to_days, series_table
from stocklake.plans.portfolios import is_price
from stocklake.plans.risk import YEAR
from stocklake.sources.landed import read_table

# Series of the yearly risk-free rate, in percent.
RISK_FREE = "DFF"


def report(daily: DataFrame, series: DataFrame) -> DataFrame:
    """One row for each ticker with two or more closes above 0.

    The deepest fall is measured from the highest close so far: ``peak_date`` is the latest
    date with that close before the fall, ``trough_date`` the first date of the lowest
    point, and ``recovery_date`` the first one after it that closes as high again.  All windows hold one
    ticker's trading days; ``daily`` is read twice and should be a stored table.
    """
    priced = daily.where(is_price("close")).select("ticker", "date", "close")
    rates = align_to_days(series, priced.select("date").distinct(), [RISK_FREE]).select("date", F.col("value").alias("rate"))
    own = Window.partitionBy("ticker").orderBy("date")
    whole = Window.partitionBy("ticker")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (priced.join(rates, "date", "left")
            .withColumn("daily_return", F.col("close") / F.lag("close").over(own) - 1)
            .withColumn("excess", F.col("daily_return") - F.col("rate") / (100 * YEAR))
            .withColumn("peak", F.max(F.struct("close", "date")).over(so_far))
            .withColumn("fall", F.struct((F.col("close") / F.col("peak.close") - 1).alias("depth"), "date", "peak"))
            .withColumn("worst", F.min("fall").over(whole)))
    recovered = (F.col("date") > F.col("worst.date")) & (F.col("close") >= F.col("worst.peak.close"))
    sheets = days.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("closes"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        (F.max_by("close", "date") / F.min_by("close", "date") - 1).alias("total_return"),
        (F.stddev_samp("daily_return") * YEAR ** 0.5).alias("volatility"),
        F.when((F.count("excess") == F.count("daily_return")) & (F.min("excess") < F.max("excess")),
               F.avg("excess") / F.stddev_samp("excess") * YEAR ** 0.5).alias("sharpe"),
        F.first("worst").alias("worst"), F.min(F.when(recovered, F.col("date"))).alias("recovery"))
    fell = F.col("worst.depth") < 0
    return sheets.where("closes > 1").select(
        "ticker", "first_date", "last_date", "total_return", "volatility", "sharpe", F.col("worst.depth").alias("max_drawdown"),
        F.when(fell, F.col("worst.peak.date")).alias("peak_date"), F.when(fell, F.col("worst.date")).alias("trough_date"),
        F.when(fell, F.col("recovery")).alias("recovery_date"))


def performance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return report(stored_daily(spark, base_dir), series_table(read_table(spark, base_dir, "macro_feed"), [RISK_FREE]))
