"""Price alerts from the bar stream: the first bar of a day that closes far from the previous day's close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklake import schemas
from stocklake.session import work_path
from stocklake.sinks import tables
from stocklake.sources.landed import read_table
from stocklake.streaming.bars import CandleCloser, closed_rows
from stocklake.streaming.common import open_feed, run_to_end, start_batches

# Relative change from the previous close at which a bar raises an alert.
THRESHOLD = 0.05
ALERTS = schemas.StructType([schemas.StructField(name, dtype) for name, dtype in [
    ("ticker", schemas.S), ("date", schemas.DT), ("ts", schemas.TS), ("close", schemas.D), ("prev_close", schemas.D),
    ("change", schemas.D)]])


def with_previous_close(candles: DataFrame) -> DataFrame:
    """Each candle's (ticker, date) with the date and close of the ticker's latest earlier candle that closed above 0."""
    earlier = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    usable = F.when(F.col("close") > 0, F.struct(F.col("date").alias("prev_date"), F.col("close").alias("prev_close")))
    return candles.select("ticker", "date", F.last(usable, ignorenulls=True).over(earlier).alias("_prev")).select("ticker", "date", "_prev.*")


def first_alerts(bars: DataFrame, previous: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row for each ticker and day of ``bars``: its first bar that closed at least ``threshold``
    away from the previous close, or NULLs when no bar did."""
    change = F.col("close") / F.col("prev_close") - 1
    rows = bars.select("ticker", "date", "ts", "close").join(previous.select("ticker", "date", "prev_close"), ["ticker", "date"], "left")
    alert = F.when(F.abs(change) >= threshold, F.struct("ts", "close", "prev_close", change.alias("change")))
    return rows.groupBy("ticker", "date").agg(F.min(alert).alias("_alert")).select("ticker", "date", "_alert.*")


def days_to_check(candles: DataFrame, touched: DataFrame) -> list:
    """Dates on which an alert may have changed: those of ``touched`` candles, and each later date
    whose previous close they are or were."""
    so_far = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_touched = F.max(F.when(F.col("touched"), F.col("date"))).over(so_far)
    mine = candles.join(touched.select("ticker").distinct(), "ticker", "left_semi")
    flagged = (with_previous_close(mine).join(touched.withColumn("touched", F.lit(True)), ["ticker", "date"], "left")
               .withColumn("last_touched", last_touched))
    changed = F.col("last_touched") >= F.coalesce("prev_date", F.lit("0001-01-01").cast("date"))
    return sorted(r["date"] for r in flagged.where(changed).select("date").distinct().collect())  # calendar days


class AlertKeeper:
    """``foreachBatch`` handler that closes candles and keeps the alerts in step with them.

    Every batch first updates the bars and candles.  Alerts are then worked out again, from
    these tables, for the dates that the batch could have changed, and their partitions are
    replaced.  So a late or revised bar moves or removes alerts, also on the ticker's next
    trading day, and a replayed batch writes the same rows again.  A day without an alert
    keeps a row of NULLs, which makes sure that its partition is replaced.
    """

    def __init__(self, run: str):
        self.closer = CandleCloser(f"{run}/bar_state", f"{run}/daily_bars")
        self.alerts_path = f"{run}/alerts"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = batch.select("ticker", "date").distinct().persist()
        try:
            self.closer(batch, batch_id)
            candles = tables.read_stored(spark, self.closer.candles_path, schemas.DAILY_BARS)
            dates = days_to_check(candles, touched)
        finally:
            touched.unpersist()
        bars = self.closer.bars(spark).where(F.col("date").isin(dates))
        alerts = first_alerts(bars, with_previous_close(candles).where(F.col("date").isin(dates)))
        tables.overwrite_partitions(tables.cluster_for_write(alerts, ["date"]), self.alerts_path, partition_by=["date"])

    def alerts(self, spark: SparkSession) -> DataFrame:
        """The alerts as they stand."""
        return tables.read_stored(spark, self.alerts_path, ALERTS).where(F.col("ts").isNotNull())


def stream_price_alerts(spark: SparkSession, base_dir: str, landing: str | None = None, run: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep price alerts current from the bar stream; returns them once every landed file is processed."""
    run = run or work_path(spark, "price-alerts")
    landed = open_feed(spark, base_dir, "bar_feed", schemas.BAR_FEED, landing, max_files_per_trigger)
    keeper = AlertKeeper(run)
    run_to_end(start_batches(closed_rows(landed, read_table(spark, base_dir, "ticker_master")), keeper, f"{run}/_checkpoints/alerts"))
    return keeper.alerts(spark)
