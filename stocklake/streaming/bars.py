"""Incremental intraday bar loading and daily candle closing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake import schemas
from stocklake.functions.numbers import volume_or_zero
from stocklake.functions.times import utc_instant
from stocklake.operators.candles import daily_candles, newest_landing
from stocklake.plans.bars import bar_columns, clean_bars, tag_readability
from stocklake.session import work_path
from stocklake.sinks import tables
from stocklake.sources.landed import in_universe, read_table
from stocklake.streaming.common import describe_batch, open_feed, run_to_end, staged_batch, start_batches, start_file_sink


def start_intraday(landed: DataFrame, ticker_master: DataFrame, target: str, rejects: str, checkpoint: str,
                   **trigger):
    """Start the two sinks of the intraday stream: stored bars and rejected rows.

    The universe is a static side of a stream-static semi join; each sink has its
    own checkpoint, so each input row is stored (or rejected) exactly once.
    """
    rows = in_universe(landed.where(F.col("interval") == F.lit("15m")), ticker_master)
    good = clean_bars(rows)
    bad = tag_readability(rows).where(F.col("reason").isNotNull())
    q1 = start_file_sink(good, target, f"{checkpoint}/bars", partition_by=["interval", "date"], **trigger)
    q2 = start_file_sink(bad, rejects, f"{checkpoint}/rejects", **trigger)
    return q1, q2


def stream_intraday_bars(spark: SparkSession, base_dir: str, landing: str | None = None,
                         run: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the stored bars current from the bar landing read as a stream; returns the
    stored table once every landed file is processed."""
    run = run or work_path(spark, "bar-stream")
    landed = open_feed(spark, base_dir, "bar_feed", schemas.BAR_FEED, landing, max_files_per_trigger)
    run_to_end(*start_intraday(landed, read_table(spark, base_dir, "ticker_master"), f"{run}/bars",
                               f"{run}/bar_rejects", f"{run}/_checkpoints"))
    return tables.read_stored(spark, f"{run}/bars", schemas.BARS)


# ---- closing daily candles -------------------------------------------------------------

_STATE = schemas.StructType([f for f in schemas.BARS.fields if f.name in
                             ("ticker", "ts", "fetched_at", "open", "high", "low", "close", "volume", "date")])
_STATE_COLUMNS = ["ticker", "date", "ts", "fetched_at", "open", "high", "low", "close", "volume"]


def closed_rows(landed: DataFrame, ticker_master: DataFrame) -> DataFrame:
    """Stored-bar rows whose bar had ended when it was fetched (``fetched_at`` at or
    after the bar's start instant plus 15 minutes, both in UTC)."""
    rows = in_universe(landed.where(F.col("interval") == F.lit("15m")), ticker_master)
    ended = F.timestamp_add("MINUTE", F.lit(15), utc_instant("Datetime"))
    # an unreadable time makes the comparison NULL, so this also drops rejected rows
    closed = rows.where(F.col("fetched_at") >= ended)
    return bar_columns(closed, volume_or_zero).select(*_STATE_COLUMNS)


class CandleCloser:
    """``foreachBatch`` handler that keeps the newest closed landing of every bar
    and the daily candles of the dates a batch touched.

    Both tables are partitioned by date and rewritten only for touched dates with
    dynamic partition overwrite.  Merging a batch is a ``max`` per bar, which is
    idempotent, so replaying a batch after a failure gives the same tables; and
    because the merge looks at all landings of a bar seen so far, a late landing
    of an old day revises that day's candle whatever its delay.
    """

    def __init__(self, state_path: str, candles_path: str):
        self.state_path = state_path
        self.candles_path = candles_path

    def bars(self, spark: SparkSession) -> DataFrame:
        """The newest closed landing of every bar so far."""
        return tables.read_stored(spark, self.state_path, _STATE)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tables.create_if_absent(spark, self.state_path, _STATE, partition_by=["date"])
        # Two alternating staging slots, each tagged with the batch that wrote it: a replay
        # after a failed commit finds its own complete merge; older merges are overwritten.
        staged = f"{self.state_path}_staging/slot={batch_id % 2}"
        # the batch's newest landings feed two plans; keep them instead of re-reading the batch
        fresh = newest_landing(batch, keys=("ticker", "date", "ts")).select(*_STATE_COLUMNS).persist()
        try:
            tag, dates = describe_batch(fresh, batch_id, "date")
            if staged_batch(spark, staged) != tag:
                # literal dates prune the state to the partitions that the batch touches
                known = self.bars(spark).where(F.col("date").isin(dates))
                merged = newest_landing(known.select(*_STATE_COLUMNS).unionByName(fresh), keys=("ticker", "date", "ts"))
                tables.write_new(merged.withColumn("_batch", F.lit(tag)), staged)
        finally:
            fresh.unpersist()
        merged = spark.read.parquet(staged).select(*_STATE.names)
        tables.overwrite_partitions(tables.cluster_for_write(merged, ["date"]), self.state_path, partition_by=["date"])
        candles = tables.cluster_for_write(daily_candles(merged).select(*schemas.DAILY_BARS.names), ["date"])
        tables.overwrite_partitions(candles, self.candles_path, partition_by=["date"])


def stream_daily_candles(spark: SparkSession, base_dir: str, landing: str | None = None, run: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Close daily candles from the bar stream; returns the candle table once every
    landed file is processed."""
    run = run or work_path(spark, "candle-stream")
    landed = open_feed(spark, base_dir, "bar_feed", schemas.BAR_FEED, landing, max_files_per_trigger)
    rows = closed_rows(landed, read_table(spark, base_dir, "ticker_master"))
    closer = CandleCloser(f"{run}/bar_state", f"{run}/daily_bars")
    run_to_end(start_batches(rows, closer, f"{run}/_checkpoints/candles"))
    tables.create_if_absent(spark, closer.candles_path, schemas.DAILY_BARS, partition_by=["date"])
    return tables.read_stored(spark, closer.candles_path, schemas.DAILY_BARS)
