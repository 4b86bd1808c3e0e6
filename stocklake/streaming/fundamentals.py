"""Incremental fundamentals snapshots and symbol lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake import schemas
from stocklake.plans.fundamentals import answer_from_latest, latest_per_symbol, skip_reason, snapshots_from
from stocklake.session import work_path
from stocklake.sinks import tables
from stocklake.sources.landed import in_universe, read_table
from stocklake.streaming.common import open_feed, run_to_end, start_file_sink

SKIPPED = schemas.StructType([schemas.StructField("ticker", schemas.S), schemas.StructField("fetched_at", schemas.TS),
                              schemas.StructField("reason", schemas.S), schemas.StructField("error", schemas.S)])
ANSWERS = schemas.StructType([schemas.StructField("request_id", schemas.L), schemas.StructField("symbol", schemas.S),
                              *[f for f in schemas.FUNDAMENTALS.fields if f.name != "symbol"],
                              schemas.StructField("error", schemas.S)])


def start_snapshots(landed: DataFrame, ticker_master: DataFrame, target: str, skipped: str, checkpoint: str,
                    **trigger):
    """Start the snapshot sink and the skipped-response sink of the fundamentals stream."""
    responses = in_universe(landed, ticker_master)
    q1 = start_file_sink(snapshots_from(responses), target, f"{checkpoint}/snapshots", **trigger)
    bad = responses.withColumn("reason", skip_reason()).where(F.col("reason").isNotNull())
    q2 = start_file_sink(bad.select(*SKIPPED.names), skipped, f"{checkpoint}/skipped", **trigger)
    return q1, q2


def stream_fundamentals(spark: SparkSession, base_dir: str, landing: str | None = None, run: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    run = run or work_path(spark, "fundamentals-stream")
    landed = open_feed(spark, base_dir, "fundamental_feed", schemas.FUNDAMENTAL_FEED, landing, max_files_per_trigger)
    run_to_end(*start_snapshots(landed, read_table(spark, base_dir, "ticker_master"), f"{run}/fundamentals",
                                f"{run}/skipped", f"{run}/_checkpoints"))
    return tables.read_stored(spark, f"{run}/fundamentals", schemas.FUNDAMENTALS)


def start_lookups(requests: DataFrame, latest: DataFrame, target: str, checkpoint: str, **trigger):
    """Answer a stream of lookups against a static table of each symbol's newest snapshot
    (a stream-static join; the static side is read, not re-aggregated, per micro-batch)."""
    answers = answer_from_latest(requests.select("request_id", "symbol"), latest)
    return start_file_sink(answers, target, checkpoint, **trigger)


def stream_symbol_lookup(spark: SparkSession, base_dir: str, landing: str | None = None, run: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    run = run or work_path(spark, "lookup-stream")
    requests = open_feed(spark, base_dir, "lookup_requests", schemas.LOOKUP_REQUESTS, landing, max_files_per_trigger)
    # reduce the history to one snapshot per symbol once, before the stream starts
    tables.write_new(latest_per_symbol(read_table(spark, base_dir, "fundamentals_history")), f"{run}/latest")
    latest = tables.read_stored(spark, f"{run}/latest", schemas.FUNDAMENTALS)
    run_to_end(start_lookups(requests, latest, f"{run}/answers", f"{run}/_checkpoints/answers"))
    return tables.read_stored(spark, f"{run}/answers", ANSWERS)
