"""Incremental upsert of the volatility index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake import schemas
from stocklake.operators.latest import newest_per_key
from stocklake.plans.index import PRICE_TIE_BREAK, index_rows, merge_index
from stocklake.session import work_path
from stocklake.sinks import tables
from stocklake.sources.landed import read_table
from stocklake.streaming.common import describe_batch, open_feed, run_to_end, staged_batch, start_batches

_ORDER = ["fetched_at", "session_date", *PRICE_TIE_BREAK]
_RESPONSES = schemas.StructType([
    schemas.StructField("run_date", schemas.DT), schemas.StructField("fetched_at", schemas.TS),
    schemas.StructField("session_date", schemas.DT),
    *[schemas.StructField(c, schemas.D) for c in PRICE_TIE_BREAK]])
_VERSIONS = schemas.StructType([schemas.StructField("batch_id", schemas.L), schemas.StructField("path", schemas.S)])


def winning_responses(rows: DataFrame) -> DataFrame:
    """Per run date, the bar of the latest response (see ``plans.index.run_bars``)."""
    picked = newest_per_key(rows.select(F.to_date("fetched_at").alias("run_date"), "fetched_at", "session_date",
                                        *PRICE_TIE_BREAK), ["run_date"], _ORDER)
    return picked.select(*_RESPONSES.names)


class IndexUpserter:
    """``foreachBatch`` handler: remembers the winning response of every run date
    seen so far and writes the merged index table as a new version per batch.

    The winners table is partitioned by run date and merged with ``max``, so the
    response with the latest ``fetched_at`` wins even when it arrived before an
    older one, and replaying a batch changes nothing.  Each version folder is
    named by its batch id and listed in a small version log; readers take the
    highest batch id.
    """

    def __init__(self, history_path: str, root: str):
        self.history_path = history_path
        self.winners = f"{root}/winners"
        self.versions = f"{root}/versions"
        self.log = f"{root}/version_log"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tables.create_if_absent(spark, self.winners, _RESPONSES, partition_by=["run_date"])
        # Two alternating staging slots tagged with their batch: a replay after a failed
        # commit reuses its own complete merge instead of re-merging half-replaced state.
        staged = f"{self.winners}_staging/slot={batch_id % 2}"
        fresh = winning_responses(batch)
        tag, dates = describe_batch(fresh, batch_id, "run_date")
        if staged_batch(spark, staged) != tag:
            known = tables.read_stored(spark, self.winners, _RESPONSES).where(F.col("run_date").isin(dates))
            merged = newest_per_key(known.unionByName(fresh), ["run_date"], _ORDER).select(*_RESPONSES.names)
            tables.write_new(merged.withColumn("_batch", F.lit(tag)), staged)
        merged = spark.read.parquet(staged).select(*_RESPONSES.names)
        tables.overwrite_partitions(merged, self.winners, ["run_date"])
        winners = tables.read_stored(spark, self.winners, _RESPONSES)
        bars = winners.select(F.col("run_date").alias("date"),
                              *[F.when(~F.isnan(c), F.col(c)).alias(f"vix_{c.lower()}") for c in
                                ["Open", "High", "Low", "Close", "Volume"]])
        history = tables.read_stored(spark, self.history_path, schemas.INDEX_HISTORY)
        version = f"{self.versions}/batch={batch_id}"
        tables.write_new(merge_index(history, bars), version)
        entry = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(version).alias("path"))
        tables.append(entry, self.log)

    def current(self, spark: SparkSession) -> DataFrame:
        """The newest table version, or the starting table before any batch."""
        tables.create_if_absent(spark, self.log, _VERSIONS)
        latest = tables.read_stored(spark, self.log, _VERSIONS).orderBy(F.col("batch_id").desc()).limit(1).collect()
        path = latest[0]["path"] if latest else self.history_path
        return tables.read_stored(spark, path, schemas.INDEX_HISTORY)


def stream_index_upsert(spark: SparkSession, base_dir: str, landing: str | None = None, run: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply landed index responses to the stored index table as they arrive."""
    run = run or work_path(spark, "index-stream")
    history = f"{run}/index_history"
    tables.write_new(read_table(spark, base_dir, "index_history"), history)
    landed = open_feed(spark, base_dir, "index_feed", schemas.INDEX_FEED, landing, max_files_per_trigger)
    upserter = IndexUpserter(history, run)
    run_to_end(start_batches(index_rows(landed), upserter, f"{run}/_checkpoints/index"))
    return upserter.current(spark)
