"""Shared plumbing of the incremental jobs.

Landing folders are read with the file stream source and an explicit schema.
Sinks are either Spark's parquet file sink, whose commit log makes each
micro-batch land exactly once across replays and restarts, or ``foreachBatch``
writers whose effects are idempotent per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stocklake.sources.landed import table_path


def landing_of(spark: SparkSession, base_dir: str, name: str, landing: str | None):
    """(folder, file glob) of a feed: an explicit landing folder, the table's own folder
    of part files, or a table of one file, which its name picks out of ``base_dir``."""
    if landing:
        return landing, None
    table = table_path(base_dir, name)
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return table, None
    return base_dir.rstrip("/"), f"{name}.parquet"


def open_feed(spark: SparkSession, base_dir: str, name: str, schema: StructType, landing: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream feed ``name``: files in the ``landing`` folder, or the table in ``base_dir``."""
    folder, file_glob = landing_of(spark, base_dir, name, landing)
    return read_landing(spark, folder, schema, max_files_per_trigger, file_glob)


def read_landing(spark: SparkSession, folder: str, schema: StructType,
                 max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Stream the parquet files landing in ``folder``; ``file_glob`` limits which file
    names count (for a folder shared by several feeds)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_file_sink(df: DataFrame, path: str, checkpoint: str, partition_by=(), available_now: bool = True,
                    processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream to a parquet folder, exactly once per input row."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    writer = _trigger(writer, available_now, processing_time)
    return writer.start(path)


def start_batches(df: DataFrame, handler, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish, surfacing any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def describe_batch(fresh: DataFrame, batch_id: int, date: str) -> tuple[str, list]:
    """A tag that only a replay of the same batch shares, and the batch's distinct dates.

    The tag holds the batch id and a checksum of the rows, so a batch that gets an old id
    after its checkpoint was reset is not taken for a replay.
    """
    checksum = F.sum(F.xxhash64(*fresh.columns).cast("decimal(38,0)"))
    row = fresh.agg(F.count("*").alias("n"), checksum.alias("sum"), F.collect_set(date).alias("dates")).first()
    return f"{batch_id}:{row['n']}:{row['sum']}", sorted(row["dates"])


def staged_batch(spark: SparkSession, path: str) -> str | None:
    """The tag of the batch that a complete staging slot holds, or None."""
    if not complete(spark, path):
        return None
    row = spark.read.parquet(path).select("_batch").limit(1).collect()
    return row[0]["_batch"] if row else None


def complete(spark: SparkSession, path: str) -> bool:
    """Whether a table folder was fully written (its job committed)."""
    try:
        return spark.read.format("text").load(f"{path}/_SUCCESS").count() >= 0
    except Exception:
        return False
