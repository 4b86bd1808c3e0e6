"""Writing stored tables.

Tables are parquet folders.  Appends add files; daily tables are partitioned by
date and rewritten one date at a time with dynamic partition overwrite, so a
rerun replaces only the dates it computed; merged tables are written whole as a
new version folder, because a job may not overwrite the table it reads.
Writes go through Spark's commit protocol: a failed job leaves no visible files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def cluster_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    Without this every task writes a file into every partition it touches
    (tasks x partitions small files).  The ``rebalance`` hint shuffles by the
    partition columns and lets adaptive execution split an oversized partition
    (a heavy day, a hot ticker) over several tasks and merge small ones, so files
    come out near the advisory size either way.
    """
    return df.hint("rebalance", *partition_by)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions are kept."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def write_new(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a complete table at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def create_if_absent(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()) -> None:
    """Create an empty table with ``schema``; an existing table is left alone."""
    writer = _empty(spark, schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table back with its schema and in its column order; a table
    that was never written (an empty first load) reads as empty."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return _empty(spark, schema)


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
