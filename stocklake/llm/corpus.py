"""Reading corpus tables, and helpers that several corpus operators share."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocklake.session import work_path
from stocklake.sources.landed import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table by name, with the columns it was written with."""
    return spark.read.parquet(table_path(folder, name))


def text_or_empty(column: str = "text") -> Column:
    """The whole text; a missing text counts as an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(tokenizer_json: str):
    """A tokenizer of the tokenizers library that takes whole texts and uses one thread, as Spark runs a task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def ship_package(spark: SparkSession) -> None:
    """Let Spark hand this package to every Python worker of the application.

    Workers import it as a module instead of getting it with each task, so what they
    keep between tasks (compiled tokenizers, for instance) stays.
    """
    _ship_package(spark.sparkContext.applicationId)


@lru_cache(maxsize=1)
def _ship_package(application: str) -> None:
    package = Path(__file__).resolve().parents[1]
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='package-')}/{package.name}", "zip", package.parent, package.name)
    SparkSession.active().sparkContext.addPyFile(archive)


#: Rows that go to Python at once: a task holds them several times over, in Spark and in Python.
BATCH_BYTES = "8m"
_MAX_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_kept: list = []
_running = ""


def kept_between_tasks(maxsize: int) -> Callable:
    """An ``lru_cache`` whose contents stay in a Python worker until another operator's task starts there."""
    def keep(function: Callable) -> Callable:
        _kept.append(lru_cache(maxsize=maxsize)(function))
        return _kept[-1]
    return keep


def start_task(operator: str) -> None:
    """Free what other operators kept in this Python worker: Spark reuses it, and ``operator`` needs its memory."""
    global _running
    if operator != _running:
        for cached in _kept:
            cached.cache_clear()
        pa.default_memory_pool().release_unused()
        _running = operator


def _values(column: pa.Array) -> list:
    """Python values; arrays of numbers become NumPy views, which take no memory of their own."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    numbers, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_pylist()
    return [numbers[a:b] for a, b in zip(ends, ends[1:])]


def map_rows(df: DataFrame, rows: Callable[[Iterator[list]], Iterator[dict]], schema: StructType | str) -> DataFrame:
    """``mapInArrow`` for functions on plain Python columns.

    ``rows`` gets, batch by batch, one list for each column of ``df`` (with NumPy arrays
    for arrays of numbers, which must not be null) and yields
    ``{column: list or Arrow array}`` in the order of ``schema``.
    """
    empty = df.sparkSession.createDataFrame([], schema)
    names = empty.columns
    ship_package(df.sparkSession)
    from pyspark.sql.pandas.types import to_arrow_schema
    target = to_arrow_schema(empty.schema)
    operator = rows.__module__

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_task(operator)
        columns = ([_values(c) for c in b.columns] for b in batches if b.num_rows)
        for out in rows(columns):
            yield pa.RecordBatch.from_arrays(
                [out[n] if isinstance(out[n], pa.Array) else pa.array(out[n], f.type) for n, f in zip(names, target)],
                schema=target)

    return df.mapInArrow(run, empty.schema)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started meanwhile send rows to Python ``BATCH_BYTES`` at a time."""
    before = spark.conf.get(_MAX_BYTES)
    spark.conf.set(_MAX_BYTES, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_BYTES, before)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder in shared storage and read it back.

    Later steps then start from files instead of the whole lineage, so neither a
    second reader nor the loss of an executor computes the rows again.
    """
    spark = df.sparkSession
    path = work_path(spark, label)
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
