"""How a chain of document filters interacts: what each filter removes in every possible order.

Every document gets a mask of the filters it fails, and all figures of the audit are sums
of the number of documents per mask.  Four filters look at one text alone.  The fifth
removes repeats of another document's text, which would mean shuffling every text.  A
counting Bloom filter over text hashes avoids that: a text with a cell that no other text
shares is unique, so only texts whose cells are all shared are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake.llm import corpus

#: One letter and one bit of the mask for each filter: short, repetitive, shouting, marked up, repeated elsewhere.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 50, 65, 5
CAPITALS, MARKUP = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
#: Cells that each text uses, cells for each document, and the most cells (as one bit each they are sent to every executor).
CELLS_PER_TEXT, CELLS_PER_DOCUMENT, MOST_CELLS = 2, 16, 1 << 27
#: Bits of one piece of the filter, as Spark's bitmap functions cut it.
PIECE = 32768


def own_failures(text: str) -> int:
    """Mask of the filters that a text fails by itself."""
    data = text.encode("utf-8", "replace")
    words = data.split()  # at spaces, tabs and line ends; other white space belongs to words
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITAL_PERCENT * len(text)) << 2
            | (len(data.translate(None, MARKUP)) < len(data)) << 3)


def document_flags(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``text_hash`` and the ``mask`` of own failures of every document."""

    def rows(batches: Iterator[list]) -> Iterator[dict]:
        for ids, parts, hashes, texts in batches:
            yield {"doc_id": ids, "part": parts, "text_hash": hashes, "mask": [own_failures(t) for t in texts]}

    text = corpus.text_or_empty()
    columns = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                               F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return corpus.map_rows(columns, rows, "doc_id long, part string, text_hash long, mask int")


def cells_of(text_hash: Column, cells: int) -> Column:
    """The cells that a text uses: separate bits of its hash."""
    return F.array(*[F.shiftrightunsigned(text_hash, 32 * i).bitwiseAND(F.lit(cells - 1)) for i in range(CELLS_PER_TEXT)])


def shared_cells(hashes: DataFrame, cells: int) -> np.ndarray:
    """One bit for each cell of the counting filter: whether more than one row uses it.

    Tasks count their own rows first, and the counts are added up; only the bits reach the
    driver, at most ``MOST_CELLS`` of them.
    """
    counts = hashes.select(F.explode(F.array_distinct(cells_of(F.col("text_hash"), cells))).alias("cell")).groupBy("cell").count()
    pieces = (counts.where("count > 1").groupBy(F.floor(F.col("cell") / PIECE).cast("int").alias("piece"))
              .agg(F.bitmap_construct_agg(F.col("cell") % PIECE).alias("bits")).collect())
    filled = np.zeros((-(-cells // PIECE), PIECE // 8), np.uint8)
    for piece, bits in pieces:
        filled[piece] = np.frombuffer(bits, np.uint8)
    return filled.ravel()


def repeat_test(hashes: DataFrame):
    """A column function that tells from a text's hash whether another row may have the same text.

    The filter grows with the number of rows.  With more rows than ``MOST_CELLS`` can keep
    apart, more unique texts pass the test and are compared; results stay the same.
    """
    cells = PIECE
    while cells < min(MOST_CELLS, CELLS_PER_DOCUMENT * hashes.count()):
        cells *= 2
    corpus.ship_package(hashes.sparkSession)
    shared = hashes.sparkSession.sparkContext.broadcast(shared_cells(hashes, cells))

    @F.pandas_udf("boolean")
    def maybe_repeated(text_hash: pd.Series) -> pd.Series:
        value, found = text_hash.to_numpy().view(np.uint64), np.ones(len(text_hash), bool)
        for i in range(CELLS_PER_TEXT):
            cell = (value >> np.uint64(32 * i)) & np.uint64(cells - 1)
            found &= (shared.value[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return pd.Series(found)

    return maybe_repeated


def with_repeats(flags: DataFrame, documents: DataFrame) -> DataFrame:
    """``flags`` with the bit of repeated texts set where a smaller ``doc_id`` has the same text.

    Copies of a text collapse inside each task before they are shuffled, so a text with
    very many copies is no burden.
    """
    maybe_repeated, text = repeat_test(flags.select("text_hash")), corpus.text_or_empty()
    suspects = documents.select(F.col("doc_id").cast("long"), text.alias("text")).where(maybe_repeated(F.xxhash64("text")))
    first = (suspects.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
             .select("doc_id", F.xxhash64("text").alias("text_hash"), F.lit(True).alias("is_first")))
    joined = flags.withColumn("suspect", maybe_repeated("text_hash")).join(first, ["doc_id", "text_hash"], "left")
    repeated = F.col("suspect") & F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return joined.withColumn("mask", F.when(repeated, F.col("mask").bitwiseOR(REPEATED)).otherwise(F.col("mask")))


def mask_counts(flags: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones for each part and mask."""
    known = (labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    return flags.join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def effects(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, added up from the ``mask_counts``."""
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    places = [F.when(F.col("mask").bitwiseAND(1 << i) > 0, F.instr(F.col("filter_order"), f)) for i, f in enumerate(FILTERS)]
    steps = (counts.withColumn("filter_order", F.explode(orders)).withColumn("removed_at", F.least(*places))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("bit", F.expr(f"shiftleft(1, instr('{FILTERS}', substring(filter_order, step, 1)) - 1)")))
    here, fails = F.col("removed_at") == F.col("step"), F.col("mask").bitwiseAND(F.col("bit")) > 0
    # among the filters that a document fails, each comes first in an equal share of the orders
    share = F.lit(len(list(permutations(FILTERS)))) / F.bit_count("mask")

    def total(condition: Column, number: Column | str = "documents") -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(number) if isinstance(number, str) else number)), F.lit(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        total(F.col("removed_at").isNull() | (F.col("removed_at") > F.col("step"))).alias("kept"),
        total(here).alias("removed"),
        total(fails & (F.col("removed_at") < F.col("step"))).alias("redundant"),
        total(F.col("mask") == F.col("bit")).alias("unique_fails"),
        total(here, "good").alias("good_lost"),
        total(here, "toxic").alias("toxic_lost"),
        total(fails, F.col("documents") * share.cast("int")).alias("shapley"))


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The effect of every filter at every step of all its orders, for each source of ``documents``.

    A null text is an empty one and a null source an empty name.  Rows that repeat a
    ``doc_id`` count as documents of their own, but only a smaller id makes a text a
    repeat; a null id neither is one nor makes one.  Documents without a label are
    neither good nor toxic.  An empty table has no sources and gives no rows.  Other
    columns are ignored.
    """
    flags = corpus.store(document_flags(documents), "filter-flags")
    return effects(mask_counts(with_repeats(flags, documents), labels))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Kept, removed and lost documents for each source, filter order and step."""
    return audit(corpus.read(spark, folder, "documents"), corpus.read(spark, folder, "labels"))
