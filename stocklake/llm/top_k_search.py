"""Exact top-k search by inner product, without random access.

Every component has its vectors in a list sorted by value; a query reads each list
from the end that favours it, a bit deeper each round.  A vector's score is then
known between two bounds: what was read of it, plus the best or worst that its
unread components can still add.  Once k vectors are sure of a score, vectors
whose upper bound lies below it cannot qualify.  Reading stops when few others are
left, and only those get their final scores.

Queries and vectors are cut into blocks of bounded size, and each task works on
one pair of blocks; the bounds of a whole block come from matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklake.llm import corpus

HITS = "query_id long, vec_id long, score long"
#: Vectors and queries of a block, and how much of each sorted list is read in a round.
BLOCK, QUERY_BLOCK, DEPTHS = 8192, 512, (0.1, 0.3, 0.6)
#: Reading stops when no more than this share of a block can still qualify.
FEW = 0.05


def bounds(queries: np.ndarray, vectors: np.ndarray, ordered: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all scores when ``depth`` entries of every list are read.

    ``ordered`` holds the lists, ascending, one per column.  A query with a positive
    weight has read the values from ``high`` up, one with a negative weight those from
    ``low`` down; an unread value lies between that and the far end of the list.
    """
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    high, low = ordered[-depth], ordered[depth - 1]
    upper = up @ np.maximum(vectors, high).T + down @ np.minimum(vectors, low).T
    lower = up @ np.where(vectors >= high, vectors, ordered[0]).T + down @ np.where(vectors <= low, vectors, ordered[-1]).T
    return lower, upper


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vec_ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of a block for each query, ties to the smaller id; a query never finds its own id."""
    ordered, n = np.sort(vectors, axis=0), len(vectors)
    open_queries, out = np.arange(len(queries)), []
    keep = min(k + 1, n)  # one more, as the query's own row may be among them
    for depth in [max(1, int(n * d)) for d in DEPTHS] + [n]:
        lower, upper = bounds(queries[open_queries], vectors, ordered, depth)
        sure = np.partition(lower, n - keep, axis=1)[:, n - keep]
        possible = upper >= sure[:, None]
        done = (possible.sum(axis=1) <= max(4 * k, FEW * n)) | (depth == n)
        rows, columns = np.nonzero(possible[done])
        which = open_queries[done][rows]
        for some in range(0, len(which), 1 << 18):
            q, c = which[some:some + (1 << 18)], columns[some:some + (1 << 18)]
            out.append((query_ids[q], vec_ids[c], np.einsum("ij,ij->i", queries[q], vectors[c], dtype=np.float64).astype(np.int64)))
        open_queries = open_queries[~done]
        if not len(open_queries):
            break
    query, vec, score = (np.concatenate(x) for x in zip(*out))
    other = query != vec
    query, vec, score = query[other], vec[other], score[other]
    order = np.lexsort((vec, -score, query))
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return pd.DataFrame({"query_id": query, "vec_id": vec[order], "score": score[order]})[rank < k]


def packed(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    """``block``, ``ids`` and ``components``: the vectors in blocks of about ``size`` rows, one row per block."""
    blocks = max(1, -(-vectors.count() // size))
    block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks))
    return vectors.groupBy(block.cast("int").alias("block")).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("rows")).select(
        "block", F.col("rows.vec_id").alias("ids"), F.flatten("rows.vector").alias("components")), blocks


def search(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` rows of ``vectors`` with the highest
    inner product for every row of ``queries``, ties to the smaller ``vec_id``.

    Both tables hold ``vec_id`` and an integer array ``vector`` of one length.  Scores are exact
    as long as the products of all components add up to less than 2**53.  A query skips the
    rows of its own id and gets all others if there are fewer than ``k``.  Repeated
    vectors are candidates each; an empty table gives an empty result.
    """
    blocks, n_blocks = packed(vectors, BLOCK)
    query_blocks, _ = packed(queries, QUERY_BLOCK)
    pairs = (query_blocks.select(F.col("ids").alias("query_ids"), F.col("components").alias("query_components"),
                                 F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
             .join(blocks, "block"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                matrix = lambda ids, values: np.asarray(values, np.float64).reshape(len(ids), -1)
                yield best(matrix(row.query_ids, row.query_components), np.asarray(row.query_ids),
                           matrix(row.ids, row.components), np.asarray(row.ids), k)

    corpus.ship_package(vectors.sparkSession)
    local = pairs.select("query_ids", "query_components", "ids", "components").mapInPandas(run, HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def scaled_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and the components as ``floor(scale * x)``; vectors that are null, empty or hold a
    null or non-finite component are left out."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return embeddings.where(finite & (F.size(vector) > 0)).select(
        F.col("vec_id").cast("long"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"))


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 20, query_every: int = 20) -> DataFrame:
    """The most similar embeddings of every ``query_every``-th one, by id."""
    vectors = scaled_vectors(corpus.read(spark, folder, "embeddings"))
    return search(vectors, vectors.where(F.col("vec_id") % query_every == 0), k)
