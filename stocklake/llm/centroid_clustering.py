"""Clusters of integer vectors around centroids, with exact distances and early elimination.

A Walsh-Hadamard transform turns 64 components into 64 integer coefficients and keeps
squared distances, but for a factor of 64.  Its first coefficients describe the coarse shape of a
vector.  Each vector is compared with all centroids coefficient by coefficient, coarse to
fine: the growing sum of squared differences can only rise, so a centroid whose sum
exceeds the whole distance of another one is out.  What is left at the end is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake.llm import corpus

SIZE = 64
#: Coefficients added between two eliminations.
STEPS = (4, 8, 16, 32, SIZE)
#: Components below this give coefficients and distances that doubles hold exactly; larger ones use Python's integers.
EXACT_IN_DOUBLES = 1 << 19
#: Distances from here on have too many digits for a decimal column.
LARGEST = 10 ** 38
ASSIGNED = "vec_id long, cluster int, distance decimal(38,0)"


def walsh_matrix(size: int = SIZE) -> np.ndarray:
    """Rows of +1 and -1, ordered by their number of sign changes: coarse shapes first."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix) != 0).sum(axis=1))]


WALSH = walsh_matrix()


def transform(vectors: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard coefficients of each row, as exact as the rows' own type."""
    return vectors @ WALSH.T.astype(vectors.dtype)


def integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, in a type in which all later sums are exact."""
    scaled = np.floor(vectors.astype(np.float64) * scale)
    if np.abs(scaled).max(initial=0) < EXACT_IN_DOUBLES:
        return scaled
    return np.array([[int(x) for x in row] for row in scaled], object)


def nearest(coefficients: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the nearest centroid (the smaller number of several) and its squared distance.

    Both arguments are transformed.  After each step, the centroid that is nearest so far
    gives a bound by its whole distance, and centroids already beyond that bound are not looked at again.
    """
    n, k = len(coefficients), len(centroids)
    partial = np.zeros((n, k), coefficients.dtype)
    alive, rows, done = np.ones((n, k), bool), np.arange(n), 0
    for upto in STEPS:
        for c in range(k):
            left = np.flatnonzero(alive[:, c])
            partial[left, c] += np.square(coefficients[left, done:upto] - centroids[c, done:upto]).sum(axis=1)
        done = upto
        if done < SIZE:
            guess = np.where(alive, partial, np.inf).argmin(axis=1)
            bound = partial[rows, guess] + np.square(coefficients[:, done:] - centroids[guess, done:]).sum(axis=1)
            alive &= partial <= bound[:, None]
    best = np.where(alive, partial, np.inf).argmin(axis=1)
    return best, partial[rows, best] // SIZE


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors with exactly 64 components, none of them null or non-finite."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where((F.size(x) == SIZE) & finite).select(F.col("vec_id").cast("long"), "embedding")


def first_centroids(kept: DataFrame, clusters: int, scale: int, seed: str) -> np.ndarray:
    """The vectors whose seeded id hashes are smallest; at most ``clusters`` rows reach the driver."""
    first = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "embedding").limit(clusters)
    rows = [r["embedding"] for r in first.collect()]
    return np.array([[int(x) for x in row] for row in np.floor(np.array(rows) * scale)], object).reshape(-1, SIZE)


def _assigned(batches: Iterator[list], centroids: np.ndarray, scale: int) -> Iterator[tuple]:
    """(ids, integer vectors, clusters, distances) of each batch."""
    small = np.abs(centroids).max(initial=0) < EXACT_IN_DOUBLES
    for ids, embeddings in batches:
        vectors = integers(np.stack(embeddings), scale)
        if not small:
            vectors = np.array([[int(x) for x in row] for row in vectors], object)
        yield ids, vectors, *nearest(transform(vectors), transform(centroids.astype(vectors.dtype)))


def moved(kept: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Centroids replaced by the rounded-down means of their vectors; those without vectors stay.

    Every task adds up its own vectors, so what is shuffled and collected depends on the
    number of clusters and tasks alone.
    """

    def sums(batches: Iterator[list]) -> Iterator[dict]:
        total, count = np.zeros(centroids.shape, object), np.zeros(len(centroids), np.int64)
        for _, vectors, best, _ in _assigned(batches, centroids, scale):
            count += np.bincount(best, minlength=len(centroids))
            for c in np.unique(best):
                total[c] += [int(x) for x in vectors[best == c].sum(axis=0)]
        for c in np.flatnonzero(count):
            yield {"cluster": [c] * SIZE, "place": range(SIZE), "total": [Decimal(x) for x in total[c]], "vectors": [count[c]] * SIZE}

    cells = (corpus.map_rows(kept, sums, "cluster int, place int, total decimal(38,0), vectors long")
             .groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("vectors").alias("vectors")).collect())
    centroids = centroids.copy()
    for cluster, place, total, vectors in cells:
        centroids[cluster, place] = int(total) // vectors
    return centroids


def cluster(vectors: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: str = "3") -> DataFrame:
    """Assign every usable vector to the nearest of ``clusters`` centroids after ``rounds`` moves.

    Components become whole numbers, floor(``scale`` * x), and all sums and distances are
    exact, so the result doesn't depend on how rows are spread over tasks.  Vectors that
    are null, hold a null or non-finite component or have another length than 64 are left out; an empty
    table gives an empty result; with fewer vectors than ``clusters`` each starts a
    cluster.  Repeated rows count repeatedly.  A distance or inertia too large for a long is
    null.  Other columns are ignored.
    """
    kept = corpus.store(whole_numbers(vectors), "vectors")
    centroids = first_centroids(kept, clusters, scale, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(kept, centroids, scale)

    def rows(batches: Iterator[list]) -> Iterator[dict]:
        for ids, _, best, distances in _assigned(batches, centroids, scale):
            yield {"vec_id": ids, "cluster": best, "distance": [Decimal(int(d)) if d < LARGEST else None for d in distances]}

    assigned = corpus.store(corpus.map_rows(kept, rows, ASSIGNED), "assigned-vectors")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    described = assigned.sparkSession.createDataFrame(
        [(c, inertia.get(c), sum((x or 0 for x in inertia.values()), Decimal(0)), ",".join(map(str, x))) for c, x in enumerate(centroids)],
        "cluster int, cluster_inertia decimal(38,0), inertia decimal(38,0), centroid string")
    return assigned.join(F.broadcast(described), "cluster").select(  # one row for each cluster
        "vec_id", "cluster", *[F.col(c).try_cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")],
        F.sha2("centroid", 256).alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, distance and inertia of every vector of the ``embeddings`` table."""
    return cluster(corpus.read(spark, folder, "embeddings"))
