"""Clusters against plain loops over Python integers."""

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocklake.llm import centroid_clustering as cc
from stocklake.llm import corpus


def by_brute_force(rows, clusters=8, rounds=10, scale=1024):
    kept = [(i, [math.floor(float(x) * scale) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def assign():
        out = []
        for _, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            out.append((distances.index(min(distances)), min(distances)))
        return out

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            members = [v for (_, v), (k, _) in zip(kept, found) if k == c]
            if members:
                centroids[c] = [sum(x) // len(members) for x in zip(*members)]
    found = assign()
    inertia = [sum(d for k, d in found if k == c) for c in range(len(centroids))]
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, inertia[k], sum(inertia), hashes[k]) for (i, _), (k, d) in zip(kept, found))


@pytest.mark.parametrize("size", [1.0, 5000.0])
def test_equals_brute_force(spark, size):
    draw = np.random.default_rng(7)
    rows = [(i, (draw.normal(i % 5, 1, 64) * size).tolist()) for i in range(150)]
    rows += [(200, None), (201, [1.0] * 63), (202, [None] + [1.0] * 63), (203, [math.nan] * 64), (204, [math.inf] * 64),
             (205, []), (3, rows[3][1]), (206, [0.0] * 64), (207, [0.0] * 64)]
    vectors = spark.createDataFrame([(*r, 5, 6) for r in rows], "vec_id long, embedding array<double>, cluster int, label int")
    assert sorted(map(tuple, cc.cluster(vectors.repartition(5)).collect())) == by_brute_force(rows)


def test_few_and_no_vectors(spark):
    rows = [(i, [float(i)] * 64) for i in range(3)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, cc.cluster(vectors).collect())) == by_brute_force(rows)
    assert cc.cluster(vectors.limit(0)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 10 ** 6), st.integers(1, 9), st.sampled_from([1, 3, 1000]))
def test_elimination_keeps_the_nearest_and_the_smaller_number(seed, clusters, spread):
    draw = np.random.default_rng(seed)
    vectors, centroids = (draw.integers(-spread, spread + 1, (n, 64)).astype(float) for n in (20, clusters))
    distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    best, distance = cc.nearest(cc.transform(vectors), cc.transform(centroids))
    assert best.tolist() == distances.argmin(axis=1).tolist() and distance.tolist() == distances.min(axis=1).tolist()


def test_table(spark, data_root):
    path = str(data_root / "sf0.001")
    rows = [tuple(r) for r in corpus.read(spark, path, "embeddings").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, cc.embedding_clusters(spark, path).collect())) == by_brute_force(rows)
