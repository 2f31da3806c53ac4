"""Clusters equal a plain-Python k-means in integers, on small random vectors."""

import hashlib
import math
import random

from salespulse.llm.centroid_clustering import cluster_vectors, vector_clusters_query

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector int"


def brute(rows, k, rounds, dimensions, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v and len(v) == dimensions and all(x is not None and math.isfinite(x) and abs(x * scale) <= 1 << 27 for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[v for _, v in kept if nearest(v)[1] == n] for n in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return sorted((i, *nearest(v)[::-1]) for i, v in kept), centroids


def rows_of(n, dimensions, rng):
    number = lambda: rng.randrange(-40, 40) / 8  # exact as a 32-bit float
    rows = [(i, [number() for _ in range(dimensions)]) for i in range(n)]
    rows += [rows[3], (n, rows[4][1]), (n + 1, [0.0] * dimensions), (n + 2, [0.0] * dimensions)]
    odd = [None, [], [1.0] * (dimensions - 1), [None] + [1.0] * (dimensions - 1), [math.nan] * dimensions,
           [math.inf] + [1.0] * (dimensions - 1), [3e38] * dimensions]
    return rows + [(n + 10 + i, v) for i, v in enumerate(odd)]


def test_clusters_equal_plain_python(spark):
    rows = rows_of(80, 5, random.Random(4))
    frame = spark.createDataFrame([(*r, "extra", 1) for r in rows], SCHEMA).repartition(5)
    found, centroids = cluster_vectors(frame, 7, 3, 5, 64)
    assert (sorted(map(tuple, found.collect())), centroids) == brute(rows, 7, 3, 5, 64)


def test_fewer_vectors_than_clusters(spark):
    frame = spark.createDataFrame([(1, [0.5]), (2, [3.0])], "vec_id long, embedding array<double>")
    found, centroids = cluster_vectors(frame, 16, 3, 1, 2)
    assert sorted(centroids) == [[1], [6]] and all(r.distance == 0 for r in found.collect())


def test_query_adds_totals_and_digests(spark, tmp_path):
    rows = rows_of(60, 64, random.Random(5))
    spark.createDataFrame([(*r, "extra", 1) for r in rows], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    want, centroids = brute(rows, 16, 3, 64, 64)
    spread = [sum(d for _, c, d in want if c == k) for k in range(16)]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    got = vector_clusters_query(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [(i, c, d, spread[c], sum(spread), digest[c]) for i, c, d in want]


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert vector_clusters_query(spark, str(tmp_path)).collect() == []
