"""Cluster vectors around centroids with k-means in exact integer arithmetic.

All work on vectors is done by Spark's own expressions. A vector becomes integers, its squared
distance to every centroid is a fold over the two arrays, and the nearest centroid is the least
of these (distance, number) pairs. Partial column sums per cluster then give the next centroids,
so that a round moves one row per cluster and task, however large a cluster is. Only the centroids
themselves, and one sum for each, pass through the driver.

Every component x counts as floor(scale * x). Vectors that are null, have another number of
components, or hold a null, a NaN, an infinity or a component whose integer lies beyond 2**27
(its squared distances need not fit 64 bits) are left out. Repeated rows are vectors of their own. With
fewer vectors than clusters, each vector starts one cluster. An empty table gives an empty result.
Other columns are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import written

_LIMIT = 1 << 27


def integer_vectors(vectors: DataFrame, dimensions: int = 64, scale: int = 64) -> DataFrame:
    """Usable rows of (vec_id, embedding) as (vec_id, vector), with ``vector`` an array of integers."""
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) <= _LIMIT)

    return (vectors.select("vec_id", "embedding")
            .where((F.size("embedding") == dimensions) & F.forall("embedding", usable))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def dot(vector: Column, other: Column) -> Column:
    """Inner product of two integer arrays of equal length."""
    return F.aggregate(F.zip_with(vector, other, lambda x, y: x * y), F.lit(0).cast("bigint"), lambda total, x: total + x)


def assign(vectors: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Add ``nearest``: the distance to the nearest centroid and its number, the smaller one in a tie.

    The squared distance is |v|^2 - 2 v.c + |c|^2, which takes one product for each component.
    """
    def distance(c: list[int]) -> Column:
        return F.col("norm") - dot(F.col("vector"), F.lit(c).cast("array<bigint>")) * 2 + sum(x * x for x in c)

    pairs = [F.struct(distance(c).alias("distance"), F.lit(k).alias("cluster")) for k, c in enumerate(centroids)]
    with_norm = vectors.withColumn("norm", dot(F.col("vector"), F.col("vector")))
    return with_norm.withColumn("nearest", F.array_min(F.array(*pairs))).drop("norm")


def first_centroids(vectors: DataFrame, clusters: int, seed: int = 1) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes under ``seed``, in order of the hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r[0] for r in vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()]


def next_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The floor of each cluster's mean vector; an empty cluster keeps its centroid."""
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"sum_{i}") for i in range(len(centroids[0]))]
    found = assign(vectors, centroids).groupBy("nearest.cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect()
    moved = {cluster: [total // n for total in totals] for cluster, n, *totals in found}
    return [moved.get(k, c) for k, c in enumerate(centroids)]


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64,
                    scale: int = 64) -> tuple[DataFrame, list[list[int]]]:
    """The clustered vectors as (vec_id, cluster, distance), and the centroids that they belong to."""
    usable = integer_vectors(vectors, dimensions, scale)
    centroids = first_centroids(usable, clusters)
    for _ in range(rounds if centroids else 0):
        centroids = next_centroids(usable, centroids)
    found = assign(usable, centroids or [[0] * dimensions])
    return found.select("vec_id", "nearest.cluster", "nearest.distance"), centroids


def vector_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster and distance, how tight its cluster and all clusters are, and its centroid's digest."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    found = written(found)
    spread = dict(found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    inertia = [int(spread.get(k, 0)) for k in range(max(1, len(centroids)))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids or [[]]]

    def of_cluster(values: list, kind: str) -> Column:
        return F.get(F.array(*[F.lit(str(v)) for v in values]), F.col("cluster")).try_cast(kind)

    return found.select(
        "vec_id", "cluster", "distance", of_cluster(inertia, "bigint").alias("cluster_inertia"),
        F.lit(str(sum(inertia))).try_cast("bigint").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))
