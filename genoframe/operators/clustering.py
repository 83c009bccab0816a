"""Reproducible k-means clustering of samples on two principal coordinates.

Plain k-means is sensitive to initialisation and outliers, so multiple starts are seeded with
k-means++ and the solution with the lowest cost is kept. All starts are fitted together, with one
aggregation over the points per iteration. Only the centroids are collected to the driver.
"""

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_STARTS = 100
MAX_PASSES = 300

# Maps each start to its centroids, as [pc1, pc2] pairs.
CentroidsByStart = dict[int, list[list[float]]]


def cluster_samples(points: DataFrame, n_clusters: int) -> DataFrame:
    """Cluster rows of callset_id, pc1 and pc2, adding a cluster_no column.

    Clusters are numbered from 1 in order of their lowest callset_id. There are fewer than
    `n_clusters` clusters only if there are fewer distinct points.
    """
    centroids_by_start = _init_centroids(points, n_clusters)
    if not centroids_by_start[0]:
        return points.withColumn("cluster_no", F.lit(1))
    assignments = _assign_to_centroids(
        points, {0: _fit_best_centroids(points, centroids_by_start)}
    )
    min_ids = assignments.groupBy("centre").agg(F.min("callset_id")).collect()
    centroid_order = [
        centroid for centroid, _ in sorted(min_ids, key=lambda row: row[1])
    ]
    cluster_no = F.array_position(F.lit(centroid_order), F.col("centre")).cast("int")
    return assignments.select(*points.columns, cluster_no.alias("cluster_no"))


def _assign_to_centroids(
    points: DataFrame, centroids_by_start: CentroidsByStart
) -> DataFrame:
    """Return the nearest `centre` and its squared distance (`cost`) per point and `start`."""
    centroid_map = F.from_json(
        F.lit(json.dumps(centroids_by_start)), "map<string, array<array<double>>>"
    )
    costs = F.expr("transform(centres, c -> pow(pc1 - c[0], 2) + pow(pc2 - c[1], 2))")
    return (
        points.select("*", F.explode(centroid_map).alias("start", "centres"))
        .withColumns({"start": F.col("start").cast("int"), "costs": costs})
        .withColumn("cost", F.array_min("costs"))
        .withColumn("centre", F.array_position("costs", F.col("cost")))
    )


def _init_centroids(points: DataFrame, n_clusters: int) -> CentroidsByStart:
    """Initialise centroids with k-means++, sampling points in proportion to their current cost.

    Weighted sampling picks the smallest exponentially distributed key. Keys are derived from a hash
    of callset_id, so the result does not depend on partitioning.
    """
    centroids_by_start = {start: [] for start in range(N_STARTS)}
    for step in range(n_clusters):
        hash_bits = F.shiftrightunsigned(
            F.xxhash64("callset_id", "start", F.lit(step)), 12
        )
        sampling_key = -F.log((hash_bits + 0.5) / 2**52) / F.col("cost")
        candidates = (
            _assign_to_centroids(points, centroids_by_start)
            .fillna({"cost": 1.0})
            .filter("cost > 0")
        )
        sampled = candidates.groupBy("start").agg(
            F.min_by("pc1", sampling_key), F.min_by("pc2", sampling_key)
        )
        for start, *point in sampled.collect():
            centroids_by_start[start].append(point)
    return centroids_by_start


def _fit_best_centroids(
    points: DataFrame, centroids_by_start: CentroidsByStart
) -> list[list[float]]:
    """Run Lloyd's algorithm on each start until it converges and return the best centroids."""
    solutions = []
    for _ in range(MAX_PASSES):
        clusters = _assign_to_centroids(points, centroids_by_start).groupBy(
            "start", "centre"
        )
        cluster_stats = np.array(
            sorted(clusters.agg(F.avg("pc1"), F.avg("pc2"), F.sum("cost")).collect())
        )
        unconverged = {}
        for start, centroids in centroids_by_start.items():
            start_stats = cluster_stats[cluster_stats[:, 0] == start]
            means = start_stats[:, 2:4]
            if len(means) == len(centroids) and np.abs(means - centroids).max() < 1e-13:
                # Round the cost so that ties are broken deterministically by the lowest start.
                solutions.append(
                    (
                        -len(means),
                        float(f"{start_stats[:, 4].sum():.9e}"),
                        start,
                        centroids,
                    )
                )
            else:
                unconverged[start] = means.tolist()
        if not unconverged:
            return min(solutions)[-1]
        centroids_by_start = unconverged
    raise RuntimeError(f"clusters did not settle in {MAX_PASSES} passes")
