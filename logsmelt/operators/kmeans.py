"""Lloyd's k-means with initial cluster assignments, which MLlib's KMeans does not support."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, expr


def refine_clusters(
    points: DataFrame, features: Sequence[str], k: int, tolerance: float = 0.01
) -> DataFrame:
    """Refine `cluster_id` until the fraction of points that would be reassigned is at most `tolerance`.

    The within-cluster sum of squares never increases, so the result is at least as good as the initial assignment.
    It has `k` clusters, or one per distinct point if there are fewer. Each iteration scans `points`, which should be
    cheap to read, and collects one row per cluster to the driver.
    """
    clusters = _summarise_clusters(
        points, features, col("cluster_id"), col("cluster_id")
    )
    assignment = col("cluster_id")
    is_initialised = False
    while clusters:
        centroids = [[cluster[name] for name in features] for cluster in clusters]
        splittable = [
            cluster for cluster in clusters if cluster.lowest != cluster.highest
        ]
        if len(centroids) < k and splittable:
            centroids.append(
                max(splittable, key=lambda cluster: cluster.points).highest
            )
            is_initialised = False
        next_assignment = _nearest_centroid(features, centroids)
        clusters = _summarise_clusters(points, features, next_assignment, assignment)
        reassigned = sum(cluster.moved for cluster in clusters)
        total = sum(cluster.points for cluster in clusters)
        if is_initialised and reassigned <= tolerance * total:
            break
        assignment = _nearest_centroid(
            features, [centroids[cluster.cluster] for cluster in clusters]
        )
        is_initialised = True
    return points.withColumn("cluster_id", assignment)


def _nearest_centroid(features: Sequence[str], centroids: list[list[float]]) -> Column:
    squared_distances = [
        " + ".join(
            f"pow(`{name}` - ({x!r}D), 2)" for name, x in zip(features, centroid)
        )
        for centroid in centroids
    ]
    distances_sql = f"array({', '.join(squared_distances)})"
    return expr(
        f"CAST(array_position({distances_sql}, array_min({distances_sql})) - 1 AS int)"
    )


def _summarise_clusters(
    points: DataFrame, features: Sequence[str], cluster: Column, previous: Column
) -> list[Row]:
    return sorted(
        points.select(
            *features,
            array(*features).alias("point"),
            cluster.alias("cluster"),
            previous.alias("before"),
        )
        .groupBy("cluster")
        .agg(
            count("*").alias("points"),
            count_if(col("cluster") != col("before")).alias("moved"),
            F.min("point").alias("lowest"),
            F.max("point").alias("highest"),
            *[avg(name).alias(name) for name in features],
        )
        .collect()
    )
