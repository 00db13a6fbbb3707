"""Cluster grid cells by their crime category distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    from_json,
    greatest,
    lit,
    sort_array,
    struct,
    to_json,
)

from blotter.functions.geo import CITY, BoundingBox, grid_cell
from blotter.operators.joins import lookup_join
from blotter.operators.ordering import scan_in_order
from blotter.schemas import build_schema
from blotter.session import checkpoint_df
from blotter.spatial.grid import CELL_KEYS, filter_geolocated_cases

# K-means initialization depends on partitioning, so fix the partition count for reproducible results.
PROFILE_PARTITIONS = 8
MAX_FIT_ATTEMPTS = 10


def cluster_areas(
    incidents: DataFrame,
    num_clusters: int = 4,
    min_incidents: int = 10,
    seed: int = 0,
    bounds: BoundingBox = CITY,
) -> DataFrame:
    """Cluster grid cells with at least `min_incidents` using k-means on their category shares.

    `squared_distance` is measured from a cell's shares to its cluster's unweighted centroid.
    """
    shares = checkpoint_df(
        filter_geolocated_cases(incidents, bounds)
        .filter(col("category").isNotNull())
        .groupBy(*grid_cell(), "category")
        .count()
        .withColumn(
            "incident_count", F.sum("count").over(Window.partitionBy(*CELL_KEYS))
        )
        .filter(col("incident_count") >= min_incidents)
        .select(
            *CELL_KEYS,
            "incident_count",
            "category",
            (col("count") / col("incident_count")).alias("share"),
        )
    )
    return _compute_centroid_distances(
        shares.join(_assign_clusters(shares, num_clusters, seed), CELL_KEYS)
    )


def _assign_clusters(shares: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Assign a `cluster_no` to each cell."""
    categories = shares.select(lit(0).alias("city"), "category").distinct()
    category_indices = scan_in_order(
        categories, ["city"], ["category"], peek="category"
    )
    category_indices = category_indices.select(
        "category", (col("running_count") - 1).alias("place")
    )
    profile = sort_array(collect_list(struct("place", "share")))
    cells = (
        lookup_join(shares, category_indices, ["category"])
        .groupBy(*CELL_KEYS)
        .agg(profile.alias("profile"))
    )
    cells = checkpoint_df(
        cells.repartition(PROFILE_PARTITIONS, *CELL_KEYS).sortWithinPartitions(
            *CELL_KEYS
        )
    )
    num_clusters = min(num_clusters, cells.select("profile").distinct().count())
    if num_clusters < 2:
        return cells.select(*CELL_KEYS, lit(1).alias("cluster_no"))
    vectors = cells.select(
        *CELL_KEYS,
        _to_sparse_vector(col("profile"), category_indices.count()).alias("features"),
    )
    predictions = _fit_kmeans_with_retries(vectors, num_clusters, seed).transform(
        vectors
    )
    return predictions.select(*CELL_KEYS, (col("prediction") + 1).alias("cluster_no"))


def _to_sparse_vector(profile: Column, size: int) -> Column:
    """Convert sorted (index, share) entries to a sparse ML vector, which Spark SQL can only build from JSON."""
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": profile["place"],
        "values": profile["share"],
    }
    vector_json = to_json(
        struct(
            struct(*(value.alias(name) for name, value in fields.items())).alias(
                "vector"
            )
        )
    )
    return from_json(vector_json, build_schema(vector=VectorUDT()))["vector"]


def _fit_kmeans_with_retries(
    vectors: DataFrame, num_clusters: int, seed: int
) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    for attempt in range(MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters, seed=seed + attempt, initSteps=2 + attempt, maxIter=100
        ).fit(vectors)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means left one of {num_clusters} clusters empty in {MAX_FIT_ATTEMPTS} starts; try another seed"
    )


def _compute_centroid_distances(clustered_shares: DataFrame) -> DataFrame:
    """Compute each cell's squared distance to its cluster centroid.

    Uses |x - m|^2 = |m|^2 + sum of x * (x - 2m), so categories absent from a cell need no rows.
    """
    clustered_shares = checkpoint_df(clustered_shares)
    share, mean = col("share"), col("mean")
    cluster_sizes = clustered_shares.groupBy("cluster_no").agg(
        count_distinct(*CELL_KEYS).alias("cells")
    )
    centroids = (
        clustered_shares.groupBy("cluster_no", "category")
        .agg(F.sum(share).alias("share"))
        .join(cluster_sizes, "cluster_no")
        .select("cluster_no", "category", (share / col("cells")).alias("mean"))
        .withColumn(
            "mean_square", F.sum(mean * mean).over(Window.partitionBy("cluster_no"))
        )
    )
    squared_distance = F.max("mean_square") + F.sum(share * (share - 2 * mean))
    return (
        clustered_shares.join(centroids, ["cluster_no", "category"])
        .groupBy(*CELL_KEYS, "incident_count", "cluster_no")
        .agg(greatest(squared_distance, lit(0.0)).alias("squared_distance"))
    )
