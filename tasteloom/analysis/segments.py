"""Segmentation by k-means clustering of a model's latent factor vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, get, lit, when

from tasteloom.functions.vectors import squared_distance
from tasteloom.limits import Limits
from tasteloom.operators.splits import DEFAULT_SEED
from tasteloom.operators.vector_table import VectorTable
from tasteloom.session import materialize, create_small_df

# Upper bound only: Spark stops once the centroids converge, well before this limit.
_MAX_ITERATIONS = 1000


def cluster_vectors(
    vectors: VectorTable, n_clusters: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each ``id`` with its ``cluster_id`` and ``sq_distance`` to the cluster centroid.

    Clusters are numbered in order of their minimum id and are never empty. Fewer than
    ``n_clusters`` are returned only if there are not enough distinct vectors.
    """
    spark = vectors.rows.sparkSession
    if vectors.rows.isEmpty():
        return create_small_df(
            spark, [], f"id {vectors.id_type}, cluster_id int, sq_distance double"
        )
    repartitioned = vectors.rows.repartition(
        Limits.of(spark).tasks_for(vectors.max_rows), "id"
    )
    points = materialize(repartitioned.sortWithinPartitions("id")).withColumn(
        "point", array_to_vector("features")
    )
    kmeans = KMeans(
        featuresCol="point",
        predictionCol="label",
        k=n_clusters,
        maxIter=_MAX_ITERATIONS,
        seed=seed,
    )
    assignments = kmeans.fit(points).transform(points).drop("point")

    clusters = _summarize_clusters(assignments, vectors.rank)
    while len(clusters) < n_clusters and (centroid := _find_new_centroid(assignments)):
        label = max(cluster.label for cluster in clusters) + 1
        reassigned = when(col("features") == lit(centroid), label).otherwise(
            col("label")
        )
        assignments = assignments.withColumn("label", reassigned)
        clusters = _summarize_clusters(assignments, vectors.rank)

    centroid_rows = [
        (cluster.label, index, cluster.mean) for index, cluster in enumerate(clusters)
    ]
    centroids = create_small_df(
        spark, centroid_rows, "label int, cluster_id int, mean array<double>"
    )
    return assignments.join(broadcast(centroids), "label").select(
        "id", "cluster_id", squared_distance("features", "mean").alias("sq_distance")
    )


def _summarize_clusters(assignments: DataFrame, rank: int) -> list[Row]:
    """Collect each cluster's label and centroid, sorted by minimum member id."""
    mean = array(*(avg(get("features", dim)) for dim in range(rank)))
    clusters = assignments.groupBy("label").agg(
        F.min("id").alias("lowest_id"), mean.alias("mean")
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster.lowest_id)


def _find_new_centroid(assignments: DataFrame) -> list[float] | None:
    """Return a vector that can seed a new cluster without emptying its current one, or None."""
    bounds = assignments.groupBy("label").agg(
        F.min("features").alias("low"), F.max("features").alias("high")
    )
    return bounds.filter(col("low") != col("high")).agg(F.max("high")).first()[0]
