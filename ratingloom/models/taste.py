"""Cluster users by their latent factors with k-means."""

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.operators.sampling import SEED
from ratingloom.sources.tables import literal_table

N_GROUPS = 10


def fit_centroids(vectors: DataFrame, k: int = N_GROUPS, seed: int = SEED) -> DataFrame:
    """Fit k-means and return at most `k` rows, each with a `taste_group` and its `centre`."""
    centroids = []
    if not vectors.isEmpty():
        points = vectors.select(array_to_vector("features").alias("features"))
        # The block solver fails when there are fewer than k distinct vectors.
        model = KMeans(k=k, seed=seed, solver="row").fit(points)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    schema = "taste_group int, centre array<double>"
    return literal_table(vectors.sparkSession, enumerate(centroids), schema)


def assign_groups(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each user's nearest `taste_group` and centroid `distance`. Ties go to the lower group."""
    centroids_json = json.dumps([row.centre for row in sorted(centroids.collect())])
    squared_diffs = "zip_with(features, centre, (x, c) -> (x - c) * (x - c))"
    distances = F.expr(
        f"transform(from_json('{centroids_json}', 'array<array<double>>'),"
        f" centre -> sqrt(aggregate({squared_diffs}, 0D, (total, gap) -> total + gap)))"
    )
    return vectors.withColumn("distances", distances).selectExpr(
        "user_id",
        "int(array_position(distances, array_min(distances)) - 1) AS taste_group",
        "array_min(distances) AS distance",
    )


def with_group_sizes(centroids: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add `n_users`, the number of users that `assign_groups` assigned to each centroid."""
    sizes = assignments.groupBy("taste_group").agg(F.count("*").alias("n_users"))
    return centroids.join(sizes, "taste_group", "left").fillna(0, ["n_users"])
