"""K-means clustering of users by genre preference."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.arrays import collect_sorted_structs
from reelrank.session import hint_if_small, materialize


def assign_clusters(
    vectors: DataFrame, n_clusters: int = 3, seed: int = 42
) -> DataFrame:
    """Add a k-means cluster `label` to (user_id, vector) rows. Label values are arbitrary."""
    points = materialize(vectors).withColumn(
        "features", array_to_vector(F.col("vector"))
    )
    if points.isEmpty():
        return vectors.withColumn("label", F.lit(0))
    kmeans = KMeans(
        k=n_clusters,
        seed=seed,
        initSteps=3,
        maxIter=60,
        tol=1e-3,
        predictionCol="label",
    )
    return kmeans.fit(points).transform(points).drop("features")


def cluster_profiles(assignments: DataFrame, genre_index: DataFrame) -> DataFrame:
    """Compute each cluster's size and mean genre shares.

    `cluster_id` is 0-based and ordered by each cluster's smallest user id. `genre_index` maps each
    1-based vector position (`place`) to its genre.
    """
    shares = assignments.select(
        "label", "user_id", F.posexplode("vector").alias("index", "share")
    )
    means = shares.groupBy("label", (F.col("index") + 1).alias("place")).agg(
        F.min("user_id").alias("first_user"),
        F.count("*").alias("n_users"),
        F.avg("share").alias("share"),
    )
    clusters = means.join(genre_index, "place").groupBy(
        "label", "first_user", "n_users"
    )
    return clusters.agg(collect_sorted_structs("genre", "share").alias("means")).select(
        (F.row_number().over(Window.orderBy("first_user")) - 1).alias("cluster_id"),
        "label",
        "n_users",
        F.col("means.genre").alias("genres"),
        F.col("means.share").alias("mean_shares"),
    )


def cluster_members(assignments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each user's `cluster_id` and squared Euclidean `distance` to the cluster centroid."""
    squared_diffs = F.zip_with(
        "vector", "mean_shares", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    members = assignments.join(hint_if_small(profiles), "label")
    return members.select("user_id", "cluster_id", distance.alias("distance"))
