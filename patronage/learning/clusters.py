"""K-means segmentation on frequency, inactivity and spend, as an alternative to median splits."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.runtime import run_concurrently

CLUSTER_FEATURES = {
    "z_frequency": "log1p(frequency)",
    "z_silence": "t_days - recency",
    "z_monetary": "ln(monetary)",
}
RESTARTS = 4
CENTRE_TOLERANCE = 0.005
MAX_ITERATIONS = 200


def standardise(materialised_df: DataFrame) -> DataFrame:
    """Return each customer's ``CLUSTER_FEATURES`` as z-scores, using 0 for constant features."""
    moments = materialised_df.selectExpr(
        *(
            f"struct(avg({feature}), if(min({feature}) < max({feature}), stddev_pop({feature}), 0))"
            for feature in CLUSTER_FEATURES.values()
        )
    ).first()
    z_scores = (
        ((F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)).alias(name)
        for (name, feature), (mean, stddev) in zip(
            CLUSTER_FEATURES.items(), moments, strict=True
        )
    )
    return materialised_df.select("customer_id", *z_scores)


def fit_centroids(features_df: DataFrame, num_clusters: int = 4) -> list[list[float]]:
    """Return the lowest-cost centroids of several k-means runs, to avoid a poor local optimum."""
    if features_df.isEmpty():
        return []
    vectors_df = features_df.select(
        array_to_vector(F.array(*CLUSTER_FEATURES)).alias("features")
    )

    def fit_with_seed(seed: int) -> KMeansModel:
        # Unlike the block solver, the row solver handles fewer distinct points than centroids.
        kmeans = KMeans(
            k=num_clusters, tol=CENTRE_TOLERANCE, maxIter=MAX_ITERATIONS, solver="row"
        )
        return kmeans.setSeed(seed).fit(vectors_df)

    models = run_concurrently(
        features_df.sparkSession,
        [partial(fit_with_seed, seed) for seed in range(RESTARTS)],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), reverse=True
    )


def with_cluster(features_df: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the nearest centroid's 1-based ``cluster_no`` and the Euclidean ``distance`` to it."""
    distances = [
        F.sqrt(
            sum(
                (F.col(name) - coord) ** 2
                for name, coord in zip(CLUSTER_FEATURES, centroid, strict=True)
            )
        )
        for centroid in centroids
    ]
    min_distance = F.array_min("distances")
    return features_df.withColumn(
        "distances", F.array(distances).cast("array<double>")
    ).select(
        *features_df.columns,
        F.array_position("distances", min_distance).cast("int").alias("cluster_no"),
        min_distance.alias("distance"),
    )


def cluster_profile(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's customer count and centroid."""
    feature_means = (F.avg(name).alias(name) for name in CLUSTER_FEATURES)
    profile_df = clustered_df.groupBy("cluster_no").agg(
        F.count("*").alias("customers"), *feature_means
    )
    return profile_df.orderBy("cluster_no")
