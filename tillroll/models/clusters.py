"""K-means customer clustering, as an alternative to the fixed quartile segments.

K-means scans its input dozens of times. Customers with identical measures are aggregated into one weighted point,
which is equivalent to fitting on all of them, so the full customer data is scanned only a few times.
"""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.rfm import MEASURES
from tillroll.session import run_concurrently
from tillroll.sources.workspace import materialize

# A run has converged when no centroid moves more than this many standard deviations in an iteration. Runs that have
# not converged within the iteration limit are discarded.
TOLERANCE = 2e-3
MAX_STEPS = 300

# K-means can converge to a poor local optimum, so keep the best of several initializations.
STARTS = 4
MAX_ATTEMPTS = 5


def rfm_clusters(base: DataFrame, num_clusters: int = 4, seed: int = 1) -> DataFrame:
    """Assign a `cluster` to each `rfm_base` customer with non-null spend, numbered from 1 by ascending mean spend.

    Frequency and spend are long-tailed, so they are log-transformed; all three measures are then standardized. Fewer
    than `num_clusters` clusters are returned only if there are fewer distinct combinations of measures.
    """
    customers = materialize(
        base.where(F.col("monetary").isNotNull()), "customer-measures"
    )
    features = [
        F.col("recency_days"),
        F.log("frequency"),
        F.log(F.greatest("monetary", F.lit(0.0)) + 0.01),
    ]
    feature_stats = customers.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]

    points = _weighted_points(customers, scaled_features)
    num_clusters = min(num_clusters, points.count())
    if num_clusters < 2:
        return customers.withColumn("cluster", F.lit(1))
    for attempt in range(MAX_ATTEMPTS):
        model = _fit_best_kmeans(points, num_clusters, seed + attempt * STARTS)
        if model is None:
            continue
        predictions = model.transform(
            customers.withColumn("features", array_to_vector(F.array(*scaled_features)))
        )
        clusters_by_spend = sorted(
            predictions.groupBy("prediction").agg(F.avg("monetary")).collect(),
            key=lambda row: row[::-1],
        )
        if len(clusters_by_spend) == num_clusters:
            cluster_id = F.array_position(
                F.lit([row.prediction for row in clusters_by_spend]),
                F.col("prediction"),
            )
            return predictions.select(
                *customers.columns, cluster_id.cast("int").alias("cluster")
            )
    raise RuntimeError(
        f"k-means did not settle, or left a cluster empty, in each of {MAX_ATTEMPTS} attempts"
    )


def _weighted_points(customers: DataFrame, features: list[Column]) -> DataFrame:
    # Sort so that the same seed produces the same clusters regardless of input partitioning.
    weighted_measures = (
        customers.groupBy(*MEASURES)
        .agg(F.count("*").alias("weight"))
        .orderBy(*MEASURES)
    )
    return materialize(
        weighted_measures.select(
            array_to_vector(F.array(*features)).alias("features"), "weight"
        ),
        "cluster-points",
    )


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, first_seed: int
) -> KMeansModel | None:
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            weightCol="weight",
            tol=TOLERANCE,
            maxIter=MAX_STEPS,
            seed=seed,
        ).fit(points)

    models = run_concurrently(
        points.sparkSession, fit, range(first_seed, first_seed + STARTS)
    )
    converged_models = [model for model in models if model.summary.numIter < MAX_STEPS]
    return min(
        converged_models, key=lambda model: model.summary.trainingCost, default=None
    )
