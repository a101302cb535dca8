"""Customer segmentation with k-means on recency, frequency and monetary (RFM) metrics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.customers import compute_rfm_metrics
from tillhouse.plans.gold import Star
from tillhouse.session import run_concurrently

RFM_COLUMNS = ("recencia_dias", "pedidos", "ventas")
MAX_ITERATIONS = 50
# K-means converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005


def customer_clusters(
    star: Star, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return the RFM metrics and zero-based cluster label of each customer with purchases.

    Features are log-transformed and standardised, so that no single feature or large account
    dominates the distances. K-means can converge to a poor local optimum, so the lowest-cost
    model from `num_runs` seeded runs is used.
    """
    rfm = compute_rfm_metrics(star)
    log_features = [F.log1p(column) for column in RFM_COLUMNS]
    customer_count, *stats = rfm.agg(
        F.count("*"), *(F.struct(F.avg(x), F.stddev_pop(x)) for x in log_features)
    ).first()
    if not customer_count:
        return rfm.withColumn("grupo", F.lit(0))
    standardised = [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_features, stats)
    ]
    features_df = rfm.withColumn("features", array_to_vector(F.array(*standardised)))

    def fit(seed: int):
        return KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            predictionCol="grupo",
        ).fit(features_df)

    best_model = min(
        run_concurrently(rfm.sparkSession, fit, range(num_runs)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")
