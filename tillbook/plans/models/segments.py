"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.analytics.customers import compute_rfm_metrics
from tillbook.plans.models.outputs import RunOutputs
from tillbook.session import run_concurrently
from tillbook.sources.store import Store

_FEATURE_COLUMNS = ("recency_days", "order_count", "total_spend")

# k-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def _assign_clusters(features: DataFrame, num_segments: int) -> DataFrame:
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, tol=1e-2, predictionCol="segment").fit(
            features
        )

    models = run_concurrently(features.sparkSession, _SEEDS, fit).values()
    return min(models, key=lambda model: model.summary.trainingCost).transform(features)


def customer_segments(
    spark: SparkSession,
    shop_dir: str,
    num_segments: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster customers with purchases using k-means on log-scaled, standardised RFM metrics.

    Each segment's size and centroid (in standardised units) are saved to ``output_dir``. If all
    customers have identical features, they form a single segment.
    """
    rfm = compute_rfm_metrics(Store(spark, shop_dir))
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _FEATURE_COLUMNS]
    moments = (F.array(F.avg(value), F.stddev_pop(value)) for value in log_features)
    feature_stats = rfm.agg(*moments).first()
    standardised = (
        F.zeroifnull(F.try_divide(value - mean, F.lit(stddev)))
        for value, (mean, stddev) in zip(log_features, feature_stats)
    )
    features = rfm.withColumn("features", F.array(*standardised))
    has_variance = any(stddev for _, stddev in feature_stats)
    assigned = (
        _assign_clusters(features, num_segments)
        if has_variance
        else features.withColumn("segment", F.lit(0))
    )
    centroid_columns = (
        F.avg(F.col("features")[i]).alias(f"{name}_centre")
        for i, name in enumerate(_FEATURE_COLUMNS)
    )
    centroids = assigned.groupBy("segment").agg(
        F.count("*").alias("size"), *centroid_columns
    )
    RunOutputs(spark, "customer_segments", output_dir).save_table("segments", centroids)
    return assigned.drop("features")
