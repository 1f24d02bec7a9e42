"""Cluster series by their seasonal sales profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, month

from tillcast.functions.aggregates import mean_amount
from tillcast.functions.model_form import array_sum
from tillcast.operators.diagnostics import MIN_SEASONAL_MONTHS
from tillcast.operators.keyed import Keys
from tillcast.sources.scratch import materialise

_SEEDS = range(10)
# Amounts have four decimals, so a sum of their means this close to zero is floating-point error.
_EPSILON = 1e-9


def seasonal_profiles(series: DataFrame, keys: Keys) -> DataFrame:
    """Compute each calendar month's share of a series' average year, starting with January.

    Only series with at least 24 months of positive sales are included.
    """
    monthly_means = series.groupBy(*keys, month("ds").alias("month")).agg(
        mean_amount("y").alias("mean"), expr("count_if(y > 0) AS selling")
    )
    raw_profiles = monthly_means.groupBy(*keys).agg(
        expr("sort_array(collect_list(struct(month, mean))).mean AS means"),
        F.sum("selling").alias("selling"),
    )
    return (
        raw_profiles.withColumn("whole", expr(array_sum("means")))
        .filter((col("selling") >= MIN_SEASONAL_MONTHS) & (col("whole") > _EPSILON))
        .select(*keys, expr("transform(means, mean -> mean / whole) AS profile"))
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add a ``cluster_id`` from k-means, numbered from 1 in order of the clusters' peak months.

    No cluster is empty. ``n_clusters`` is reduced only if there are fewer distinct profiles.
    """
    profiles = materialise(profiles, "profiles")
    n_clusters = len(profiles.select("profile").distinct().take(n_clusters))
    if n_clusters < 2:
        return profiles.withColumn("cluster_id", lit(1))
    features = profiles.withColumn("features", array_to_vector("profile"))
    model = _fit_without_empty_clusters(features, n_clusters)
    sort_keys = [(centroid.argmax(), *centroid) for centroid in model.clusterCenters()]
    ids = [sorted(sort_keys).index(sort_key) + 1 for sort_key in sort_keys]
    cluster_id = get(lit(ids), col("prediction")).alias("cluster_id")
    return model.transform(features).select(*profiles.columns, cluster_id)


def _fit_without_empty_clusters(features: DataFrame, n_clusters: int) -> KMeansModel:
    for seed in _SEEDS:
        model = KMeans(
            k=n_clusters, seed=seed, initSteps=2 + seed, maxIter=200, tol=1e-5
        ).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model
    raise RuntimeError(
        f"k-means left one of {n_clusters} clusters empty from every start"
    )
