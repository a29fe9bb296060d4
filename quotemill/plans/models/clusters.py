"""Cluster tickers by return and risk."""

from math import ceil

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, get, lit

from quotemill.operators.bars import compute_clipped_returns
from quotemill.sources.snapshot import Snapshot
from quotemill.workspace import cached, materialize

_FEATURES = ("risk", "mean_return")
_POINTS_PER_TASK = 500_000
_MAX_ITERATIONS = 300
_TOLERANCE = 1e-6
_MAX_FIT_ATTEMPTS = 20


def cluster_symbols(
    returns_df: DataFrame, n_clusters: int = 5, min_days: int = 20
) -> DataFrame:
    """Run k-means on each symbol's standardised risk and mean return; cluster 0 is lowest risk."""
    profiles_df = materialize(
        returns_df.groupBy("symbol")
        .agg(
            expr("count(*) AS n_days"),
            expr("avg(day_return) AS mean_return"),
            expr("stddev_pop(day_return) AS risk"),
        )
        .filter(f"n_days >= {min_days}")
        .drop("n_days"),
        "profiles",
    )
    n_symbols, n_distinct, *feature_stats = profiles_df.selectExpr(
        "count(*)",
        f"count(DISTINCT {', '.join(_FEATURES)})",
        *(f"array(avg({name}), stddev_pop({name}))" for name in _FEATURES),
    ).first()
    if n_distinct < 2:
        return profiles_df.withColumn("cluster", lit(0))

    scaled_features = (
        (col(name) - mean) * (1 / stddev if stddev else 0)
        for name, (mean, stddev) in zip(_FEATURES, feature_stats)
    )
    features_df = profiles_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = _fit_kmeans(features_df, n_symbols, min(n_clusters, n_distinct))
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    rank_by_risk = lit([sorted(centroids).index(centroid) for centroid in centroids])
    cluster = get(rank_by_risk, "prediction").alias("cluster")
    return model.transform(features_df).select(*profiles_df.columns, cluster)


def _fit_kmeans(features_df: DataFrame, n_points: int, k: int) -> KMeansModel:
    """Fit k-means, retrying with new seeds until the model has `k` non-empty clusters.

    Initialisation samples each partition, so the data is partitioned and sorted deterministically
    to make results reproducible.
    """
    partitioned_df = features_df.repartition(
        ceil(n_points / _POINTS_PER_TASK), "symbol"
    )
    with cached(
        partitioned_df.sortWithinPartitions("symbol").select("features")
    ) as train_df:
        for attempt in range(_MAX_FIT_ATTEMPTS):
            init_params = {"seed": attempt, "initSteps": 2 + attempt}
            model = KMeans(
                k=k, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE, **init_params
            ).fit(train_df)
            if sum(size > 0 for size in model.summary.clusterSizes) == k:
                return model
    raise RuntimeError(f"No seed gave {k} non-empty clusters")


def symbol_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 5
) -> DataFrame:
    """Cluster tickers by mean return and risk using k-means, numbered by ascending risk."""
    return cluster_symbols(
        compute_clipped_returns(Snapshot(spark, data_dir).quotes()), n_clusters
    )
