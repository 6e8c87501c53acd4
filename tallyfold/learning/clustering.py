"""K-means clustering on numeric columns, with restarts to avoid poor local optima."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, lit

from tallyfold.operators.execution import cached, run_concurrently

RESTARTS = 4
MAX_ITERATIONS = 200


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then by lowest sum of squared distances."""
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )


def cluster(df: DataFrame, feature_cols: Sequence[str], num_clusters: int) -> DataFrame:
    """Add a zero-based ``cluster_no`` column.

    If there are at most ``num_clusters`` distinct points, each gets its own cluster.
    """
    feature_array = array(*feature_cols)
    distinct_points = df.select(*feature_cols).distinct().take(num_clusters + 1)
    if len(distinct_points) <= num_clusters:
        centers = lit(sorted(map(list, distinct_points))).cast("array<array<double>>")
        center_index = array_position(centers, feature_array) - 1
        return df.withColumn("cluster_no", center_index.cast("int"))

    features_df = df.withColumn("features", array_to_vector(feature_array))

    def fit_with_seed(seed: int) -> tuple[tuple[int, float], KMeansModel]:
        kmeans = KMeans(
            k=num_clusters, initSteps=num_clusters, maxIter=MAX_ITERATIONS, seed=seed
        )
        model = kmeans.setPredictionCol("cluster_no").fit(features_df)
        return _model_sort_key(model), model

    with cached(features_df):
        results = run_concurrently(df.sparkSession, fit_with_seed, range(RESTARTS))
    _, best_model = min(results, key=lambda result: result[0])
    return best_model.transform(features_df).drop("features")
