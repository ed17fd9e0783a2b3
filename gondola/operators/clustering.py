"""K-means clustering on a small number of numeric columns."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from gondola.workspace import run_concurrently, stage

RESTARTS = 12


def k_means(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    seed: int = 42,
    restarts: int = RESTARTS,
) -> DataFrame:
    """Add ``cluster_no``, from 0 to k - 1. Identical points share a cluster; ``df`` is read twice.

    Points are deduplicated and weighted by their count. A single run often converges to a poor local optimum,
    so several models are fitted concurrently with different seeds and the one with the lowest cost is used.
    """
    features_df = df.withColumn("_point", array_to_vector(array(*feature_cols)))
    weighted_points = stage(
        df.groupBy(*feature_cols)
        .count()
        .withColumn("_point", array_to_vector(array(*feature_cols)))
    )
    if k == 1 or weighted_points.isEmpty():
        return df.withColumn("cluster_no", lit(0))

    def fit(restart: int) -> KMeansModel:
        estimator = KMeans(
            featuresCol="_point",
            predictionCol="cluster_no",
            weightCol="count",
            k=k,
            maxIter=100,
        )
        # With k initialization steps, every distinct point becomes a centroid if there are at most k of them.
        return estimator.setInitSteps(k).setSeed(seed + restart).fit(weighted_points)

    models = run_concurrently(
        df.sparkSession, *[partial(fit, restart) for restart in range(restarts)]
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("_point")
    )
