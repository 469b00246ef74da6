"""K-means clustering on standardized columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, lit

from playmart.functions.aggregates import alias_expressions
from playmart.operators.concurrency import run_concurrently
from playmart.sources.scratch import pin

RESTARTS = 3


def with_clusters(
    df: DataFrame, columns: Sequence[str], num_clusters: int, restarts: int = RESTARTS
) -> DataFrame:
    """Add a zero-based ``cluster`` label. The feature columns must be non-null and are weighted equally.

    K-means can converge to a poor local optimum, so it is fitted with several seeds and the lowest-cost model is used.
    """
    df = pin(df)
    stat_exprs = {
        name: f"array(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
        for name in columns
    }
    row_count, *statistics = df.agg(
        count("*"), *alias_expressions(**stat_exprs)
    ).first()
    if not row_count:
        return df.withColumn("cluster", lit(0))
    standardized_cols = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(columns, statistics)
    ]
    features_df = df.withColumn("features", array_to_vector(array(*standardized_cols)))

    def fit(seed: int):
        return KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=3,
            maxIter=100,
            tol=0.005,
            predictionCol="cluster",
        ).fit(features_df)

    models = run_concurrently(df.sparkSession, fit, range(restarts)).values()
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
