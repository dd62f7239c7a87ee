"""K-means clustering helpers shared by the other models."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, from_json, lit, struct, to_json
from pyspark.sql.types import ArrayType

from galley.session import checkpoint, run_concurrently


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column. `indices` must be in ascending order.

    Spark has no built-in function for this, but it can parse the vector's storage format from JSON within the JVM.
    """
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_struct = struct(*(value.alias(name) for name, value in fields.items()))
    return from_json(to_json(array(vector_struct)), ArrayType(VectorUDT()))[0]


def assign_clusters(
    df: DataFrame,
    name: str,
    features: Column,
    k: int,
    num_inits: int = 1,
    **stopping_params: float
) -> DataFrame:
    """Cluster rows by `features` into at most `k` clusters and add the id as column `name`. `df` must not be empty.

    Uses the lowest-cost model of `num_inits` seeded fits. `stopping_params` may set `maxIter` and `tol` for each fit.
    """
    features_df = checkpoint(df.withColumn("features", features))
    # Spark's block solver fails when there are fewer distinct points than clusters.
    estimators = (
        KMeans(k=k, seed=seed, solver="row", predictionCol=name, **stopping_params)
        for seed in range(num_inits)
    )
    models = run_concurrently(
        df.sparkSession,
        (partial(estimator.fit, features_df) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
