"""Corpus sampling and filtering helpers that minimise how much text is shuffled."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    row_number,
    struct,
    xxhash64,
)

from galley.operators.ordering import first_per_key
from galley.operators.skew import broadcast_if_small, join_lookup
from galley.session import materialize


def bounded_sample(
    df: DataFrame, id_col: str, limit: int, per: str | None = None
) -> DataFrame:
    """Return one row for each of the `limit` ids with the lowest hashes, overall or for each non-null value of `per`.

    The sample does not depend on partitioning. It is chosen from the ids alone, so only sampled rows are shuffled.
    """
    stratum = col(per) if per else lit(True)
    hashed_df = df.select(
        stratum.alias("stratum"),
        xxhash64(id_col).alias("draw"),
        struct("*").alias("row"),
    )
    hashes = hashed_df.drop("row")
    stratum_sizes = materialize(
        hashes.groupBy("stratum").agg(approx_count_distinct("draw").alias("size"))
    )
    # Hashes are uniformly distributed, so ranks can be estimated and only likely candidates need sorting.
    expected_rank = (col("draw") / 2.0**64 + 0.5) * col("size")
    candidates = (
        join_lookup(hashes, stratum_sizes, ["stratum"])
        .filter(expected_rank <= 2 * limit + 100)
        .distinct()
    )
    ranked = candidates.withColumn(
        "rank", row_number().over(Window.partitionBy("stratum").orderBy("draw"))
    )
    cutoffs = materialize(
        ranked.filter(col("rank") <= limit)
        .groupBy("stratum")
        .agg(F.max("draw").alias("cutoff"))
    )
    sample = join_lookup(hashed_df, cutoffs, ["stratum"]).filter("draw <= cutoff")
    return first_per_key(sample, ["stratum", "draw"], ["row"]).select("row.*")


def row_key(id_col: str, text_col: str) -> Column:
    """Build a compact key that sorts by id and uses a text hash to distinguish documents with null or duplicate ids."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def semi_join_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose `key` is in `keys_df`, a materialized single-column DataFrame."""
    return _join_keys(df, key, keys_df, "left_semi")


def anti_join_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose `key` is not in `keys_df`, a materialized single-column DataFrame."""
    return _join_keys(df, key, keys_df, "left_anti")


def _join_keys(df: DataFrame, key: Column, keys_df: DataFrame, how: str) -> DataFrame:
    """Join on `key`, broadcasting `keys_df` if small to avoid a shuffle. Otherwise, AQE splits skewed keys."""
    keyed_df = df.select(key.alias("key"), struct("*").alias("row"))
    return keyed_df.join(broadcast_if_small(keys_df.toDF("key")), "key", how).select(
        "row.*"
    )
