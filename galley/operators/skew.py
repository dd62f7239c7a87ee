"""Data skew mitigation: repartitioning, hot key detection, and salted and broadcast joins."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from galley.session import core_count, estimated_bytes, shuffle_partitions

BROADCAST_LIMIT = 16 * 2**20

# A sketch of this size detects every key that accounts for more than about 1 in 2,000 rows.
_HOT_KEY_COUNTERS = 10_000
# Each salt bucket of a hot key holds 1/8 of an average task's rows, so that buckets spread evenly across tasks.
_SALTS_PER_TASK = 8
# Number of intermediate tasks that merge the scan tasks' sketches before the final merge.
_MERGE_TASKS = 1024
_SALT_COLUMN = "_part"

# Spark gives a scan task at least this much of a file, but JSON parsing benefits from much smaller partitions.
_BYTES_PER_SCAN_TASK = 4 * 2**20
_BYTES_PER_PARSE_TASK = 2**18


def spread(
    rows: DataFrame, unique_key: Sequence[str], size: int | None = None
) -> DataFrame:
    """Repartition before expensive work, but only if the input is so small that its scan would leave most cores idle.

    `size`, in bytes, is required for streaming DataFrames because it cannot be estimated.
    """
    size = estimated_bytes(rows) if size is None else size
    scan_tasks = size // _BYTES_PER_SCAN_TASK + 1
    parse_tasks = min(core_count(rows.sparkSession), size // _BYTES_PER_PARSE_TASK + 1)
    return (
        rows.repartition(parse_tasks, *unique_key)
        if parse_tasks > 2 * scan_tasks
        else rows
    )


def frequent_values(rows: DataFrame, value: Column, counters: int) -> DataFrame:
    """Return up to `counters` rows, each with a frequent `value`, its `estimated_rows` and the exact `total_rows`.

    Each task builds one frequent-items sketch, and only the sketches are shuffled. Estimates never undercount,
    and overcount by less than 3.5 times `total_rows / counters`.
    """
    values_df = rows.select(
        value.alias("value"), (spark_partition_id() % _MERGE_TASKS).alias("merger")
    )
    sketches_df = values_df.groupBy("merger").agg(
        F.count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(value, {counters}) AS sketch"),
    )
    # Spark fails when combining zero sketches. With a grouping key, empty tasks skip the combine.
    merged_df = sketches_df.groupBy(lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {counters}), {counters}) AS top"
        ),
    )
    return merged_df.select(
        inline("top").alias("value", "estimated_rows"), "total_rows"
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int = 1000
) -> dict[int, int]:
    """Map the hash of each key that would overload a task to its number of salt buckets, for `salted_join`."""
    total_buckets = _SALTS_PER_TASK * shuffle_partitions(rows.sparkSession)
    counts_df = frequent_values(rows, _key_hash(keys), _HOT_KEY_COUNTERS)
    hot_df = counts_df.filter(
        col("estimated_rows")
        > greatest(col("total_rows") / total_buckets, lit(min_rows))
    )
    return {
        key: math.ceil(total_buckets * count / total)
        for key, count, total in hot_df.take(_HOT_KEY_COUNTERS)
    }


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Mapping[int, int] | None = None,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Inner, left or semi join to a `lookup` with few rows per key, salting hot keys to spread them across tasks.

    Adaptive query execution cannot split a skewed join whose other side has just been aggregated on the join key,
    and it does not detect skew that only appears in the join output. So the rows of each hot key are distributed
    over several salt buckets, and its lookup rows are replicated to every bucket.

    Detecting hot keys costs an extra scan of `rows`, unless `hot` supplies them from a table that is cheaper to read.
    The salt is a hash of the `deal_by` columns (default: all columns), so aggregate exact duplicates first.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(keys), how)
    key_hash = _key_hash(keys)
    salt_counts = create_map(
        *(lit(number).cast("bigint") for entry in hot.items() for number in entry)
    )
    return _join_with_salt(
        rows,
        lookup,
        keys,
        how,
        when(key_hash.isin(*hot), salt_counts[key_hash]).otherwise(1),
        deal_by,
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_limit: int = BROADCAST_LIMIT,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Join a batch to a stored `lookup` that grows with the data, by broadcast if small, else with `salted_join`."""
    if estimated_bytes(lookup) <= broadcast_limit:
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, deal_by=deal_by)


def broadcast_if_small(
    df: DataFrame, broadcast_limit: int = BROADCAST_LIMIT
) -> DataFrame:
    """Add a broadcast hint to `df` if its estimated size is within `broadcast_limit`."""
    return broadcast(df) if estimated_bytes(df) <= broadcast_limit else df


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_limit: int = BROADCAST_LIMIT,
    parts: int = 64,
) -> DataFrame:
    """Inner or left join a batch or stream to a much smaller dimension table, such as restaurants.

    The dimension is broadcast if it is small enough. Otherwise it is replicated `parts` times and the rows are salted
    across the replicas, so that even the hottest key is spread over that many tasks.
    """
    if estimated_bytes(dimension) <= broadcast_limit:
        return rows.join(broadcast(dimension), list(keys), how)
    return _join_with_salt(rows, dimension, keys, how, lit(parts))


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the join keys as strings, so that both sides match even if their numeric types differ."""
    return xxhash64(*(col(name).cast("string") for name in keys))


def _join_with_salt(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    parts: Column,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    # Use a hash instead of a random salt, so that a retried task sends each row to the same partition.
    salted_df = rows.withColumn(
        _SALT_COLUMN, pmod(xxhash64(*(deal_by or rows.columns)), parts)
    )
    replicated_df = lookup.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0).cast("bigint"), parts - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)
