"""Order-dependent operators that stay parallel under key skew.

A window partitioned by customer sorts all of the walk-in account's orders in a single task. The operators
here either pre-aggregate each key before the shuffle or range-partition its rows across multiple tasks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from galley.operators.skew import join_dimension
from galley.session import checkpoint, shuffle_partitions

_SLICE = "_slice"
_IS_ROW = "_is_row"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the smallest `order_by` value for each key. Nulls sort lowest."""
    return _pick_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the largest `order_by` value for each key. Nulls sort lowest."""
    return _pick_per_key(df, keys, order_by, max_by)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows with the same key, for use in lags, ranks and running totals.

    Each entry of `sums` becomes the sum of that expression over the preceding rows, 0 for the first row. Each
    entry of `latest` becomes its last preceding non-null value. `order_by` sorts ascending with nulls first; tied
    rows stay in one task, so aggregate duplicates beforehand.

    The rows are split into evenly sized range partitions, which spreads a hot key over many of them. Each
    partition of a key then gets one seed row holding the aggregates of the key's preceding partitions.
    """
    sums, latest = dict(sums or {}), dict(latest or {})

    def build_aggregates(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        totals = {
            name: coalesce(F.sum(name).over(preceding_window), lit(0)) for name in sums
        }
        return totals | {
            name: last(name, ignorenulls=True).over(preceding_window) for name in latest
        }

    num_partitions = shuffle_partitions(df.sparkSession)
    # Range boundaries are sampled, so the partitions must be checkpointed before they are read twice.
    partitioned_df = df.withColumns(sums | latest).repartitionByRange(
        num_partitions, *keys, *order_by
    )
    checkpointed_df = checkpoint(
        partitioned_df.withColumn(_SLICE, spark_partition_id())
    )
    partial_aggs_df = checkpointed_df.groupBy(*keys, _SLICE).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(
            max_by(name, when(isnotnull(name), struct(*order_by))).alias(name)
            for name in latest
        ),
    )
    key_window = Window.partitionBy(*keys).orderBy(_SLICE)
    seed_df = (
        partial_aggs_df.withColumns(
            build_aggregates(key_window) | {"_place": row_number().over(key_window)}
        )
        .filter("_place > 1")
        .drop("_place")
    )
    partition_window = Window.partitionBy(*keys, _SLICE).orderBy(_IS_ROW, *order_by)
    return (
        checkpointed_df.withColumn(_IS_ROW, lit(True))
        .unionByName(seed_df, allowMissingColumns=True)
        .repartitionById(num_partitions, _SLICE)
        .withColumns(build_aggregates(partition_window))
        .filter(_IS_ROW)
        .drop(_SLICE, _IS_ROW)
    )


def join_latest(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """As-of join each left row to the latest right row with the same key at or before its time, or to nulls.

    A null right time precedes every timestamp. Keys must not be null, and the sides must share no other column name.
    """
    return _asof_join(
        left,
        right,
        keys,
        unix_micros(left_time),
        unix_micros(right_time),
        inclusive=True,
    )


def join_next(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """As-of join each left row to the first right row with the same key strictly after its time, or to nulls."""
    return _asof_join(
        left,
        right,
        keys,
        -unix_micros(left_time),
        -unix_micros(right_time),
        inclusive=False,
    )


def cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add `below`, the exact count of smaller values in the group, and the group's `total`. Keys must not be null."""
    histogram = checkpoint(histogram)
    totals_df = histogram.groupBy(*keys).agg(F.sum(count_col).alias("total"))
    return join_dimension(
        with_preceding_aggregates(
            histogram, keys, [value_col], sums={"below": col(count_col)}
        ),
        totals_df,
        keys,
    )


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_fn: Callable,
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in keys))
    deduplicated_df = df.groupBy(*keys).agg(
        agg_fn(payload, struct(*order_by)).alias("_picked")
    )
    return deduplicated_df.select(
        *(name if name in keys else f"_picked.{name}" for name in df.columns)
    )


def _asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: Column,
    right_time: Column,
    inclusive: bool,
) -> DataFrame:
    """Union both sides, sort by time within each key and forward-fill the right rows, avoiding a range join."""
    payload = struct(*(name for name in right.columns if name not in keys))
    tagged_left_df = left.withColumns({"_at": left_time, "_after_ties": lit(inclusive)})
    tagged_right_df = right.select(
        *keys,
        right_time.alias("_at"),
        lit(not inclusive).alias("_after_ties"),
        payload.alias("_match"),
    )
    union_df = tagged_left_df.unionByName(tagged_right_df, allowMissingColumns=True)
    filled_df = with_preceding_aggregates(
        union_df, keys, ["_at", "_after_ties"], latest={"_match": col("_match")}
    )
    return filled_df.filter(col("_after_ties") == inclusive).select(
        *left.columns, "_match.*"
    )
