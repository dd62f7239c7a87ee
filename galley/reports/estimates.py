"""Approximate metrics from mergeable sketches. Only fixed-size sketches are shuffled, never customer ids or amounts."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    floor,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from galley.functions.times import month_start
from galley.operators.skew import frequent_values
from galley.plans.chain_data import open_chain
from galley.sources.warehouse import Warehouse

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
ACTIVE_PERIODS = (1, 7, 30)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_customer_sketches(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Count order rows and build a HyperLogLog sketch of customers for each date and group."""
    # Hash the ids first because the sketch ignores empty strings, which are valid customer ids.
    sketch = hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS)
    return orders.groupBy("order_date", *group_cols).agg(
        count("*").alias("order_rows"), sketch.alias("customers")
    )


def approx_unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly distinct customers per restaurant and chain-wide, using only daily per-restaurant sketches."""
    monthly = sketches.withColumn("order_month", month_start("order_date"))
    restaurant_keys = ("order_month", "restaurant_id")
    chain_keys = ("order_month",)
    groups = monthly.groupingSets([restaurant_keys, chain_keys], *restaurant_keys).agg(
        (grouping("restaurant_id") == 1).alias("is_chain"),
        F.sum("order_rows").alias("order_rows"),
        _estimate_distinct(col("customers")).alias("unique_customers"),
    )
    return groups.select(
        "order_month", "is_chain", "restaurant_id", "order_rows", "unique_customers"
    )


def approx_active_customers(
    sketches: DataFrame, window_days: tuple[int, ...] = ACTIVE_PERIODS
) -> DataFrame:
    """Estimate distinct customers over trailing windows of `window_days` days, ending on each date with orders."""
    age = col("age")
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    active = exploded.groupBy(date_add("order_date", age).alias("order_date")).agg(
        F.sum(when(age == 0, col("order_rows"))).alias("order_rows"),
        *(
            _estimate_distinct(when(age < days, col("customers"))).alias(
                f"active_{days}d"
            )
            for days in window_days
        ),
    )
    return active.dropna(subset="order_rows")


def approx_order_value_quantiles(
    orders: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per restaurant, separately for weekdays and weekends."""
    estimates = percentile_approx(
        "total_amount", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return orders.groupBy("restaurant_id", "is_weekend").agg(
        count("*").alias("order_rows"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_heavy_customers(orders: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find every customer with at least `min_share` of all order rows, using a frequent-items sketch.

    With ten counters per possible heavy hitter, a share is overestimated by at most about a third of `min_share`.
    """
    frequent = frequent_values(
        orders, col("customer_id"), counters=math.ceil(10 / min_share)
    )
    customers = frequent.withColumnRenamed("value", "customer_id")
    return customers.filter(
        col("estimated_rows") >= floor(col("total_rows") * min_share)
    )


def _estimate_distinct(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))


def run_approx_unique_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store a customer sketch per restaurant and day, and estimate monthly distinct customers from that table."""
    table = (warehouse or Warehouse.scratch(spark)).gold.table(
        "daily_customer_sketches"
    )
    table.replace(
        daily_customer_sketches(
            open_chain(spark, data_dir).fact_orders(), "restaurant_id"
        )
    )
    return approx_unique_customers(table.read())


def run_approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the chain's daily, weekly and monthly active customers for each date with orders."""
    return approx_active_customers(
        daily_customer_sketches(open_chain(spark, data_dir).fact_orders())
    )


def run_approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per restaurant."""
    return approx_order_value_quantiles(open_chain(spark, data_dir).fact_orders())


def run_approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that place at least 0.1% of all orders."""
    return approx_heavy_customers(open_chain(spark, data_dir).fact_orders())
