"""Sales reports by restaurant, time and channel, built from the order fact table.

Every report pre-aggregates the fact table by day or hour, so window sizes are bounded by the date range and the
number of restaurants, regardless of order volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    lag,
    lit,
    posexplode,
    rank,
    row_number,
    sequence,
    sqrt,
    unix_date,
    when,
)

from galley.functions.money import cast_to_total, money_sum, share
from galley.functions.orders import channel
from galley.functions.times import month_start
from galley.operators.ordering import cumulative_counts
from galley.operators.skew import join_dimension
from galley.plans.chain_data import open_chain
from galley.schemas import RESTAURANTS
from galley.session import checkpoint

# Rollup levels from coarsest to finest, and the grouping column added by each level after the first.
_ROLLUP_LEVELS = ("chain", "country", "city", "restaurant")
_LOCATION_COLUMNS = ("country", "city", "restaurant_id")


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Sum revenue per restaurant and date. Dates without orders are omitted."""
    return orders.groupBy("restaurant_id", "order_date").agg(
        money_sum("total_amount").alias("revenue")
    )


def restaurant_sales_trend(orders: DataFrame) -> DataFrame:
    """Return daily, trailing 7-day, same-day-last-week and month-to-date revenue per restaurant, with its daily rank."""
    date_window = Window.partitionBy("restaurant_id").orderBy(unix_date("order_date"))
    month_window = Window.partitionBy(
        "restaurant_id", month_start("order_date")
    ).orderBy("order_date")
    windows = {
        "revenue_7d": date_window.rangeBetween(-6, 0),
        "revenue_week_before": date_window.rangeBetween(-7, -7),
        "month_to_date": month_window,
    }
    return _orders_and_revenue(orders, "restaurant_id", "order_date").select(
        "*",
        *(
            cast_to_total(F.sum("revenue").over(window)).alias(name)
            for name, window in windows.items()
        ),
        rank()
        .over(Window.partitionBy("order_date").orderBy(desc("revenue")))
        .alias("day_rank"),
    )


def sales_rollup(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Aggregate monthly sales per restaurant, with exact subtotals for city, country and chain.

    Distinct counts are not additive, and a plain rollup would shuffle every order once per level and count. Instead,
    each order id and customer id is counted only at its first restaurant within a city, country or the chain,
    which reduces the rollup to sums over a few rows per restaurant.
    """
    stacked_ids = expr(
        "stack(2, true, order_id, total_amount, false, customer_id, NULL) AS (is_order, id, amount)"
    )
    id_locations = (
        orders.select(
            month_start("order_date").alias("order_month"), "restaurant_id", stacked_ids
        )
        .groupBy("order_month", "restaurant_id", "is_order", "id")
        .agg(F.sum("amount").alias("amount"))
        .transform(
            join_dimension, restaurants.select(*_LOCATION_COLUMNS), RESTAURANTS.key
        )
    )
    # Each window partition has at most one row per restaurant.
    id_window = Window.partitionBy("order_month", "is_order", "id").orderBy(
        *_LOCATION_COLUMNS
    )
    first_at_depth = when(row_number().over(id_window) == 1, 0)
    for depth, name in enumerate(_LOCATION_COLUMNS, start=1):
        first_at_depth = first_at_depth.when(
            ~lag(name).over(id_window).eqNullSafe(col(name)), depth
        )
    partial_totals = (
        id_locations.withColumn("first_at_depth", first_at_depth)
        .groupBy("order_month", *_LOCATION_COLUMNS, "is_order", "first_at_depth")
        .agg(count("*").alias("ids"), F.sum("amount").alias("amount"))
        .select("*", posexplode(lit(list(_ROLLUP_LEVELS))).alias("depth", "level"))
    )
    distinct_count = when(col("first_at_depth") <= col("depth"), col("ids"))
    level_keys = (
        when(col("depth") >= depth, col(name)).alias(name)
        for depth, name in enumerate(_LOCATION_COLUMNS, start=1)
    )
    return partial_totals.groupBy("order_month", "level", *level_keys).agg(
        F.sum(when(col("is_order"), distinct_count)).alias("total_orders"),
        F.sum(when(~col("is_order"), distinct_count)).alias("unique_customers"),
        money_sum("amount").alias("revenue"),
    )


def peak_hours(orders: DataFrame) -> DataFrame:
    """Aggregate demand per restaurant, weekday and hour, with each hour's share of the day and a peak-hour flag."""
    weekday_window = Window.partitionBy("restaurant_id", "day_of_week")
    return _orders_and_revenue(
        orders, "restaurant_id", "day_of_week", "order_hour", "is_weekend"
    ).select(
        "*",
        share(col("total_orders"), F.sum("total_orders").over(weekday_window)).alias(
            "day_share"
        ),
        (
            row_number().over(
                weekday_window.orderBy(desc("total_orders"), "order_hour")
            )
            == 1
        ).alias("is_peak"),
    )


def channel_payment_mix(orders: DataFrame) -> DataFrame:
    """Return monthly orders, revenue and exact lower median amount per channel and payment method, with all subtotals."""
    group_columns = ["order_month", "channel", "payment_method"]
    enriched = orders.withColumns(
        {
            "order_month": month_start("order_date"),
            "channel": channel(col("order_type")),
        }
    )
    histogram = enriched.groupBy(*group_columns, "total_amount").count()
    for name in ("channel", "payment_method"):
        histogram = histogram.withColumn(name, explode(array(name, lit("all"))))
    histogram = histogram.groupBy(*group_columns, "total_amount").agg(
        F.sum("count").alias("count")
    )
    at_or_above_median = 2 * (col("below") + col("count")) >= col("total")
    return (
        cumulative_counts(histogram, group_columns, "total_amount", "count")
        .groupBy(*group_columns)
        .agg(
            F.sum("count").alias("order_rows"),
            money_sum(col("total_amount") * col("count")).alias("revenue"),
            F.min(when(at_or_above_median, col("total_amount"))).alias("median_amount"),
        )
    )


def sales_anomalies(
    orders: DataFrame,
    lookback_days: int = 28,
    min_trading_days: int = 7,
    z_threshold: int = 3,
) -> DataFrame:
    """Flag each restaurant's daily revenue against the mean and standard deviation of the previous `lookback_days`.

    Days without orders count as zero. Each trading day is exploded to the dates whose lookback window includes it,
    so no calendar table is needed. The comparison uses whole cents, so a constant series has exactly zero variance.
    """
    daily = checkpoint(daily_revenue(orders))
    cents = (col("revenue") * 100).cast("decimal(18,0)")
    is_prior_day = col("age") > 0
    rolling_sums = (
        daily.withColumn("age", explode(sequence(lit(0), lit(lookback_days))))
        .withColumn("order_date", date_add("order_date", "age"))
        .filter(col("order_date") <= daily.agg(F.max("order_date")).scalar())
        .groupBy("restaurant_id", "order_date")
        .agg(
            money_sum(when(~is_prior_day, col("revenue"))).alias("revenue"),
            count_if(is_prior_day).alias("trading_days"),
            F.sum(when(is_prior_day, cents)).alias("total"),
            F.sum(when(is_prior_day, cents * cents)).alias("squares"),
        )
        .filter(col("trading_days") >= min_trading_days)
    )
    # The difference from the mean is scaled by `lookback_days`, and the variance by its square.
    scaled_diff = cents * lookback_days - col("total")
    scaled_var = col("squares") * lookback_days - col("total") * col("total")
    flag = (
        when(scaled_diff * scaled_diff <= scaled_var * z_threshold**2, "normal")
        .when(scaled_diff > 0, "high")
        .otherwise("low")
    )
    return rolling_sums.select(
        "restaurant_id",
        "order_date",
        "revenue",
        (col("total").cast("double") / (100 * lookback_days)).alias("baseline"),
        (sqrt(scaled_var) / (100 * lookback_days)).alias("deviation"),
        flag.alias("flag"),
    )


def _orders_and_revenue(orders: DataFrame, *group_columns: Column | str) -> DataFrame:
    return orders.groupBy(*group_columns).agg(
        count_distinct("order_id").alias("total_orders"),
        money_sum("total_amount").alias("revenue"),
    )


def run_restaurant_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each restaurant's daily revenue, recent trend and rank in the chain."""
    return restaurant_sales_trend(open_chain(spark, data_dir).fact_orders())


def run_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales by restaurant, city, country and chain."""
    data = open_chain(spark, data_dir)
    return sales_rollup(data.fact_orders(), data.read(RESTAURANTS))


def run_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand by weekday and hour for staff planning."""
    return peak_hours(open_chain(spark, data_dir).fact_orders())


def run_channel_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order volume, revenue and median order value by channel and payment method."""
    return channel_payment_mix(open_chain(spark, data_dir).fact_orders())


def run_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a restaurant's revenue is an outlier relative to the previous four weeks."""
    return sales_anomalies(open_chain(spark, data_dir).fact_orders())
