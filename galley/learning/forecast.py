"""Daily revenue forecasting per restaurant."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    median,
    sequence,
    weekday,
    when,
)

from galley.functions.money import cast_to_total, money_sum
from galley.plans.chain_data import open_chain
from galley.schemas import RESTAURANTS
from galley.session import checkpoint

# Default start date for the forecast job.
FORECAST_START = date(2026, 4, 17)

# Orders per weekday at which a restaurant's own weekly seasonality has the same weight as the chain-wide prior.
_SEASONALITY_PRIOR_ORDERS = 200


def forecast_weekday_revenue(
    daily_df: DataFrame, start: date, half_life_days: float = 21
) -> DataFrame:
    """Forecast revenue per restaurant and weekday from the daily `order_rows` and `revenue` before `start`.

    The forecast is the product of level, weekly seasonality and typical order value. The level is an exponentially
    weighted mean of daily order counts since the restaurant opened, and the order value is a median across days, so
    both are robust to a single very large order.
    """
    history_df = daily_df.filter(col("order_date") < start)
    restaurant_stats_df = history_df.groupBy("restaurant_id").agg(
        F.min("order_date").alias("first_day"),
        median(col("revenue") / col("order_rows")).alias("order_value"),
    )
    # Extend the date spine a week past the history, with zero weight, so even a new restaurant has every weekday.
    date_spine_df = restaurant_stats_df.withColumn(
        "order_date", explode(sequence("first_day", lit(start + timedelta(days=6))))
    )
    age = datediff(lit(start), "order_date")
    weight = when(age > 0, F.pow(0.5, age / half_life_days)).otherwise(0)
    order_count = coalesce("order_rows", lit(0))
    calendar_df = date_spine_df.join(
        history_df, ["restaurant_id", "order_date"], "left"
    ).withColumn("weekday", weekday("order_date"))
    weekday_df = calendar_df.groupBy("restaurant_id", "order_value", "weekday").agg(
        count_if(age > 0).alias("days"),
        F.sum(order_count).alias("orders"),
        F.sum(weight).alias("weight"),
        F.sum(weight * order_count).alias("weighted_orders"),
    )
    restaurant_window = Window.partitionBy("restaurant_id")
    weekday_window = Window.partitionBy("weekday")
    weekday_df = weekday_df.withColumn(
        "if_flat",
        col("days")
        * F.sum("orders").over(restaurant_window)
        / F.sum("days").over(restaurant_window),
    )
    chain_seasonality = (F.sum("orders").over(weekday_window) + 1) / (
        F.sum("if_flat").over(weekday_window) + 1
    )
    seasonality = (col("orders") + _SEASONALITY_PRIOR_ORDERS * chain_seasonality) / (
        col("if_flat") + _SEASONALITY_PRIOR_ORDERS
    )
    level = F.sum("weighted_orders").over(restaurant_window) / F.sum(
        col("weight") * col("rhythm")
    ).over(restaurant_window)
    forecast = level * col("rhythm") * col("order_value")
    return weekday_df.withColumn("rhythm", seasonality).select(
        "restaurant_id", "weekday", forecast.alias("forecast_revenue")
    )


def forecast_restaurant_revenue(
    restaurants: DataFrame, orders: DataFrame, start: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast daily revenue per restaurant for `horizon_days` from `start`, alongside any actuals recorded so far."""
    daily_df = checkpoint(
        orders.groupBy("restaurant_id", "order_date").agg(
            count("*").alias("order_rows"), money_sum("total_amount").alias("revenue")
        )
    )
    forecast_dates = explode(
        sequence(lit(start), lit(start + timedelta(days=horizon_days - 1)))
    )
    return (
        restaurants.select("restaurant_id", forecast_dates.alias("order_date"))
        .withColumn("weekday", weekday("order_date"))
        .join(
            forecast_weekday_revenue(daily_df, start),
            ["restaurant_id", "weekday"],
            "left",
        )
        .join(daily_df, ["restaurant_id", "order_date"], "left")
        .select(
            "restaurant_id",
            col("order_date").alias("forecast_date"),
            coalesce("forecast_revenue", lit(0.0)).alias("forecast_revenue"),
            cast_to_total("revenue").alias("actual_revenue"),
        )
    )


def run_forecast_restaurant_revenue(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast each restaurant's daily revenue for the next 14 days."""
    chain_data = open_chain(spark, data_dir)
    return forecast_restaurant_revenue(
        chain_data.read(RESTAURANTS), chain_data.fact_orders(), start
    )
