"""Streaming aggregations per restaurant, city, kitchen and customer.

Orders can reach the topic days late and must still be counted, so these aggregations use no watermark. Each
micro-batch updates the state of the affected groups, and only those rows are written.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    lit,
    nullifzero,
    struct,
    unix_date,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from galley.functions.loyalty import BASE_TIER, loyalty_tier, vip_flag
from galley.functions.money import money_sum
from galley.functions.times import HOUR, micros_between, period_start
from galley.operators.messages import decode_order_events
from galley.operators.skew import join_dimension
from galley.plans.bronze import stream_snapshot
from galley.plans.chain_data import ChainData
from galley.plans.facts import fact_order_items, fact_orders
from galley.schemas import HISTORICAL_ORDERS, RESTAURANTS
from galley.session import checkpoint, empty_like
from galley.sources.interfaces import Topic
from galley.sources.sinks import (
    KeyedTable,
    append_stream,
    run_available_now,
    collect_distinct_days,
    foreach_batch,
    upsert_stream,
)
from galley.sources.warehouse import Layer, Warehouse
from galley.streaming.orders import live_orders

LATE_AFTER_HOURS = 2

_DAILY_SALES_KEY = ["restaurant_id", "order_date"]


def daily_sales_table(gold: Layer) -> KeyedTable:
    """Return the target table for `stream_restaurant_daily_sales`."""
    return KeyedTable(
        gold,
        "restaurant_daily_sales",
        _DAILY_SALES_KEY,
        days=array(unix_date("order_date")),
    )


def stream_restaurant_daily_sales(
    orders: DataFrame, target: KeyedTable
) -> DataStreamWriter:
    """Maintain exact distinct order and customer counts, revenue and last order time per restaurant and date.

    Structured Streaming does not support exact distinct counts, and collecting ids into a set would make one key's
    state grow with the busiest restaurant. Instead, each id gets its own small group per day, and each batch adds
    the number of newly seen ids to the stored counts.
    """
    daily_groups = _aggregate_daily_members(orders)
    target.prepare(_aggregate_daily_totals(empty_like(daily_groups)))
    count_columns = ("total_orders", "unique_customers")

    def upsert_totals(updated_groups: DataFrame, batch_id: int) -> None:
        updates = checkpoint(_aggregate_daily_totals(updated_groups))
        stored_counts = target.read(
            batch_id, collect_distinct_days(updates, target.days)
        ).select(*_DAILY_SALES_KEY, struct(*count_columns).alias("stored"))
        running_counts = {
            name: col(name) + coalesce(f"stored.{name}", lit(0))
            for name in count_columns
        }
        target.upsert(
            updates.join(stored_counts, _DAILY_SALES_KEY, "left")
            .withColumns(running_counts)
            .drop("stored"),
            batch_id,
        )

    return foreach_batch(daily_groups, target.rows, upsert_totals).outputMode("update")


def _aggregate_daily_members(orders: DataFrame) -> DataFrame:
    """Aggregate each restaurant and date into one group per order id, one per customer id and one for amounts."""
    stack_expr = expr("""stack(3,
            'order', order_id, NULL, NULL,
            'customer', customer_id, NULL, NULL,
            'amounts', NULL, total_amount, order_timestamp
        ) AS (kind, id, amount, placed_at)""")
    # The batch timestamp is stored in the checkpoint, so a replayed batch marks the same groups as new.
    unpivoted = orders.select(
        *_DAILY_SALES_KEY, stack_expr, current_timestamp().alias("batch_time")
    )
    return unpivoted.groupBy(*_DAILY_SALES_KEY, "kind", "id").agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        F.sum("amount").alias("amount"),
        F.max("placed_at").alias("placed_at"),
    )


def _aggregate_daily_totals(daily_groups: DataFrame) -> DataFrame:
    return daily_groups.groupBy(*_DAILY_SALES_KEY).agg(
        expr("count_if(is_new AND kind = 'order') AS total_orders"),
        expr("count_if(is_new AND kind = 'customer') AS unique_customers"),
        money_sum("amount").alias("total_revenue"),
        F.max("placed_at").alias("last_order_at"),
    )


def is_late(hours: int = LATE_AFTER_HOURS) -> Column:
    """Return whether a live order was enqueued more than `hours` hours after it was placed."""
    return micros_between("order_timestamp", "enqueued_at") > hours * HOUR


def hourly_city_sales(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Aggregate row counts and revenue per city and hour, separately for on-time and late orders."""
    arrived_late = is_late()
    amount = col("total_amount")
    cities = restaurants.select("restaurant_id", "city")
    orders_with_city = join_dimension(orders, cities, RESTAURANTS.key, "left").fillna(
        {"city": "unknown"}
    )
    return orders_with_city.groupBy(
        "city", period_start("order_timestamp", HOUR).alias("hour_start")
    ).agg(
        count_if(~arrived_late).alias("order_rows"),
        money_sum(when(~arrived_late, amount)).alias("revenue"),
        count_if(arrived_late).alias("late_rows"),
        money_sum(when(arrived_late, amount)).alias("late_revenue"),
    )


def kitchen_load(
    order_items: DataFrame,
    window_duration: str = "30 minutes",
    slide_duration: str = "10 minutes",
) -> DataFrame:
    """Aggregate line items, portions and main course portions per restaurant over sliding windows."""
    window_totals = order_items.groupBy(
        "restaurant_id", window("order_timestamp", window_duration, slide_duration)
    ).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("portions"),
        F.sum(
            when(col("item_category") == "Main Course", col("quantity")).otherwise(0)
        ).alias("main_portions"),
    )
    return window_totals.selectExpr(
        "restaurant_id",
        "window.start AS period_start",
        "line_count",
        "portions",
        "main_portions",
    )


def loyalty_status(historical_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each customer's spend and loyalty tier before and after their live orders.

    Only customers with a live order are returned. Both inputs must be order fact rows.
    """
    all_orders = historical_orders.selectExpr(
        "customer_id", "total_amount", "false AS is_live"
    ).union(orders.selectExpr("customer_id", "total_amount", "true"))
    totals = all_orders.groupBy("customer_id").agg(
        money_sum(when(~col("is_live"), col("total_amount"))).alias("history_spend"),
        money_sum("total_amount").alias("lifetime_spend"),
        bool_or("is_live").alias("is_live"),
    )
    history_spend = nullifzero("history_spend")
    lifetime_spend = col("lifetime_spend")
    return totals.filter("is_live").select(
        "customer_id",
        "history_spend",
        "lifetime_spend",
        loyalty_tier(history_spend).alias("history_tier"),
        loyalty_tier(lifetime_spend).alias("loyalty_tier"),
        (
            loyalty_tier(lifetime_spend)
            != coalesce(loyalty_tier(history_spend), lit(BASE_TIER))
        ).alias("upgraded"),
        (vip_flag(lifetime_spend) & ~vip_flag(history_spend)).alias("new_vip"),
    )


def run_stream_restaurant_daily_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Update each restaurant's daily order count, customer count and revenue, including all late-arriving orders."""
    target = daily_sales_table((warehouse or Warehouse.scratch(spark)).gold)
    run_available_now(
        stream_restaurant_daily_sales(
            live_orders(ChainData(spark, data_dir).messages(topic)), target
        )
    )
    return target.read()


def run_stream_hourly_city_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Upsert hourly live sales per city, and append late orders to the `late_orders` table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    target = KeyedTable(warehouse.gold, "hourly_city_sales", ["city", "hour_start"])
    data = ChainData(spark, data_dir)
    orders = live_orders(data.messages(topic))
    run_available_now(
        upsert_stream(hourly_city_sales(orders, data.read(RESTAURANTS)), target),
        append_stream(
            orders.filter(is_late()),
            warehouse.silver.table("late_orders"),
            origin="topic",
        ),
    )
    return target.read()


def run_stream_kitchen_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Compute the portions that each kitchen must prepare over 30-minute sliding windows."""
    target = KeyedTable(
        (warehouse or Warehouse.scratch(spark)).gold,
        "kitchen_load",
        ["restaurant_id", "period_start"],
    )
    order_items = fact_order_items(
        decode_order_events(ChainData(spark, data_dir).messages(topic))
    )
    run_available_now(upsert_stream(kitchen_load(order_items), target))
    return target.read()


def run_stream_loyalty_status(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Accumulate each customer's spend across historical and live orders, and flag loyalty tier upgrades."""
    warehouse = warehouse or Warehouse.scratch(spark)
    target = KeyedTable(warehouse.gold, "loyalty_status", ["customer_id"])
    data = ChainData(spark, data_dir)
    # Load historical orders in a single batch, because a partially loaded history would report false upgrades.
    historical_orders = fact_orders(
        stream_snapshot(data, HISTORICAL_ORDERS, warehouse, files_per_batch=None)
    )
    run_available_now(
        upsert_stream(
            loyalty_status(historical_orders, live_orders(data.messages(topic))), target
        )
    )
    return target.read()
