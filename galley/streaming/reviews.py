"""Streaming jobs that join reviews to live orders and raise complaint alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, count_if, explode
from pyspark.sql.streaming import DataStreamWriter

from galley.functions.reviews import REVIEW_PERIOD_HOURS, has_issue
from galley.functions.times import (
    HOUR,
    SECOND,
    day_index_range,
    micros_between,
    period_index,
    utc_date,
    week_start,
    floor_periods,
)
from galley.operators.skew import salted_join
from galley.plans.bronze import stream_snapshot
from galley.plans.chain_data import ChainData
from galley.plans.facts import filter_valid_reviews
from galley.plans.silver import analyze_new_reviews
from galley.schemas import ORDER_EVENTS, REVIEWS
from galley.session import checkpoint, create_literal_df
from galley.sources.interfaces import Topic
from galley.sources.sinks import (
    BATCH_ID,
    KeyedTable,
    run_available_now,
    collect_distinct_days,
    foreach_batch,
    earlier_rows,
    create_batch_table,
    upsert_stream,
    write_batch,
)
from galley.sources.warehouse import Table, Warehouse
from galley.streaming.orders import live_orders

_REVIEW_COLUMNS = ("review_id", "order_id", "rating", "review_timestamp")
_ORDER_COLUMNS = (
    *ORDER_EVENTS.key,
    "order_id",
    "restaurant_id",
    "total_amount",
    "order_timestamp",
)
_REVIEWED_ORDER_SCHEMA = """review_id string, partition_id bigint, message_offset bigint, order_id string, restaurant_id string,
    total_amount decimal(10,2), rating int, wait_seconds bigint"""


def reviewed_orders(
    reviews: DataFrame, orders: DataFrame, within_hours: int = REVIEW_PERIOD_HOURS
) -> DataFrame:
    """Join each review to every message for its order with an order timestamp up to `within_hours` earlier.

    Timestamps are bucketed into periods of that length, so a review is only compared with orders in the same or
    the previous period.
    """
    period_micros = within_hours * HOUR
    review_period = period_index("review_timestamp", period_micros)
    bucketed_reviews = reviews.select(
        *_REVIEW_COLUMNS,
        explode(array(review_period, review_period - 1)).alias("period")
    )
    bucketed_orders = orders.select(
        *_ORDER_COLUMNS, period_index("order_timestamp", period_micros).alias("period")
    )
    wait_micros = micros_between("order_timestamp", "review_timestamp")
    joined = salted_join(
        bucketed_orders, bucketed_reviews, ["order_id", "period"]
    ).filter(wait_micros.between(0, period_micros))
    wait_seconds = floor_periods(wait_micros, SECOND).alias("wait_seconds")
    return joined.select(
        "review_id",
        *ORDER_EVENTS.key,
        "order_id",
        "restaurant_id",
        "total_amount",
        "rating",
        wait_seconds
    )


def stream_reviewed_orders(
    reviews: DataFrame,
    orders: DataFrame,
    target: Table,
    staging_table: Table,
    within_hours: int = REVIEW_PERIOD_HOURS,
) -> DataStreamWriter:
    """Append each `reviewed_orders` match once, in the micro-batch in which its second side arrives.

    Either side can arrive first, with an unbounded delay. A stream-stream join would need unbounded state and
    could not salt a hot order id. Instead, both sides are stored in `staging_table`, and each batch reads only
    the days that its rows can match.
    """
    period_micros = within_hours * HOUR
    reviews = reviews.select(*_REVIEW_COLUMNS).dropna(
        subset=["order_id", "review_timestamp"]
    )
    events = reviews.unionByName(
        orders.select(*_ORDER_COLUMNS), allowMissingColumns=True
    )
    event_time = coalesce("review_timestamp", "order_timestamp")
    create_batch_table(
        target, create_literal_df(target.spark, [], _REVIEWED_ORDER_SCHEMA)
    )

    def split_reviews_and_orders(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return df.dropna(subset="review_timestamp"), df.dropna(subset="order_timestamp")

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = checkpoint(batch_df)
        write_batch(
            staging_table, new_events, batch_id, day_index_range(event_time, event_time)
        )
        new_reviews, new_orders = split_reviews_and_orders(new_events)
        if batch_id == 0:
            matches = reviewed_orders(new_reviews, new_orders, within_hours)
        else:
            lookback_days = collect_distinct_days(
                new_reviews,
                day_index_range(event_time, event_time, before=period_micros),
            )
            lookahead_days = collect_distinct_days(
                new_orders, day_index_range(event_time, event_time, after=period_micros)
            )
            _, staged_orders = split_reviews_and_orders(
                earlier_rows(staging_table, batch_id, lookback_days)
            )
            staged_reviews, _ = split_reviews_and_orders(
                earlier_rows(staging_table, batch_id, lookahead_days)
            )
            matches = reviewed_orders(
                new_reviews, new_orders.union(staged_orders), within_hours
            )
            matches = matches.union(
                reviewed_orders(staged_reviews, new_orders, within_hours)
            )
        write_batch(target, matches, batch_id)

    return foreach_batch(events, target, join_batch)


def complaint_alerts(
    reviews: DataFrame, min_complaints: int = 3, min_complaint_rate: float = 0.5
) -> DataFrame:
    """Count reviews and complaints per restaurant and week, and set `alert` when both thresholds are met."""
    complaint_count = count_if((col("sentiment") == "negative") | has_issue())
    valid_reviews = reviews.dropna(subset=["restaurant_id", "review_timestamp"])
    return valid_reviews.groupBy(
        "restaurant_id", week_start(utc_date("review_timestamp")).alias("week_start")
    ).agg(
        count("*").alias("reviews"),
        complaint_count.alias("complaints"),
        (
            (complaint_count >= min_complaints)
            & (complaint_count >= min_complaint_rate * count("*"))
        ).alias("alert"),
    )


def run_stream_reviewed_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Join the review stream to live orders placed in the seven days before each review."""
    warehouse = warehouse or Warehouse.scratch(spark)
    target = warehouse.silver.table("reviewed_orders")
    staging_table = warehouse.staging.table("reviews_and_orders")
    data = ChainData(spark, data_dir)
    orders = live_orders(data.messages(topic))
    run_available_now(
        stream_reviewed_orders(
            stream_snapshot(data, REVIEWS, warehouse), orders, target, staging_table
        )
    )
    return target.read().drop(BATCH_ID)


def run_stream_complaint_alerts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream classified reviews and flag restaurants whose weekly complaints reach the alert thresholds."""
    warehouse = warehouse or Warehouse.scratch(spark)
    target = KeyedTable(
        warehouse.gold, "complaint_alerts", ["restaurant_id", "week_start"]
    )
    data = ChainData(spark, data_dir)
    reviews = filter_valid_reviews(
        analyze_new_reviews(data.read(REVIEWS), data.recorded_analysis, warehouse)
    )
    run_available_now(upsert_stream(complaint_alerts(reviews), target))
    return target.read()
