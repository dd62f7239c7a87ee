"""Verify that each review's author placed the referenced order at that restaurant shortly before the review.

Each of the four checks is one lookup on a progressively longer join key: order id, plus customer, plus restaurant,
plus time bucket. Reviews are never joined to individual order rows, so an order with many duplicates and many
reviews causes no join fan-out.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from galley.functions.reviews import REVIEW_PERIOD_HOURS
from galley.functions.times import HOUR, micros_between, period_index
from galley.operators.merge import null_safe_semi_join
from galley.operators.ordering import with_preceding_aggregates
from galley.operators.skew import salted_join
from galley.plans.chain_data import open_chain
from galley.schemas import REVIEWS

# Review statuses, indexed by the number of checks passed (0 to 4).
VERIFICATION_STATUSES = (
    "no_order",
    "wrong_customer",
    "wrong_restaurant",
    "bad_time",
    "verified",
)

_ORDER_MATCH_COLUMNS = ("order_id", "customer_id", "restaurant_id")
_SAME_PERIOD = len(_ORDER_MATCH_COLUMNS)
_NEXT_PERIOD = len(_ORDER_MATCH_COLUMNS) + 1


def number_reviews(reviews: DataFrame) -> DataFrame:
    """Add `review_no`, the review's sequence number within its order id, ordered by timestamp with nulls last."""
    flagged = reviews.withColumn("undated", isnull("review_timestamp"))
    sort_columns = ["undated", "review_timestamp", "review_id"]
    with_counts = with_preceding_aggregates(
        flagged, ["order_id"], sort_columns, sums={"earlier": lit(1)}
    )
    review_no = when(isnotnull("order_id"), col("earlier") + 1).cast("int")
    return with_counts.select(*reviews.columns, review_no.alias("review_no"))


def verify_reviews(
    reviews: DataFrame, orders: DataFrame, within_hours: int = REVIEW_PERIOD_HOURS
) -> DataFrame:
    """Return each review's `verdict` (its first failed check, or "verified") and sequence number within its order.

    Timestamps are bucketed into periods of `within_hours`. A review passes the time check if and only if it passes
    against the earliest order in its own bucket or the latest order in the previous bucket.
    """
    period_micros = within_hours * HOUR
    review_ts = col("review_timestamp")
    reviews = reviews.select("review_id", *_ORDER_MATCH_COLUMNS, review_ts)
    review_keys = number_reviews(reviews).select(
        "review_id",
        "order_id",
        "review_no",
        review_ts,
        explode(_build_join_keys(period_index(review_ts, period_micros))).alias("key"),
    )
    order_keys = _order_join_keys(
        null_safe_semi_join(orders, reviews, ["order_id"]), period_micros
    )
    is_timely = (col("first_in_period") <= review_ts) | (
        micros_between("last_before_period", review_ts) <= period_micros
    )
    checks_passed = count_if((col("place") < _SAME_PERIOD) | is_timely).cast("int")
    return (
        salted_join(review_keys, order_keys, ["key"], "left")
        .groupBy("review_id", "order_id", "review_no")
        .agg(get(lit(list(VERIFICATION_STATUSES)), checks_passed).alias("verdict"))
        .select("review_id", "order_id", "verdict", "review_no")
    )


def _build_join_keys(*time_buckets: Column) -> Column:
    id_keys = (
        array(*_ORDER_MATCH_COLUMNS[:length])
        for length in range(1, len(_ORDER_MATCH_COLUMNS) + 1)
    )
    time_keys = (
        array(*_ORDER_MATCH_COLUMNS, bucket.cast("string")) for bucket in time_buckets
    )
    return array(*id_keys, *time_keys)


def _order_join_keys(orders: DataFrame, period_micros: int) -> DataFrame:
    """Return every join key on which a review can match an order, covering the order's time bucket and the next one."""
    order_ts = col("order_timestamp")
    key_index = col("place")
    bucket = period_index(order_ts, period_micros)
    exploded_keys = orders.select(
        order_ts, posexplode(_build_join_keys(bucket, bucket + 1)).alias("place", "key")
    )
    return exploded_keys.groupBy("key").agg(
        F.min(key_index).alias("place"),
        F.min(when(key_index == _SAME_PERIOD, order_ts)).alias("first_in_period"),
        F.max(when(key_index == _NEXT_PERIOD, order_ts)).alias("last_before_period"),
    )


def run_verify_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each review matches an order its author placed at that restaurant in the preceding week."""
    data = open_chain(spark, data_dir)
    return verify_reviews(data.read(REVIEWS), data.fact_orders())
