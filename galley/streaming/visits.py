"""Sessionize each customer's orders at a restaurant into visits, separated by an inactivity gap."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    lag,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from galley.functions.money import money_sum
from galley.functions.times import MINUTE, day_index_range, micros_between, period_index
from galley.operators.merge import null_safe_semi_join, null_safe_anti_join
from galley.plans.chain_data import ChainData
from galley.session import checkpoint, empty_like
from galley.sources.interfaces import Topic
from galley.sources.sinks import (
    KeyedTable,
    run_available_now,
    collect_distinct_days,
    foreach_batch,
    earlier_rows,
    create_batch_table,
    write_batch,
)
from galley.sources.warehouse import Layer, Table, Warehouse
from galley.streaming.orders import live_orders

IDLE_MINUTES = 30

_CUSTOMER_RESTAURANT_KEY = ["customer_id", "restaurant_id"]
_VISIT_KEY = [*_CUSTOMER_RESTAURANT_KEY, "visit_start"]
_SLOT_KEY = [*_CUSTOMER_RESTAURANT_KEY, "slot"]
_WITHDRAWN = "withdrawn"


def customer_visits(orders: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Sessionize orders into visits, starting a new visit after a gap of more than `idle_minutes`.

    Orders in the same fixed time slot of that length always belong to the same visit. The window therefore sorts
    only slots, so the partition for the walk-in account (a hot key) is bounded by time range, not order count.
    """
    idle_micros = idle_minutes * MINUTE
    orders_with_slot = _add_time_slot(orders, idle_micros)
    slots = orders_with_slot.groupBy(*_SLOT_KEY).agg(
        F.min("order_timestamp").alias("first"), F.max("order_timestamp").alias("last")
    )
    slot_window = Window.partitionBy(*_CUSTOMER_RESTAURANT_KEY).orderBy("slot")
    is_new_visit = coalesce(
        micros_between(lag("last").over(slot_window), "first") > idle_micros, lit(True)
    )
    visit_starts = slots.withColumn("start", when(is_new_visit, col("first"))).select(
        *_SLOT_KEY, F.max("start").over(slot_window).alias("visit_start")
    )
    return (
        orders_with_slot.join(visit_starts, _SLOT_KEY)
        .groupBy(*_VISIT_KEY)
        .agg(
            F.max("order_timestamp").alias("visit_end"),
            count_distinct("order_id").alias("total_orders"),
            money_sum("total_amount").alias("spend"),
        )
    )


def visit_changes(
    visits: DataFrame,
    read_prior_orders: Callable[[list[int]], DataFrame],
    new_orders: DataFrame,
    idle_minutes: int = IDLE_MINUTES,
) -> DataFrame:
    """Return the visits created or updated by `new_orders`, plus `withdrawn` tombstones for superseded visits.

    A visit is recomputed only if a new order falls in one of its slots or in an adjacent slot.
    `read_prior_orders` returns the previously seen orders for a list of day indexes.
    """
    idle_micros = idle_minutes * MINUTE
    affected_slots = null_safe_semi_join(
        _explode_time_slots(visits, idle_micros, margin=1),
        _add_time_slot(new_orders, idle_micros),
        _SLOT_KEY,
    )
    affected_visits = checkpoint(
        affected_slots.select(*_VISIT_KEY, "visit_end").distinct()
    )
    candidate_orders = read_prior_orders(
        collect_distinct_days(
            affected_visits, day_index_range("visit_start", "visit_end")
        )
    )
    affected_orders = null_safe_semi_join(
        _add_time_slot(candidate_orders, idle_micros),
        _explode_time_slots(affected_visits, idle_micros),
        _SLOT_KEY,
    ).drop("slot")
    recomputed_visits = checkpoint(
        customer_visits(
            checkpoint(new_orders.unionByName(affected_orders)), idle_minutes
        )
    )
    tombstones = null_safe_anti_join(
        affected_visits, recomputed_visits, _VISIT_KEY
    ).withColumn(_WITHDRAWN, lit(True))
    return _mark_active(recomputed_visits).unionByName(
        tombstones, allowMissingColumns=True
    )


def visits_table(gold: Layer) -> KeyedTable:
    """Return the target table for `stream_customer_visits`, in which superseded visits are soft-deleted."""
    days = day_index_range("visit_start", "visit_end")
    return KeyedTable(
        gold, "customer_visits", _VISIT_KEY, deleted=_WITHDRAWN, days=days
    )


def stream_customer_visits(
    orders: DataFrame,
    target: KeyedTable,
    staging_table: Table,
    idle_minutes: int = IDLE_MINUTES,
) -> DataStreamWriter:
    """Incrementally upsert visits from an order stream, including visits that are still open.

    Spark's session windows either drop late rows or rewrite every session in every batch. Instead, orders are
    stored in `staging_table`, so a late order can still extend a visit or merge two. Each batch reads stored
    orders and visits only for the days around its own orders.
    """
    idle_micros = idle_minutes * MINUTE
    orders = orders.select(
        *_CUSTOMER_RESTAURANT_KEY, "order_id", "order_timestamp", "total_amount"
    )
    order_day = day_index_range("order_timestamp", "order_timestamp")
    empty_orders = _merge_duplicate_orders(empty_like(orders))
    create_batch_table(staging_table, empty_orders, order_day)
    target.prepare(_mark_active(customer_visits(empty_orders)))

    def upsert_visits(batch_df: DataFrame, batch_id: int) -> None:
        new_orders = checkpoint(_merge_duplicate_orders(batch_df))
        write_batch(staging_table, new_orders, batch_id, order_day)
        if batch_id == 0:
            changes = _mark_active(customer_visits(new_orders, idle_minutes))
        else:
            affected_days = collect_distinct_days(
                new_orders,
                day_index_range(
                    "order_timestamp",
                    "order_timestamp",
                    before=idle_micros,
                    after=idle_micros,
                ),
            )
            visits = target.read(before=batch_id, days=affected_days)
            changes = visit_changes(
                visits,
                partial(earlier_rows, staging_table, batch_id),
                new_orders,
                idle_minutes,
            )
        target.upsert(changes, batch_id)

    return foreach_batch(orders, target.rows, upsert_visits)


def _merge_duplicate_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy(*_CUSTOMER_RESTAURANT_KEY, "order_id", "order_timestamp").agg(
        money_sum("total_amount").alias("total_amount")
    )


def _add_time_slot(orders: DataFrame, slot_micros: int) -> DataFrame:
    return orders.withColumn("slot", period_index("order_timestamp", slot_micros))


def _explode_time_slots(
    visits: DataFrame, slot_micros: int, margin: int = 0
) -> DataFrame:
    """Explode each visit into one row per slot that it spans, plus `margin` slots on either side.

    Every spanned slot contains an order, so apart from the margin the row count never exceeds the order count.
    """
    first_slot = period_index("visit_start", slot_micros) - margin
    last_slot = period_index("visit_end", slot_micros) + margin
    return visits.withColumn("slot", explode(sequence(first_slot, last_slot)))


def _mark_active(visits: DataFrame) -> DataFrame:
    return visits.withColumn(_WITHDRAWN, lit(False))


def run_stream_customer_visits(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Sessionize each customer's live orders at a restaurant into visits."""
    warehouse = warehouse or Warehouse.scratch(spark)
    target = visits_table(warehouse.gold)
    orders = live_orders(ChainData(spark, data_dir).messages(topic))
    run_available_now(
        stream_customer_visits(orders, target, warehouse.staging.table("visit_orders"))
    )
    return target.read().drop(_WITHDRAWN)
