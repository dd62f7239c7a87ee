"""Order-level streaming jobs: validation, deduplication, status tracking, and a topic preview."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    isnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from galley.operators.expectations import RuleMonitor, Rules
from galley.operators.messages import ARRIVAL_ORDER, decode_order_events
from galley.plans.bronze import stream_snapshot
from galley.plans.chain_data import ChainData
from galley.plans.facts import ORDER_COLUMNS, ORDER_RULES, fact_orders, prepare_orders
from galley.schemas import HISTORICAL_ORDERS, ORDER_EVENTS
from galley.session import create_literal_df, scratch_folder
from galley.sources.interfaces import Topic
from galley.sources.sinks import (
    BATCH_ID,
    KeyedTable,
    run_available_now,
    foreach_batch,
    create_batch_table,
    upsert_stream,
    write_batch,
)
from galley.sources.warehouse import Table, Warehouse

MESSAGE_COLUMNS = ("partition_id", "message_offset", "enqueued_at")

# Order lifecycle stages in sequence, and the first stage at which an order is closed.
STAGES = ("pending", "confirmed", "preparing", "ready", "delivered", "completed")
FIRST_CLOSED_STAGE = "delivered"

_IN_HISTORY = "in_history"


def live_orders(messages: DataFrame) -> DataFrame:
    """Decode the messages and return the valid orders, each with its partition, offset and enqueue time."""
    return fact_orders(decode_order_events(messages), *MESSAGE_COLUMNS)


def stream_fact_orders(
    messages: DataFrame, target: Table, rule_counts: Table, rules: Rules = ORDER_RULES
) -> DataStreamWriter:
    """Append each batch's valid orders to `target`, and its pass and fail counts per rule to `rule_counts`."""
    orders = prepare_orders(decode_order_events(messages)).select(
        *MESSAGE_COLUMNS, *ORDER_COLUMNS
    )
    create_batch_table(target, orders)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        monitor = RuleMonitor(batch_df, rules)
        write_batch(target, monitor.valid_rows, batch_id)
        write_batch(rule_counts, monitor.report().coalesce(1), batch_id)

    return foreach_batch(orders, target, process_batch)


def deduplicate_order_messages(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Return the earliest message for each live order, with an `in_history` flag. Both inputs may be streams.

    `dropDuplicates` would keep an arbitrary row, so an aggregation selects the earliest. Historical order IDs
    are added to the same state once each, which avoids joining every batch against the full history.
    """
    columns = (
        "order_timestamp",
        "restaurant_id",
        "customer_id",
        "total_amount",
        "order_status",
        *ORDER_EVENTS.key,
    )
    live_df = orders.select(
        "order_id",
        struct(*columns).alias("message"),
        struct(*ARRIVAL_ORDER).alias("arrival"),
    )
    per_order_df = (
        live_df.unionByName(history.select("order_id"), allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            min_by("message", "arrival").alias("message"),
            bool_or(isnull("arrival")).alias(_IN_HISTORY),
        )
    )
    return per_order_df.dropna(subset="message").select(
        "order_id", "message.*", _IN_HISTORY
    )


def order_status(orders: DataFrame) -> DataFrame:
    """Return each order's highest stage and when it was first reached, even if messages arrive out of order."""
    status = when(col("order_status") == "confirm", "confirmed").otherwise(
        col("order_status")
    )
    remaining_stages = len(STAGES) - array_position(lit(list(STAGES)), status)
    highest_stage = F.min(
        struct(
            remaining_stages.alias("steps_left"), "enqueued_at", status.alias("stage")
        )
    )
    return orders.groupBy("order_id").agg(
        highest_stage["stage"].alias("stage"),
        highest_stage["stage"]
        .isin(*STAGES[: STAGES.index(FIRST_CLOSED_STAGE)])
        .alias("is_open"),
        F.min("enqueued_at").alias("first_seen"),
        highest_stage["enqueued_at"].alias("stage_since"),
        count("*").alias("messages"),
    )


def preview_stream(messages: DataFrame, limit: int = 20) -> DataFrame:
    """Return a stream's earliest messages, raw and decoded. Uses a scratch checkpoint and stops automatically."""
    spark = messages.sparkSession
    earliest_df = create_literal_df(spark, [], ORDER_EVENTS.ddl)

    def keep_earliest(batch_df: DataFrame, _: int) -> None:
        nonlocal earliest_df
        top_n_df = (
            earliest_df.unionByName(batch_df).orderBy(*ARRIVAL_ORDER).limit(limit)
        )
        earliest_df = spark.createDataFrame(top_n_df.toArrow(), top_n_df.schema)

    run_available_now(
        messages.writeStream.foreachBatch(keep_earliest).option(
            "checkpointLocation", scratch_folder(spark)
        )
    )
    return decode_order_events(earliest_df).selectExpr(
        *MESSAGE_COLUMNS,
        "length(message_value) AS value_bytes",
        "make_valid_utf8(string(message_value)) AS value_text",
        "order_id",
        "order_timestamp",
        "restaurant_id",
        "order_status",
    )


def run_stream_fact_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Validate live orders as they arrive, recording data quality counts for every batch."""
    silver = (warehouse or Warehouse.scratch(spark)).silver
    target = silver.table("live_orders")
    messages = ChainData(spark, data_dir).messages(topic)
    run_available_now(
        stream_fact_orders(messages, target, silver.table("live_order_rule_counts"))
    )
    return target.read().drop(BATCH_ID)


def run_stream_dedup_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Deduplicate live orders, dropping redeliveries, status updates and replayed historical orders."""
    warehouse = warehouse or Warehouse.scratch(spark)
    target = KeyedTable(
        warehouse.silver, "unique_live_orders", ["order_id"], deleted=_IN_HISTORY
    )
    data = ChainData(spark, data_dir)
    history = stream_snapshot(data, HISTORICAL_ORDERS, warehouse)
    run_available_now(
        upsert_stream(
            deduplicate_order_messages(live_orders(data.messages(topic)), history),
            target,
        )
    )
    return target.read().drop(_IN_HISTORY)


def run_stream_order_status(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Track the current stage of every live order."""
    target = KeyedTable(
        (warehouse or Warehouse.scratch(spark)).gold, "order_status", ["order_id"]
    )
    run_available_now(
        upsert_stream(
            order_status(live_orders(ChainData(spark, data_dir).messages(topic))),
            target,
        )
    )
    return target.read()


def run_preview_order_stream(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Return the first 20 messages of the order topic."""
    return preview_stream(
        topic.read_stream()
        if topic
        else ChainData(spark, data_dir).read_stream(ORDER_EVENTS)
    )
