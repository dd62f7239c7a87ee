"""End-to-end warehouse refresh, from the sources to the gold layer."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter

from galley.functions.times import utc_date
from galley.plans import bronze, facts, gold, silver
from galley.plans.dimensions import (
    DIMENSIONS,
    dimension,
    dimension_name,
    sync_dimensions,
)
from galley.plans.incremental import refresh_customer_360, stream_sales_refresh
from galley.plans.ledger import LedgerRun
from galley.schemas import (
    HISTORICAL_ORDERS,
    MONEY_TOTAL,
    RESTAURANTS,
    REVIEWS,
    SOURCE_TABLES,
)
from galley.session import bulk_storage_settings, run_concurrently
from galley.sources.erased import ErasedCustomers, ErasureFilteredSource
from galley.sources.interfaces import TableSource, Topic
from galley.sources.sinks import append_stream, run_available_now
from galley.sources.warehouse import Table, Warehouse

# The streaming origin of a refresh's fact tables, which distinguishes them from those written by other jobs.
FACT_ORIGIN = "bronze"
PUBLISHED_TABLES = {
    *(spec.name for spec in SOURCE_TABLES),
    "orders",
    *map(dimension_name, DIMENSIONS),
    *facts.FACT_RULES,
    *("daily_sales_summary", "customer_360", "daily_restaurant_reviews"),
}

# The column summed to reconcile each table with its upstream layer.
CONTROL_TOTALS = {
    "fact_orders": "total_amount",
    "fact_order_items": "subtotal",
    "daily_sales_summary": "total_revenue",
    "customer_360": "lifetime_spend",
}


def refresh_warehouse(
    source: TableSource,
    topic: Topic,
    warehouse: Warehouse,
    analyze: facts.ReviewAnalysis,
    loaded_at: datetime | None = None,
) -> None:
    """Ingest new data, refresh all fifteen tables and record the run in the ledger.

    Every step either replaces its table atomically or resumes from a checkpoint, so the job can be interrupted at
    any point and rerun without any message, order or review being ingested, or sent to a model, twice. The details
    and reviews of erased customers are excluded, even if they are still in the source.
    """
    loaded_at = loaded_at or datetime.now(UTC)
    run = LedgerRun(warehouse)
    silver_steps = [
        lambda: sync_dimensions(warehouse.bronze, warehouse.silver, loaded_at),
        lambda: _append_order_facts(topic, warehouse, run),
        lambda: _ingest_reviews(analyze, warehouse, run),
    ]
    with bulk_storage_settings(warehouse.spark):
        bronze.ingest_tables(
            ErasureFilteredSource(source, ErasedCustomers(warehouse)),
            warehouse.bronze,
            loaded_at=loaded_at,
        )
        run_concurrently(warehouse.spark, silver_steps)
        _refresh_gold(warehouse, run)
    run.close(warehouse.gold.table("customer_360"))


def describe_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return each published table's row count and, where defined, its control total."""

    def describe_table(table: Table) -> DataFrame:
        control_total = (
            F.sum(CONTROL_TOTALS[table.name])
            if table.name in CONTROL_TOTALS
            else lit(None)
        )
        return table.read().select(
            lit(table.layer.quality).alias("layer"),
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            control_total.cast(MONEY_TOTAL).alias("amount"),
        )

    return reduce(DataFrame.unionByName, map(describe_table, warehouse.tables()))


def append_review_fact(
    analyzed: DataFrame, warehouse: Warehouse, run: LedgerRun
) -> None:
    """Append valid rows from a stream of analyzed reviews to the review fact table, and count rule failures."""
    run_available_now(
        silver.stream_reviews(analyzed, warehouse.silver, FACT_ORIGIN),
        count_review_failures(analyzed, run),
    )


def count_review_failures(analyzed: DataFrame, run: LedgerRun) -> DataStreamWriter:
    return run.count_failures(
        "fact_reviews", facts.extract_review_analysis(analyzed.filter("NOT is_counted"))
    )


def refresh_scorecards(warehouse: Warehouse) -> None:
    """Rebuild `daily_restaurant_reviews` from the current review fact table."""
    restaurants = dimension(warehouse.silver, RESTAURANTS)
    reviews = warehouse.silver.table("fact_reviews")
    scorecards = gold.daily_restaurant_reviews(restaurants.read(), reviews.read())
    warehouse.gold.table("daily_restaurant_reviews").replace(scorecards)


def _append_order_facts(topic: Topic, warehouse: Warehouse, run: LedgerRun) -> None:
    run_available_now(
        bronze.stream_orders(topic, warehouse.bronze.read(HISTORICAL_ORDERS), warehouse)
    )
    # Repartitioning by date and parsing dominate the cost, so do them once for both facts and their rule counts.
    # Repartition first, because order lines are smaller to shuffle as text than as parsed structs.
    parsed_table = warehouse.staging.table("parsed_orders")
    dated = (
        warehouse.bronze.table("orders")
        .read_stream()
        .withColumn("order_date", utc_date("order_timestamp"))
    )
    prepared_orders = facts.prepare_orders(facts.with_lines(silver.by_date(dated)))
    run_available_now(
        append_stream(
            prepared_orders.select(*facts.ORDER_COLUMNS, "lines"),
            parsed_table,
            FACT_ORIGIN,
        )
    )
    orders = parsed_table.read_stream()
    order_fact = warehouse.silver.table("fact_orders")
    run_available_now(
        silver.extend_fact(
            facts.filter_valid_orders(orders), order_fact, FACT_ORIGIN, gathered=True
        ),
        silver.stream_order_items(orders, warehouse.silver, FACT_ORIGIN, gathered=True),
        run.count_failures("fact_orders", orders),
        run.count_failures("fact_order_items", facts.explode_items(orders)),
    )


def _ingest_reviews(
    analyze: facts.ReviewAnalysis, warehouse: Warehouse, run: LedgerRun
) -> None:
    analyzed = silver.analyze_new_reviews(
        warehouse.bronze.read(REVIEWS), analyze, warehouse
    )
    append_review_fact(analyzed, warehouse, run)


def _refresh_gold(warehouse: Warehouse, run: LedgerRun) -> None:
    orders = warehouse.silver.table("fact_orders")
    sales = warehouse.gold.table("daily_sales_summary")
    steps = [
        lambda: run_available_now(stream_sales_refresh(orders, sales)),
        lambda: refresh_scorecards(warehouse),
        lambda: refresh_customer_360(warehouse, run.note_profiles),
    ]
    run_concurrently(warehouse.spark, steps)
