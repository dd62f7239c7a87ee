"""Erase customer details and reviews from a warehouse managed by `refresh_warehouse`. Sales data is unchanged."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from galley.plans import refresh
from galley.plans.dimensions import dimension
from galley.plans.ledger import LedgerRun
from galley.schemas import CUSTOMERS, REVIEWS
from galley.session import bulk_storage_settings, run_concurrently, materialize
from galley.sources.erased import ErasedCustomers
from galley.sources.sinks import run_available_now
from galley.sources.warehouse import WriterConflictError, Table, Warehouse

_log = logging.getLogger(__name__)

_TABLE_KEY = ["layer", "table_name"]


def erase_customers(warehouse: Warehouse, customers: DataFrame) -> list[str]:
    """Erase every customer whose `customer_id` is in `customers`, and exclude them from future refreshes.

    Null, duplicate and unknown IDs are safe to pass. Tables with no matching rows keep their data, no review is
    resent to a model, and an interrupted erasure can be completed by rerunning it.

    Superseded table versions still contain the rows. Versions written through this `warehouse` instance are
    deleted. The paths of the others are returned: the erasure is complete once a retention job has deleted them.
    """
    if unmanaged := sorted(
        {table.name for table in warehouse.tables()} - refresh.PUBLISHED_TABLES
    ):
        raise WriterConflictError(
            f"Other jobs keep {unmanaged} in this warehouse, and an erasure would not reach those"
        )
    warehouse.silver.table("fact_reviews").require_writer(refresh.FACT_ORIGIN)
    erased = ErasedCustomers(warehouse)
    erased.add(customers)
    snapshots = [
        *(
            layer.table(spec.name)
            for layer in (warehouse.bronze, warehouse.staging)
            for spec in (CUSTOMERS, REVIEWS)
        ),
        dimension(warehouse.silver, CUSTOMERS),
        warehouse.gold.table("customer_360"),
        warehouse.staging.table("profile_changes"),
    ]
    steps = [partial(_erase_table_rows, table, erased) for table in snapshots] + [
        partial(_erase_reviews, warehouse, erased)
    ]
    with bulk_storage_settings(warehouse.spark):
        remaining_paths = [
            path for paths in run_concurrently(warehouse.spark, steps) for path in paths
        ]
    if remaining_paths:
        _log.warning(
            "Erased rows may remain in these table versions until they are removed: %s",
            ", ".join(remaining_paths),
        )
    return remaining_paths


def count_rows(warehouse: Warehouse) -> DataFrame:
    """Materialize each table's current row count as the baseline for `describe_erasure`."""
    return materialize(
        refresh.describe_warehouse(warehouse).selectExpr(
            *_TABLE_KEY, "row_count AS rows_before"
        )
    )


def describe_erasure(warehouse: Warehouse, baseline: DataFrame) -> DataFrame:
    """Extend `describe_warehouse` with `erased_rows` since `baseline`, and `reviews` where a gold table counts them."""
    profiles, scorecards = (
        warehouse.gold.table(name)
        .read()
        .select(lit(name).alias("table_name"), F.sum("total_reviews").alias("sum"))
        for name in ("customer_360", "daily_restaurant_reviews")
    )
    current_stats = refresh.describe_warehouse(warehouse)
    joined = current_stats.join(baseline, _TABLE_KEY).join(
        profiles.union(scorecards), "table_name", "left"
    )
    return joined.selectExpr(
        *current_stats.columns,
        "rows_before - row_count AS erased_rows",
        "sum AS reviews",
    )


def _erase_table_rows(table: Table, erased: ErasedCustomers) -> list[str]:
    if table.exists() and erased.occur_in(table.read()):
        table.replace(erased.drop_from(table.read()))
    return table.folder.remove_own_superseded()


def _erase_reviews(warehouse: Warehouse, erased: ErasedCustomers) -> list[str]:
    """Reset the review fact table and rebuild it from the remaining analyses, since a stream cannot retract rows."""
    analyses = warehouse.staging.table("review_analyses")
    review_fact = warehouse.silver.table("fact_reviews")
    if not analyses.exists():
        return []
    run = LedgerRun(warehouse)
    if erased.occur_in(analyses.read()):
        run_available_now(refresh.count_review_failures(analyses.read_stream(), run))
        # Reset first, so a failure between these steps cannot cause rewritten analyses to be appended to the old fact.
        review_fact.start_over()
        analyses.replace(
            erased.drop_from(analyses.read()).withColumn("is_counted", lit(True))
        )
    refresh.append_review_fact(analyses.read_stream(), warehouse, run)
    refresh.refresh_scorecards(warehouse)
    return (
        analyses.folder.remove_own_superseded()
        + review_fact.folder.remove_own_superseded()
    )
