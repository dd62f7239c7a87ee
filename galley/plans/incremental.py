"""Incremental refresh of gold tables, with a cost that scales with new rows rather than the full history.

Distinct counts and favourites cannot be updated from their previous values, so each affected date or customer is
recomputed from all of its facts. This also makes a refresh idempotent.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, isnotnull, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from galley.operators.merge import null_safe_semi_join, null_safe_anti_join
from galley.plans.dimensions import dimension
from galley.plans.facts import FACT_RULES
from galley.plans.gold import (
    PROFILE_ORDER_COLUMNS,
    customer_360,
    customer_review_stats,
    daily_sales_summary,
    one_file_per_date,
)
from galley.schemas import CUSTOMERS, RESTAURANTS
from galley.session import empty_like, materialize
from galley.sources.sinks import run_available_now, foreach_batch
from galley.sources.warehouse import Table, Warehouse

# Called before profiles are upserted, with the `customer_id` and `is_new` flag of each changed profile.
ChangeCallback = Callable[[DataFrame], None]


class FactFrames(NamedTuple):
    """DataFrames for the order, order line and review facts."""

    orders: DataFrame
    items: DataFrame
    reviews: DataFrame


def refresh_sales(summary: Table, orders: DataFrame, new_orders: DataFrame) -> Column:
    """Overwrite the date partitions affected by `new_orders`, a subset of `orders`, and return their filter."""
    # Collects only one value per calendar day. A literal IN list enables partition pruning before any file is opened.
    dates = new_orders.agg(collect_set(col("order_date").cast("string"))).head()[0]
    date_filter = expr(
        f"order_date IN ({', '.join(f'DATE {date!r}' for date in dates)})"
        if dates
        else "false"
    )
    summary.replace_partitions(
        one_file_per_date(daily_sales_summary(orders.filter(date_filter))),
        {"order_date": dates},
    )
    return date_filter


def stream_sales_refresh(order_fact: Table, summary: Table) -> DataStreamWriter:
    """Stream an append-only order fact table and refresh the dates that have new rows since the last checkpoint.

    One micro-batch reads all new files, so each date is aggregated once even if its rows span several files.
    """
    new_orders = order_fact.read_stream(files_per_batch=None)
    summary.create_if_absent(
        daily_sales_summary(empty_like(new_orders)).schema, ["order_date"]
    )
    new_dates = new_orders.select("order_date")
    return foreach_batch(
        new_dates,
        summary,
        lambda batch, _: refresh_sales(summary, order_fact.read(), batch),
    )


def affected_customers(orders: DataFrame, new: FactFrames) -> DataFrame:
    """Return customers with a new order or review, or an order of any age whose `order_id` matches a new line."""
    affected_dfs = (
        new.orders,
        new.reviews,
        null_safe_semi_join(orders, new.items, ["order_id"]),
    )
    return reduce(
        DataFrame.union, (df.select("customer_id") for df in affected_dfs)
    ).distinct()


def find_stale_reviewers(
    profiles: DataFrame, reviews: DataFrame, reviewers: DataFrame
) -> DataFrame:
    """Return the `reviewers` whose profile has an outdated review count or average rating.

    After an erasure, all remaining reviews are replayed even though they do not change any profile.
    """
    current_stats = customer_review_stats(
        null_safe_semi_join(reviews, reviewers, CUSTOMERS.key)
    )
    stats_struct = struct(*current_stats.columns[1:])
    stored_stats = profiles.select("customer_id", stats_struct.alias("stored"))
    return (
        current_stats.join(stored_stats, "customer_id")
        .filter(stats_struct != col("stored"))
        .select("customer_id")
    )


def profiles_of(
    affected: DataFrame, customers: DataFrame, restaurants: DataFrame, facts: FactFrames
) -> DataFrame:
    """Build profiles for the customers whose `customer_id` is in `affected`."""
    # Materialize the IDs so that Spark knows their size and, if they are few, filters the facts without a shuffle.
    affected = materialize(affected.distinct())
    if affected.isEmpty():
        return _empty_profiles(customers, restaurants, facts)

    def filter_affected(df: DataFrame) -> DataFrame:
        return df.join(affected, "customer_id", "left_semi")

    orders = materialize(filter_affected(facts.orders).select(*PROFILE_ORDER_COLUMNS))
    return customer_360(
        filter_affected(customers),
        restaurants,
        orders,
        facts.items,
        filter_affected(facts.reviews),
    )


def upsert_profiles(
    profiles: Table, updates: DataFrame, on_change: ChangeCallback | None = None
) -> DataFrame:
    """Upsert the new or changed profiles in `updates`, and return their `customer_id` and `is_new` flag."""
    stored = profiles.read()
    stored_ids = stored.select("customer_id", lit(False).alias("is_new"))
    diff = (
        null_safe_anti_join(updates, stored, updates.columns)
        .join(stored_ids, "customer_id", "left")
        .fillna({"is_new": True})
    )
    changed = materialize(diff)
    change_flags = changed.select("customer_id", "is_new")
    if not changed.isEmpty():
        if on_change:
            on_change(change_flags)
        profiles.upsert(changed.drop("is_new"), CUSTOMERS.key, known_unique=True)
    return change_flags


def refresh_profiles(
    profiles: Table,
    customers: DataFrame,
    restaurants: DataFrame,
    facts: FactFrames,
    new: FactFrames,
) -> DataFrame:
    """Upsert the profiles changed by `new`, a subset of `facts`, and return all profiles with a `changed` flag."""
    updates = profiles_of(
        affected_customers(facts.orders, new), customers, restaurants, facts
    )
    change_flags = upsert_profiles(profiles, updates).select(
        "customer_id", lit(True).alias("changed")
    )
    return (
        profiles.read()
        .join(change_flags, "customer_id", "left")
        .fillna({"changed": False})
    )


def refresh_customer_360(
    warehouse: Warehouse, on_change: ChangeCallback | None = None
) -> None:
    """Refresh `customer_360` from silver. After the initial build, only affected customers are recomputed.

    The streaming checkpoint tracks which fact rows are new. Customer changes are detected by comparing with the stored
    profiles, and renamed restaurants by comparing with a snapshot of the names used in the last refresh.
    """
    profiles, prior_names = warehouse.gold.table(
        "customer_360"
    ), warehouse.staging.table("profiled_restaurants")
    customers, restaurants = (
        dimension(warehouse.silver, spec).read() for spec in (CUSTOMERS, RESTAURANTS)
    )
    details = customers.selectExpr(
        "customer_id", "name AS customer_name", "email", "city", "join_date"
    )
    current_names = restaurants.select("restaurant_id", "name")
    tables = [warehouse.silver.table(name) for name in FACT_RULES]
    facts, streams = FactFrames(*map(Table.read, tables)), FactFrames(
        *(table.read_stream(None) for table in tables)
    )
    profiles.create_if_absent(_empty_profiles(customers, restaurants, facts).schema)
    refreshed = False

    def find_affected_ids(new_ids: DataFrame) -> DataFrame:
        # `new_ids` has one ID column per fact table, which is null in rows from the other two.
        buyers, orders, reviewers = (
            new_ids.select(name).filter(isnotnull(name)) for name in new_ids.columns
        )
        reviewers = find_stale_reviewers(
            profiles.read(), facts.reviews, reviewers.toDF("customer_id")
        )
        affected_dfs = [
            affected_customers(facts.orders, FactFrames(buyers, orders, reviewers))
        ]
        affected_dfs.append(
            null_safe_anti_join(details, profiles.read(), details.columns)
        )
        if not (
            renamed := null_safe_anti_join(
                current_names, prior_names.read(), current_names.columns
            )
        ).isEmpty():
            affected_dfs.append(
                null_safe_semi_join(facts.orders, renamed, RESTAURANTS.key)
            )
        return reduce(
            DataFrame.union, (df.select("customer_id") for df in affected_dfs)
        )

    def refresh_batch(new_ids: DataFrame, _: int) -> None:
        nonlocal refreshed
        if prior_names.exists():
            updates = profiles_of(
                find_affected_ids(new_ids), customers, restaurants, facts
            )
        else:
            updates = customer_360(customers, restaurants, *facts)
        upsert_profiles(profiles, updates, on_change)
        prior_names.replace(current_names)
        refreshed = True

    id_streams = map(
        DataFrame.selectExpr,
        streams,
        ("customer_id", "order_id", "customer_id AS reviewer_id"),
    )
    new_ids = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), id_streams
    )
    run_available_now(foreach_batch(new_ids, profiles, refresh_batch))
    if not refreshed:
        # There are no new fact rows, but a dimension may have changed.
        refresh_batch(empty_like(new_ids), 0)


def _empty_profiles(
    customers: DataFrame, restaurants: DataFrame, facts: FactFrames
) -> DataFrame:
    """Return an empty profile DataFrame. Empty inputs avoid `customer_360` eagerly scanning facts for duplicate IDs."""
    return customer_360(*map(empty_like, (customers, restaurants, *facts)))
