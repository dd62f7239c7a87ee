"""Data quality reports: profiling, rule counts, duplicates, reconciliation, prices and referential integrity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
)

from galley.functions.money import cast_to_total, money_sum
from galley.functions.orders import line_total
from galley.operators.expectations import Rules, expectation_report, passes_rules
from galley.operators.foreign_keys import ForeignKey, check_foreign_keys
from galley.plans import facts
from galley.plans.chain_data import ChainData, open_chain
from galley.plans.dimensions import CURRENT_MENU_FROM
from galley.schemas import (
    CUSTOMERS,
    HISTORICAL_ORDERS,
    MENU_ITEMS,
    RESTAURANTS,
    REVIEWS,
)
from galley.sources.parquet import ParquetFolder

STAR_SCHEMA_KEYS = (
    ForeignKey("orders_customer", "orders", "customers", CUSTOMERS.key),
    ForeignKey("orders_restaurant", "orders", "restaurants", RESTAURANTS.key),
    ForeignKey("lines_order", "lines", "orders", ("order_id",)),
    ForeignKey("lines_menu", "lines", "menu_items", MENU_ITEMS.key),
    ForeignKey("reviews_customer", "reviews", "customers", CUSTOMERS.key),
    ForeignKey("reviews_restaurant", "reviews", "restaurants", RESTAURANTS.key),
    ForeignKey("reviews_order", "reviews", "orders", ("order_id",)),
)


def profile_orders(orders: DataFrame) -> DataFrame:
    """Summarize raw orders in one row: count, time range, revenue, and null counts for timestamps and amounts."""
    return orders.selectExpr(
        "count(*) AS order_count",
        "min(order_timestamp) AS first_order",
        "max(order_timestamp) AS last_order",
        "sum(total_amount) AS total_revenue",
        "count_if(order_timestamp IS NULL) AS missing_timestamps",
        "count_if(total_amount IS NULL) AS missing_amounts",
    )


def profile_reviews(reviews: DataFrame) -> DataFrame:
    """Return the count and time range of raw reviews per rating, plus a total row even if the input is empty."""
    per_rating = reviews.groupBy("rating").agg(
        count("*").alias("review_count"),
        F.min("review_timestamp").alias("first_review"),
        F.max("review_timestamp").alias("last_review"),
    )
    overall = per_rating.selectExpr(
        "true",
        "NULL",
        "coalesce(sum(review_count), 0)",
        "min(first_review)",
        "max(last_review)",
    )
    return per_rating.selectExpr("false AS is_total", "*").union(overall)


def fact_rule_counts(
    bronze_orders: DataFrame,
    analyzed_reviews: DataFrame,
    order_rules: Rules = facts.ORDER_RULES,
    line_rules: Rules = facts.LINE_RULES,
    review_rules: Rules = facts.REVIEW_RULES,
) -> DataFrame:
    """Count passes and failures for every rule on the three fact tables, before any row is dropped.

    Orders and lines are validated in one pass: each order is exploded, and order rules apply only to its first row.
    """
    orders = facts.prepare_orders(facts.with_lines(bronze_orders))
    exploded = orders.select(
        "*", posexplode_outer("lines").alias("place", "line")
    ).select("*", "line.*")
    rules_by_table = {"fact_orders": order_rules, "fact_order_items": line_rules}
    scopes = {
        "fact_orders": "coalesce(place, 0) = 0",
        "fact_order_items": "place IS NOT NULL",
    }
    review_report = expectation_report(
        facts.extract_review_analysis(analyzed_reviews), {"fact_reviews": review_rules}
    )
    return expectation_report(
        facts.cast_line_prices(exploded), rules_by_table, scopes
    ).unionByName(review_report)


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Find duplicate order ids, with the duplicate type and overstated revenue. Requires an `in_history` column."""
    identity = struct("order_timestamp", "restaurant_id", "customer_id", "total_amount")
    kind = when(F.min(identity) != F.max(identity), "conflict")
    kind = kind.when(
        F.min("order_status") != F.max("order_status"), "status_update"
    ).otherwise("copy")
    per_order = orders.groupBy("order_id").agg(
        count("*").alias("row_count"),
        bool_or("in_history").alias("in_history"),
        kind.alias("kind"),
        cast_to_total(F.sum("total_amount") - F.max("total_amount")).alias(
            "excess_revenue"
        ),
    )
    return per_order.filter("row_count > 1")


def revenue_bridge(bronze_orders: DataFrame) -> DataFrame:
    """Reconcile each date's received amounts with the revenue reported in gold and with deduplicated revenue.

    Reported is received minus rejected, and net is reported minus duplicates. Deduplication keeps the largest
    amount per order and date. Rows without a parseable timestamp are grouped under a null date.
    """
    orders = facts.prepare_orders(bronze_orders).withColumn(
        "is_valid", passes_rules(facts.ORDER_RULES)
    )
    per_order = orders.groupBy("order_date", "order_id", "is_valid").agg(
        count("*").alias("rows"),
        F.sum("total_amount").alias("amount"),
        F.max("total_amount").alias("greatest"),
    )
    is_valid = col("is_valid")
    row_count = col("rows")
    amount = col("amount")
    return per_order.groupBy("order_date").agg(
        F.sum(row_count).alias("received_rows"),
        money_sum(amount).alias("received_amount"),
        F.sum(when(is_valid, 0).otherwise(row_count)).alias("rejected_rows"),
        money_sum(when(~is_valid, amount)).alias("rejected_amount"),
        money_sum(when(is_valid, amount)).alias("reported_revenue"),
        F.sum(when(is_valid, row_count - 1).otherwise(0)).alias("repeated_rows"),
        money_sum(when(is_valid, amount - col("greatest"))).alias("repeated_amount"),
        money_sum(when(is_valid, col("greatest"))).alias("net_revenue"),
    )


def reconcile_order_totals(bronze_orders: DataFrame) -> DataFrame:
    """Find valid orders that do not reconcile with their valid lines. The check is per row and needs no shuffle."""
    orders = facts.with_valid_lines(
        facts.fact_orders(facts.with_lines(bronze_orders), "lines")
    )
    miscalculated = F.filter(
        "kept_lines",
        lambda line: line["subtotal"] != line["unit_price"] * line["quantity"],
    )
    reconciliation = orders.withColumn(
        "line_total", line_total(col("kept_lines"))
    ).select(
        "order_id",
        "restaurant_id",
        "order_date",
        "total_amount",
        "line_total",
        cast_to_total(col("total_amount") - col("line_total")).alias("difference"),
        (col("item_count") - size("kept_lines")).alias("dropped_lines"),
        size(miscalculated).alias("miscalculated_lines"),
    )
    return reconciliation.filter(
        "difference != 0 OR dropped_lines != 0 OR miscalculated_lines != 0"
    )


def menu_price_audit(
    lines: DataFrame, prior_menu: DataFrame, menu: DataFrame, effective_date: date
) -> DataFrame:
    """Find dishes that a branch sold unlisted, or below or above menu price. `menu` applies from `effective_date`."""
    join_keys = [*MENU_ITEMS.key, "is_current"]
    prices = prior_menu.withColumn("is_current", lit(False)).unionByName(
        menu.withColumn("is_current", lit(True))
    )
    sales = (
        lines.withColumn("is_current", col("order_date") >= effective_date)
        .groupBy(*join_keys, "unit_price")
        .agg(count("*").alias("lines"), F.sum("quantity").alias("units"))
    )
    price_diff = col("unit_price") - col("price")
    violations = {
        "unlisted_lines": price_diff.isNull(),
        "under_lines": price_diff < 0,
        "over_lines": price_diff > 0,
    }
    audit = (
        sales.join(prices, join_keys, "left")
        .groupBy(*MENU_ITEMS.key)
        .agg(
            F.sum("lines").alias("line_count"),
            *(
                F.sum(when(condition, col("lines")).otherwise(0)).alias(name)
                for name, condition in violations.items()
            ),
            money_sum(price_diff * col("units")).alias("net_difference"),
        )
    )
    return audit.filter(greatest(*violations) > 0)


def run_profile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, time range and revenue of the raw order history."""
    return profile_orders(ParquetFolder(spark, data_dir).read(HISTORICAL_ORDERS))


def run_profile_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and time range of the raw reviews, per rating and overall."""
    return profile_reviews(ParquetFolder(spark, data_dir).read(REVIEWS))


def run_expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass and fail each rule on the three fact tables."""
    data = ChainData(spark, data_dir)
    return fact_rule_counts(
        data.bronze_orders(), data.recorded_analysis(data.read(REVIEWS))
    )


def run_repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that appear more than once in the fact table."""
    bronze_orders = (
        open_chain(spark, data_dir)
        .bronze_orders()
        .withColumn("in_history", isnotnull("_source_table"))
    )
    return find_duplicate_orders(facts.fact_orders(bronze_orders, "in_history"))


def run_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily raw order amounts with published revenue, and report how much comes from duplicates."""
    return revenue_bridge(open_chain(spark, data_dir).bronze_orders())


def run_reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with dropped lines, or whose total or line subtotals are off by a cent or more."""
    return reconcile_order_totals(open_chain(spark, data_dir).bronze_orders())


def run_menu_price_audit(
    spark: SparkSession, data_dir: str, effective_date: date = CURRENT_MENU_FROM
) -> DataFrame:
    """Compare charged prices with the menu in effect on the order date, per restaurant and dish."""
    data = ChainData(spark, data_dir)
    return menu_price_audit(
        data.fact_order_items(),
        data.prior(MENU_ITEMS),
        data.read(MENU_ITEMS),
        effective_date,
    )


def run_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact rows that reference a customer, restaurant, dish or order that does not exist."""
    data = open_chain(spark, data_dir)
    orders, lines = data.order_facts()
    tables = {"orders": orders, "lines": lines, "reviews": data.fact_reviews()}
    tables |= {
        spec.name: data.read(spec) for spec in (CUSTOMERS, RESTAURANTS, MENU_ITEMS)
    }
    return check_foreign_keys(tables, STAR_SCHEMA_KEYS)
