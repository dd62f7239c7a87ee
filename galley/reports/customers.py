"""Customer loyalty, retention and identity resolution reports. The shared walk-in account is a hot key in each."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    create_map,
    datediff,
    desc,
    explode,
    expr,
    lit,
    nullif,
    regexp_replace,
    when,
)

from galley.functions.loyalty import TIER_THRESHOLDS
from galley.functions.money import cast_to_total, money_sum, share
from galley.functions.text import fold_text
from galley.functions.times import month_index, month_start
from galley.operators.components import connected_components
from galley.operators.ordering import cumulative_counts, with_preceding_aggregates
from galley.operators.skew import salted_join
from galley.plans.chain_data import open_chain
from galley.plans.gold import customer_order_stats
from galley.schemas import CUSTOMERS
from galley.session import checkpoint


def loyalty_tier_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate customers, orders and spend by city and tier. Customers with no orders are in the tier `None`."""
    city = coalesce(nullif(fold_text("city"), lit("")), lit("unknown")).alias("city")
    tier = coalesce("loyalty_tier", lit("None")).alias("loyalty_tier")
    tiers = (
        customers.join(customer_order_stats(orders), "customer_id", "left")
        .groupBy(city, tier)
        .agg(
            count("*").alias("customers"),
            coalesce(F.sum("total_orders"), lit(0)).alias("total_orders"),
            money_sum("lifetime_spend").alias("spend"),
        )
    )
    return tiers.withColumn(
        "city_spend_share",
        share(col("spend"), F.sum("spend").over(Window.partitionBy("city"))),
    )


def loyalty_tier_upgrades(
    orders: DataFrame, thresholds: Mapping[str, int] = TIER_THRESHOLDS
) -> DataFrame:
    """Return the timestamp at which each customer's cumulative spend first reached each tier threshold."""
    totals_by_timestamp = orders.groupBy("customer_id", "order_timestamp").agg(
        money_sum("total_amount").alias("amount"), count("*").alias("rows")
    )
    prior_sums = {"spend_before": col("amount"), "rows_before": col("rows")}
    running_totals = with_preceding_aggregates(
        totals_by_timestamp, ["customer_id"], ["order_timestamp"], sums=prior_sums
    )
    tiers = explode(
        create_map(*(lit(value) for entry in thresholds.items() for value in entry))
    )
    spend = cast_to_total(col("spend_before") + col("amount"))
    return (
        running_totals.select("*", tiers.alias("loyalty_tier", "bound"))
        .filter((col("spend_before") < col("bound")) & (spend >= col("bound")))
        .select(
            "customer_id",
            "loyalty_tier",
            col("order_timestamp").alias("reached_at"),
            spend.alias("spend"),
            (col("rows_before") + col("rows")).alias("order_rows"),
        )
    )


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Count each monthly sign-up cohort's customers who ordered in the sign-up month and in each later month."""
    members = customers.dropna(subset="join_date").select(
        "customer_id", month_start("join_date").alias("cohort_month")
    )
    cohort_sizes = members.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    activity = (
        orders.groupBy("customer_id", month_index("order_date").alias("month"))
        .agg(F.sum("total_amount").alias("amount"))
        .join(members, "customer_id")
        .groupBy(
            "cohort_month",
            (col("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(count("*").alias("active_customers"), money_sum("amount").alias("revenue"))
        .filter("months_since >= 0")
    )
    return activity.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "revenue",
    )


def rfm_measures(orders: DataFrame) -> DataFrame:
    """Compute days since the last order, distinct order count and spend for each customer with orders."""
    stats = checkpoint(
        customer_order_stats(orders).drop("avg_order_value", "loyalty_tier")
    )
    as_of_date = stats.agg(F.max("last_order_date")).scalar()
    return stats.select(
        "customer_id",
        datediff(as_of_date, "last_order_date").alias("recency_days"),
        col("total_orders").alias("frequency"),
        col("lifetime_spend").alias("spend"),
    )


def customer_rfm(orders: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score recency, frequency and spend from 1 to `num_buckets` by the exact share of customers with a worse value.

    Score thresholds come from a histogram of each measure, which avoids ranking individual customers.
    """
    measures = rfm_measures(orders)
    score_inputs = {
        "recency_score": cast_to_total(-col("recency_days")),
        "frequency_score": cast_to_total("frequency"),
        "spend_score": cast_to_total("spend"),
    }
    unpivoted = measures.withColumns(score_inputs).unpivot(
        [], list(score_inputs), "measure", "merit"
    )
    histogram = cumulative_counts(
        unpivoted.groupBy("measure", "merit").count(), ["measure"], "merit", "count"
    )
    scored = histogram.withColumn(
        "score", expr(f"int(1 + {num_buckets} * below div total)")
    )
    thresholds_df = scored.groupBy("measure", "score").agg(
        F.min("merit").alias("start")
    )
    # Collects at most `num_buckets` rows for each of the three measures.
    thresholds = thresholds_df.orderBy(desc("score")).take(
        len(score_inputs) * num_buckets
    )

    def build_score(name: str) -> Column:
        cases = (
            when(score_inputs[name] >= row.start, row.score)
            for row in thresholds
            if row.measure == name
        )
        return coalesce(*cases, lit(1))

    return measures.withColumns({name: build_score(name) for name in score_inputs})


def link_customer_accounts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Group accounts transitively connected by shared emails or phones, with each group's size and spend.

    Each account is linked only to the lowest customer id with the same contact, so the edge count grows linearly
    rather than quadratically with the number of accounts that share it.
    """
    email = fold_text("email")
    phone = regexp_replace("phone", "[^0-9]", "")
    valid_contacts = array_compact(
        array(when(email.contains("@"), email), when(phone.rlike("[1-9]"), phone))
    )
    contacts = customers.select("customer_id", explode(valid_contacts).alias("contact"))
    per_contact = contacts.groupBy("contact").agg(
        F.min("customer_id").alias("first_id"), count("*").alias("accounts")
    )
    edges = salted_join(
        contacts, per_contact.filter("accounts > 1"), ["contact"]
    ).select("customer_id", "first_id")
    components = connected_components(edges).toDF("customer_id", "root")
    members = customers.join(components, "customer_id", "left").selectExpr(
        "customer_id", "coalesce(root, customer_id) AS group_id"
    )
    spend = orders.groupBy("customer_id").agg(F.sum("total_amount").alias("spend"))
    groups = (
        members.join(spend, "customer_id", "left")
        .groupBy("group_id")
        .agg(count("*").alias("group_size"), money_sum("spend").alias("group_spend"))
    )
    return salted_join(members, groups, ["group_id"]).select(
        "customer_id", *groups.columns
    )


def run_loyalty_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of customers and spend across loyalty tiers in each city."""
    data = open_chain(spark, data_dir)
    return loyalty_tier_summary(data.read(CUSTOMERS), data.fact_orders())


def run_loyalty_tier_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each customer reached Silver, Gold and Platinum."""
    return loyalty_tier_upgrades(open_chain(spark, data_dir).fact_orders())


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for each sign-up cohort."""
    data = open_chain(spark, data_dir)
    return cohort_retention(data.read(CUSTOMERS), data.fact_orders())


def run_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for every customer with orders."""
    return customer_rfm(open_chain(spark, data_dir).fact_orders())


def run_link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into individuals or households and report their combined spend."""
    data = open_chain(spark, data_dir)
    return link_customer_accounts(data.read(CUSTOMERS), data.fact_orders())
