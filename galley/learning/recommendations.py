"""Dish recommendations based on clustering customers by their order history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
)

from galley.learning.clustering import sparse_vector, assign_clusters
from galley.operators.ordering import with_preceding_aggregates
from galley.operators.skew import find_hot_keys, join_lookup, salted_join
from galley.plans.chain_data import open_chain
from galley.reports.baskets import baskets
from galley.session import create_literal_df, materialize

# By default, `run_recommend_dishes` trains on purchases before this date.
TRAINING_CUTOFF = date(2026, 3, 1)

_RECOMMENDATION_SCHEMA = (
    "customer_id string, pick_rank int, item_id string, score double"
)


def build_preference_profiles(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute `liking` per customer and purchased dish as the square root of the dish's share of their purchases.

    Each profile is a unit vector, so the high-volume walk-in account has the same weight as any other customer.
    """
    order_customers = orders.select("order_id", "customer_id").distinct()
    purchases = salted_join(
        order_customers,
        baskets(lines),
        ["order_id"],
        hot=find_hot_keys(orders, ["order_id"]),
    )
    counts = (
        purchases.withColumn("item_id", explode("dishes"))
        .groupBy("customer_id", "item_id")
        .count()
    )
    share = col("count") / F.sum("count").over(Window.partitionBy("customer_id"))
    return counts.select("customer_id", "item_id", sqrt(share).alias("liking"))


def recommend_dishes(
    orders: DataFrame, lines: DataFrame, picks: int = 5, tastes: int = 16
) -> DataFrame:
    """Return the top-scoring dishes in each customer's cluster that the customer has not ordered yet.

    Clustering avoids pairwise comparisons, so the cost is linear in the number of customers. Each cluster is smoothed
    with one pseudo-member holding the global average profile, which ranks the dishes that no real member bought.
    """
    profiles = materialize(build_preference_profiles(orders, lines))
    if profiles.isEmpty():
        return create_literal_df(orders.sparkSession, [], _RECOMMENDATION_SCHEMA)
    customers = materialize(_assign_preference_clusters(profiles, tastes))
    # Take enough candidates that `picks` remain even if all previously ordered dishes rank at the top.
    candidate_ranks = explode(sequence(lit(1), size("tried") + picks)).alias("place")
    customer_ranks = customers.select("customer_id", "taste", candidate_ranks)
    candidates = join_lookup(
        customer_ranks,
        materialize(_rank_dishes_by_cluster(customers, tastes)),
        ["taste", "place"],
    )
    pick_rank = (
        row_number()
        .over(Window.partitionBy("customer_id").orderBy("place"))
        .alias("pick_rank")
    )
    unpurchased = candidates.join(profiles, ["customer_id", "item_id"], "left_anti")
    return unpurchased.select("customer_id", pick_rank, "item_id", "score").filter(
        col("pick_rank") <= picks
    )


def _assign_preference_clusters(profiles: DataFrame, tastes: int) -> DataFrame:
    """Cluster sparse preference vectors and return each customer's dishes (`tried`) and cluster ID (`taste`)."""
    dishes = with_preceding_aggregates(
        profiles.select("item_id").distinct(),
        [],
        ["item_id"],
        sums={"dimension": lit(1)},
    )
    dishes = materialize(dishes)
    purchased = sort_array(
        collect_list(struct("dimension", "item_id", "liking"))
    ).alias("tried")
    customers = (
        join_lookup(profiles, dishes, ["item_id"]).groupBy("customer_id").agg(purchased)
    )
    vector = sparse_vector(dishes.count(), col("tried.dimension"), col("tried.liking"))
    return assign_clusters(customers, "taste", vector, tastes, maxIter=15)


def _rank_dishes_by_cluster(customers: DataFrame, tastes: int) -> DataFrame:
    """Return the smoothed `score` and rank (`place`) of every dish in every cluster."""
    profiles = customers.select("taste", inline("tried")).drop("dimension")
    global_average = profiles.groupBy("item_id").agg(
        (F.sum("liking") / customers.count()).alias("liking")
    )
    priors = global_average.withColumn(
        "taste", explode(sequence(lit(0), lit(tastes - 1)))
    )
    rank_window = Window.partitionBy("taste").orderBy(desc("score"), "item_id")
    return (
        profiles.unionByName(priors)
        .groupBy("taste", "item_id")
        .agg(F.sum("liking").alias("liking"))
        .join(customers.groupBy("taste").count(), "taste")
        .select("taste", "item_id", (col("liking") / (col("count") + 1)).alias("score"))
        .withColumn("place", row_number().over(rank_window))
    )


def run_recommend_dishes(
    spark: SparkSession, data_dir: str, training_cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five dishes that each customer has not ordered yet."""
    orders, lines = open_chain(spark, data_dir).order_facts()
    return recommend_dishes(orders, lines.filter(col("order_date") < training_cutoff))
