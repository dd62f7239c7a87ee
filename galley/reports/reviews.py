"""Reports on classified reviews: restaurant complaints, dish ratings, classifier agreement and repeat orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from galley.functions.money import share
from galley.functions.reviews import has_issue
from galley.functions.times import (
    HOUR,
    micros_between,
    month_index,
    month_start,
    utc_date,
)
from galley.operators.lexicon import DEFAULT_LEXICON, Lexicon, classify_reviews
from galley.operators.ordering import join_next
from galley.plans.chain_data import open_chain
from galley.reports.baskets import baskets
from galley.schemas import ISSUE_FLAGS, ISSUES
from galley.session import checkpoint


def review_issue_trends(reviews: DataFrame) -> DataFrame:
    """Return issue counts, current and prior-month complaint rates, and the top issue per restaurant and month."""
    count_columns = {issue: f"{issue}_issues" for issue in ISSUES}
    monthly = (
        reviews.dropna(subset=["restaurant_id", "review_timestamp"])
        .groupBy(
            "restaurant_id",
            month_start(utc_date("review_timestamp")).alias("review_month"),
        )
        .agg(
            count("*").alias("reviews"),
            *(
                count_if(f"issue_{issue}").alias(name)
                for issue, name in count_columns.items()
            ),
            (count_if(has_issue()) / count("*")).alias("complaint_rate"),
        )
    )
    previous_month_window = (
        Window.partitionBy("restaurant_id")
        .orderBy(month_index("review_month"))
        .rangeBetween(-1, -1)
    )
    max_count = greatest(*count_columns.values(), lit(1))
    return monthly.select(
        "*",
        F.max("complaint_rate").over(previous_month_window).alias("previous_rate"),
        coalesce(
            *(
                when(col(name) == max_count, issue)
                for issue, name in count_columns.items()
            )
        ).alias("top_issue"),
    )


def dish_ratings(reviews: DataFrame, order_items: DataFrame) -> DataFrame:
    """Rate each dish from the reviews of orders containing it. Both join sides are pre-aggregated to one row per order."""
    reviews_per_order = reviews.groupBy("order_id").agg(
        count("*").alias("reviews"),
        F.sum("rating").alias("stars"),
        count_if(col("sentiment") == "negative").alias("negative"),
        count_if("issue_food_quality").alias("food_issues"),
    )
    reviewed_items = reviews_per_order.join(
        baskets(order_items), "order_id"
    ).withColumn("item_id", explode("dishes"))
    return reviewed_items.groupBy("item_id").agg(
        F.sum("reviews").alias("reviews"),
        (F.sum("stars") / F.sum("reviews")).alias("avg_rating"),
        F.sum("negative").alias("negative_reviews"),
        F.sum("food_issues").alias("food_quality_issues"),
    )


def classifier_agreement(
    reviews: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Build a confusion matrix of the review fact table's labels against the lexicon's, per aspect and star rating."""
    comparisons = (
        struct(
            lit(aspect).alias("aspect"),
            coalesce(col(aspect).cast("string"), lit("unknown")).alias("model_value"),
            col(f"verdict.{aspect}").cast("string").alias("lexicon_value"),
        )
        for aspect in ("sentiment", *ISSUE_FLAGS)
    )
    label_pairs = classify_reviews(reviews, lexicon).select(
        "rating", inline(array(*comparisons))
    )
    pair_counts = label_pairs.groupBy(
        "aspect", "rating", "model_value", "lexicon_value"
    ).agg(count("*").alias("reviews"))
    reviews_per_rating = F.sum("reviews").over(Window.partitionBy("aspect", "rating"))
    return pair_counts.withColumn("share", share(col("reviews"), reviews_per_rating))


def return_after_review(
    reviews: DataFrame, orders: DataFrame, within_hours: int = 720
) -> DataFrame:
    """Compute the customer return rate and mean time to the next order, per reviewed restaurant and sentiment.

    An order at any restaurant counts as a return. Reviews too recent for a full observation period are excluded.
    """
    period_micros = within_hours * HOUR
    order_times = checkpoint(orders.select("customer_id", "order_timestamp").distinct())
    max_order_ts = order_times.agg(F.max("order_timestamp")).scalar()
    eligible_reviews = (
        reviews.dropna(subset=["customer_id", "restaurant_id"])
        .filter(micros_between("review_timestamp", max_order_ts) >= period_micros)
        .groupBy("customer_id", "review_timestamp", "restaurant_id", "sentiment")
        .count()
    )
    elapsed_micros = micros_between("review_timestamp", "order_timestamp")
    returned_count = when(elapsed_micros <= period_micros, col("count")).otherwise(0)
    with_next_order = join_next(
        eligible_reviews,
        order_times,
        ["customer_id"],
        "review_timestamp",
        "order_timestamp",
    )
    return with_next_order.groupBy("restaurant_id", "sentiment").agg(
        F.sum("count").alias("reviews"),
        F.sum(returned_count).alias("returned"),
        share(F.sum(returned_count), F.sum("count")).alias("return_rate"),
        share(
            F.sum(elapsed_micros / HOUR * returned_count), F.sum(returned_count)
        ).alias("mean_hours"),
    )


def run_review_issue_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly complaints about delivery, food, price and portions at each restaurant."""
    return review_issue_trends(open_chain(spark, data_dir).fact_reviews())


def run_dish_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dish's mean rating and complaint counts."""
    data = open_chain(spark, data_dir)
    return dish_ratings(data.fact_reviews(), data.fact_order_items())


def run_classifier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lexicon classifier with recorded model responses to assess whether it can replace the model."""
    return classifier_agreement(open_chain(spark, data_dir).fact_reviews())


def run_return_after_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often customers order again within 30 days of a positive, neutral or negative review."""
    data = open_chain(spark, data_dir)
    return return_after_review(data.fact_reviews(), data.fact_orders())
