"""Customer segmentation and churn prediction."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    stddev_pop,
    when,
)

from galley.learning.clustering import assign_clusters
from galley.plans.chain_data import open_chain
from galley.reports.customers import rfm_measures
from galley.session import checkpoint

# Default as-of date for the churn prediction job.
CHURN_AS_OF = date(2026, 4, 1)


def segment_customers(
    orders: DataFrame, num_segments: int = 5, num_inits: int = 3
) -> DataFrame:
    """Cluster customers on log-transformed, standardized recency, frequency and spend (RFM).

    K-means can converge to a poor local optimum, such as a segment containing only the walk-in account, so the best
    of several initializations is used.
    """
    rfm_df = rfm_measures(orders)
    log_cols = [log1p(name) for name in ("recency_days", "frequency", "spend")]
    stats = rfm_df.agg(*(array(avg(col), stddev_pop(col)) for col in log_cols)).head()
    if stats[0][0] is None:
        return rfm_df.withColumn("segment", lit(0))
    features = array(
        *(
            (col - mean) / (stddev or 1.0)
            for col, (mean, stddev) in zip(log_cols, stats)
        )
    )
    return assign_clusters(
        rfm_df,
        "segment",
        array_to_vector(features),
        num_segments,
        num_inits,
        maxIter=50,
        tol=0.005,
    )


def build_churn_examples(
    order_days: DataFrame, as_of_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build one example per customer and as-of date: `features` from prior orders and `churned` over the horizon."""
    snapshots_df = order_days.withColumn("as_of", explode(lit(as_of_dates))).withColumn(
        "age", datediff("as_of", "order_date")
    )
    age = F.col("age")
    recency = F.min(when(age > 0, age))
    tenure = F.max(age)
    visits = count_if(age > 0)
    missed_visits = recency * visits / (tenure - recency + horizon_days)
    recent_visit_counts = (
        count_if(age.between(1, days)) for days in (horizon_days, 3 * horizon_days)
    )
    features = array(
        *map(log1p, (recency, tenure, visits, missed_visits, *recent_visit_counts))
    )
    examples_df = snapshots_df.groupBy("customer_id", "as_of").agg(
        features.alias("features"),
        visits.alias("visits"),
        (count_if(age.between(1 - horizon_days, 0)) == 0).alias("churned"),
    )
    return examples_df.filter("visits > 0")


def predict_customer_churn(
    orders: DataFrame, as_of: date, horizon_days: int = 30, num_periods: int = 2
) -> DataFrame:
    """Predict each customer's probability of not ordering within `horizon_days` from `as_of`, with the actual outcome.

    The model is trained on snapshots from the start of each of the previous `num_periods` periods, so all labels are
    known before `as_of`. With no training examples, the probability defaults to 0.5.
    """
    as_of_dates = [
        as_of - timedelta(days=horizon_days * lag) for lag in range(num_periods + 1)
    ]
    examples_df = checkpoint(
        build_churn_examples(
            orders.select("customer_id", "order_date").distinct(),
            as_of_dates,
            horizon_days,
        )
    )
    train_df = examples_df.filter(F.col("as_of") < as_of)
    scoring_df = examples_df.filter(F.col("as_of") == as_of)
    churn_rate = train_df.agg(avg(F.col("churned").cast("int"))).head()[0]
    if churn_rate in (None, 0, 1):
        return scoring_df.select(
            "customer_id",
            lit(0.5 if churn_rate is None else churn_rate).alias("churn_probability"),
            "churned",
        )
    labeled_df = train_df.select(
        array_to_vector("features").alias("features"),
        F.col("churned").cast("int").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(labeled_df)
    terms = (
        F.col("features")[index] * weight
        for index, weight in enumerate(model.coefficients.tolist())
    )
    log_odds = sum(terms, model.intercept)
    return scoring_df.select(
        "customer_id", (1 / (1 + exp(-log_odds))).alias("churn_probability"), "churned"
    )


def run_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return segment_customers(open_chain(spark, data_dir).fact_orders())


def run_predict_customer_churn(
    spark: SparkSession, data_dir: str, as_of: date = CHURN_AS_OF
) -> DataFrame:
    """Predict each customer's probability of not ordering in the next 30 days."""
    return predict_customer_churn(open_chain(spark, data_dir).fact_orders(), as_of)
