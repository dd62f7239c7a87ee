"""Classifiers trained on a text model's past responses, so new reviews can be labelled without calling it."""

from datetime import UTC, datetime
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    lit,
)

from galley.learning.text_features import build_training_examples, with_text_features
from galley.plans.chain_data import open_chain
from galley.schemas import ISSUES, REVIEWS, SENTIMENTS
from galley.session import run_concurrently
from galley.sources.versions import VersionedFolder
from galley.sources.warehouse import Warehouse

# By default, the `run_*` jobs train on reviews before this time and classify the rest.
TRAINING_CUTOFF = datetime(2026, 3, 1, tzinfo=UTC)

# Minimum probability to flag an issue. It is below 0.5 because complaints are rare and false negatives cost more.
ISSUE_THRESHOLD = 0.35


def train_sentiment_model(labelled: DataFrame, store: VersionedFolder) -> None:
    """Fit and publish a `sentiment` classifier on text from the review fact table."""
    label = array_position(lit(list(SENTIMENTS)), col("sentiment")) - 1
    examples = build_training_examples(
        labelled.select("review_text", label.alias("sentiment")),
        classes=len(SENTIMENTS),
    )
    store.publish(partial(_fit_and_save, examples, "sentiment"))


def classify_sentiment(reviews: DataFrame, store: VersionedFolder) -> DataFrame:
    """Predict each review's most likely sentiment and its probability using the stored model."""
    scored = _predict_probabilities(reviews, store, ["sentiment"]).withColumn(
        "confidence", array_max("sentiment")
    )
    predicted_index = array_position("sentiment", col("confidence")).cast("int")
    sentiment = element_at(lit(list(SENTIMENTS)), predicted_index)
    return scored.select(
        "review_id", sentiment.alias("predicted_sentiment"), "confidence"
    )


def train_issue_models(labelled: DataFrame, store: VersionedFolder) -> None:
    """Fit one model per issue on the rows where its flag is not null, and publish all four as one version."""
    flags = (col(f"issue_{issue}").cast("int").alias(issue) for issue in ISSUES)
    examples = build_training_examples(
        labelled.select("review_text", *flags), classes=2
    )

    def fit_all(folder: str) -> None:
        run_concurrently(
            store.spark,
            (partial(_fit_and_save, examples, issue, folder) for issue in ISSUES),
        )

    store.publish(fit_all)


def tag_issues(
    reviews: DataFrame, store: VersionedFolder, threshold: float = ISSUE_THRESHOLD
) -> DataFrame:
    """Return one row per review and issue, with the complaint probability from the stored model."""
    scored = _predict_probabilities(reviews, store, list(ISSUES)).unpivot(
        "review_id", list(ISSUES), "issue", "classes"
    )
    probability = col("classes")[1]
    flagged = probability >= threshold
    return scored.select(
        "review_id", "issue", probability.alias("probability"), flagged.alias("flagged")
    )


def _fit_and_save(examples: DataFrame, label: str, folder: str) -> None:
    # Regularization is mostly L1: few terms are predictive, and a few percent of the labels are wrong.
    estimator = LogisticRegression(
        labelCol=label,
        regParam=0.002,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=30,
    )
    estimator.fit(examples.dropna(subset=label)).save(f"{folder}/{label}")


def _predict_probabilities(
    reviews: DataFrame, store: VersionedFolder, labels: list[str]
) -> DataFrame:
    """Return each review's ID and one array of class probabilities per stored model."""
    folder = store.current()
    if folder is None:
        raise FileNotFoundError(f"No model has been stored in {store.path}")
    models = run_concurrently(
        store.spark,
        (
            partial(LogisticRegressionModel.load, f"{folder}/{label}")
            for label in labels
        ),
    )
    scored = with_text_features(
        reviews.select("review_id", "review_text"), models[0].numFeatures
    )
    for label, model in zip(labels, models):
        scored = (
            model.setProbabilityCol(label)
            .setRawPredictionCol("")
            .setPredictionCol("")
            .transform(scored)
        )
    return scored.select(
        "review_id", *(vector_to_array(label).alias(label) for label in labels)
    )


def _split_reviews_at_cutoff(
    spark: SparkSession, data_dir: str, training_cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    data = open_chain(spark, data_dir)
    is_before_cutoff = coalesce(col("review_timestamp") < training_cutoff, lit(False))
    return data.fact_reviews().filter(is_before_cutoff), data.read(REVIEWS).filter(
        ~is_before_cutoff
    ).dropna(subset="review_text")


def run_learn_review_sentiment(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    training_cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and store a sentiment model on labelled reviews before the cutoff, then classify the rest."""
    store = (warehouse or Warehouse.scratch(spark)).artifact("sentiment_model")
    training_reviews, new_reviews = _split_reviews_at_cutoff(
        spark, data_dir, training_cutoff
    )
    train_sentiment_model(training_reviews, store)
    return classify_sentiment(new_reviews, store)


def run_learn_review_issues(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    training_cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and store the four issue models on labelled reviews before the cutoff, then tag the rest."""
    store = (warehouse or Warehouse.scratch(spark)).artifact("issue_models")
    training_reviews, new_reviews = _split_reviews_at_cutoff(
        spark, data_dir, training_cutoff
    )
    train_issue_models(training_reviews, store)
    return tag_issues(new_reviews, store)
