"""Review classification with a hosted language model if configured, otherwise a locally trained n-gram model.

The n-gram model is not an LLM. It is a Naive Bayes sentiment classifier over unigrams and bigrams that derives its
labels from star ratings, so it needs neither manual annotation nor an external service.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    get,
    lit,
    min_by,
    posexplode,
    struct,
    to_json,
    when,
)

from galley.functions.text import sentences
from galley.learning.text_features import build_training_examples, with_text_features
from galley.plans.bronze import stream_snapshot
from galley.plans.review_analysis import (
    MODEL_URL_SETTING,
    get_hosted_analysis,
    stream_review_classifications,
)
from galley.schemas import REVIEWS, SENTIMENTS
from galley.sources.interfaces import FILES_PER_BATCH
from galley.sources.parquet import ParquetFolder
from galley.sources.sinks import BATCH_ID, run_available_now
from galley.sources.versions import VersionedFolder
from galley.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

NGRAM_MODEL = "ngram_model"

# Word-prefix patterns that indicate a mention of each issue category, whether positive or negative.
ISSUE_KEYWORDS = {
    "delivery": (
        "deliver",
        "courier",
        "rider",
        r"late\b",
        "delay",
        "wait",
        "arriv",
        "spill",
        "leak",
        "wrong",
        "missing",
    ),
    "food_quality": (
        "fresh",
        "stale",
        "burnt",
        "bland",
        "cold",
        "raw",
        "soggy",
        "greasy",
        "salt",
        "texture",
        "flavo",
        "overcook",
        "undercook",
    ),
    "pricing": (
        "price",
        "overpriced",
        "expensive",
        "cost",
        "bill",
        "charge",
        "money",
        "value",
    ),
    "portion_size": (
        "portion",
        "serving",
        "helping",
        "tiny",
        "small",
        "skimpy",
        "generous",
        "hungry",
        "quantity",
    ),
}

_POSITIVE, _NEUTRAL, _NEGATIVE = map(
    SENTIMENTS.index, ("positive", "neutral", "negative")
)


def train_ngram_model(reviews: DataFrame, model_store: VersionedFolder) -> None:
    """Train and publish a Naive Bayes sentiment model on unigrams and bigrams, with labels from star ratings."""
    rated_df = reviews.dropna(subset="review_text").filter(col("rating").between(1, 5))
    label = (
        when(col("rating") > 3, _POSITIVE)
        .when(col("rating") < 3, _NEGATIVE)
        .otherwise(_NEUTRAL)
    )
    train_df = build_training_examples(
        rated_df.select("review_text", label.alias("label")), classes=len(SENTIMENTS)
    )
    model_store.publish(NaiveBayes(smoothing=0.1).fit(train_df).save)


def analyze_with_ngram_model(
    reviews: DataFrame,
    model: NaiveBayesModel,
    subjects: Mapping[str, Sequence[str]] = ISSUE_KEYWORDS,
) -> DataFrame:
    """Classify a batch of reviews with text, returning `review_id` and `analysis_json` in the hosted model's format.

    Sentiment is predicted from the full text. A sentence is a complaint if it matches an issue's keywords and has a
    higher likelihood under the negative class than the positive one; the first such sentence is quoted as the reason.
    """
    text = col("review_text")
    text_and_sentences = posexplode(array_prepend(sentences(text), text)).alias(
        "place", "review_text"
    )
    predictions_df = model.transform(
        with_text_features(
            reviews.select("review_id", text_and_sentences), model.numFeatures
        )
    )
    scores = vector_to_array("rawPrediction")
    is_negative = scores[_NEGATIVE] - scores[_POSITIVE] > float(
        model.pi[_NEGATIVE] - model.pi[_POSITIVE]
    )
    flagged_df = predictions_df.withColumn(
        "complains", (col("place") > 0) & is_negative
    )

    sentiment_index = F.max(when(col("place") == 0, col("prediction"))).cast("int")
    response_fields = [get(lit(list(SENTIMENTS)), sentiment_index).alias("sentiment")]
    for issue, prefixes in subjects.items():
        is_complaint = col("complains") & text.rlike(rf"(?i)\b(?:{'|'.join(prefixes)})")
        reason = min_by(text, when(is_complaint, col("place")))
        response_fields.append(reason.isNotNull().alias(f"issue_{issue}"))
        response_fields.append(coalesce(reason, lit("")).alias(f"issue_{issue}_reason"))
    responses_df = flagged_df.groupBy("review_id").agg(
        to_json(struct(*response_fields)).alias("analysis_json")
    )
    return responses_df.withColumn("classified_by", lit(NGRAM_MODEL))


def run_classify_reviews_by_language_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Classify new reviews and extract complaint reasons; `classified_by` records which language model was used.

    If no hosted model is configured, this falls back to the warehouse's n-gram model, which is trained on the first
    run. A failed batch is reprocessed, so a small `files_per_batch` limits the cost of a retry.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    source = ParquetFolder(spark, data_dir)
    analyze = get_hosted_analysis(spark)
    if analyze is None:
        log.warning(
            "%s is not set, so the n-gram model classifies the reviews, not a hosted one",
            MODEL_URL_SETTING,
        )
        model_store = warehouse.artifact(NGRAM_MODEL)
        if model_store.current() is None:
            train_ngram_model(source.spread(source.read(REVIEWS), REVIEWS), model_store)
        analyze = partial(
            analyze_with_ngram_model, model=NaiveBayesModel.load(model_store.current())
        )
    target = warehouse.silver.table("review_verdicts")
    run_available_now(
        stream_review_classifications(
            stream_snapshot(source, REVIEWS, warehouse, files_per_batch),
            analyze,
            target,
        )
    )
    return target.read().drop(BATCH_ID)
