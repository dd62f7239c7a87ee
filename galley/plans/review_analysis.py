"""Jobs that classify reviews with a language model or a lexicon."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from galley.functions.reviews import REVIEW_INSTRUCTION
from galley.operators.lexicon import DEFAULT_LEXICON, Lexicon, classify_reviews
from galley.operators.model_calls import TextModel
from galley.plans.facts import (
    ReviewAnalysis,
    analyze_with_model,
    extract_review_analysis,
    with_provenance,
)
from galley.schemas import REVIEWS, CLASSIFICATION_FIELDS
from galley.session import checkpoint, empty_like
from galley.sources.parquet import ParquetFolder
from galley.sources.sinks import foreach_batch, create_batch_table, write_batch
from galley.sources.text_models import ChatEndpoint, DryRunModel
from galley.sources.warehouse import Table

MODEL_URL_SETTING = "spark.galley.model.url"
MODEL_NAME_SETTING = "spark.galley.model.name"
DRY_RUN_MODEL_FACTORY = partial(DryRunModel, REVIEW_INSTRUCTION)


def get_hosted_analysis(spark: SparkSession) -> ReviewAnalysis | None:
    """Return an analysis function for the model in the session config, or None if no endpoint is configured."""
    url = spark.conf.get(MODEL_URL_SETTING, None)
    if url is None:
        return None
    model_name = spark.conf.get(MODEL_NAME_SETTING)
    return partial(
        analyze_with_model,
        model_factory=partial(ChatEndpoint, url, model_name),
        name=model_name,
    )


def stream_review_classifications(
    reviews: DataFrame, analyze: ReviewAnalysis, target: Table
) -> DataStreamWriter:
    """Append a classification for each new review with text. Invalid replies and refusals are kept with null fields."""

    def classify_batch(batch: DataFrame) -> DataFrame:
        analyzed = extract_review_analysis(with_provenance(analyze(batch)))
        return analyzed.select(
            "review_id",
            "classified_by",
            *CLASSIFICATION_FIELDS,
            "analysis_json",
            "refusal"
        )

    texts = reviews.select("review_id", "review_text").dropna(subset="review_text")
    create_batch_table(target, classify_batch(empty_like(texts)))
    return foreach_batch(
        texts,
        target,
        lambda batch, batch_id: write_batch(target, classify_batch(batch), batch_id),
    )


def run_query_review_model(
    spark: SparkSession,
    data_dir: str,
    model_factory: Callable[[], TextModel] = DRY_RUN_MODEL_FACTORY,
) -> DataFrame:
    """Return each review's prompt and raw model reply. The default dry-run model only counts input characters."""
    reviews = ParquetFolder(spark, data_dir).read(REVIEWS)
    # Checkpoint the replies so that actions on the result do not call the model again.
    return checkpoint(
        analyze_with_model(reviews, model_factory).select(
            "review_id", "prompt", "analysis_json"
        )
    )


def run_classify_reviews_by_lexicon(
    spark: SparkSession, data_dir: str, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Return the lexicon-based score, sentiment and complaints for every review with text."""
    reviews = ParquetFolder(spark, data_dir).read(REVIEWS).dropna(subset="review_text")
    return classify_reviews(reviews, lexicon).select("review_id", "verdict.*")
