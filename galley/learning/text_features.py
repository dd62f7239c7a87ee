"""Feature hashing for review text, which keeps model size independent of vocabulary size."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat

from galley.functions.text import word_pairs, words
from galley.operators.columns import evaluate_once
from galley.session import checkpoint, create_literal_df

NUM_HASH_FEATURES = 2**15


def with_text_features(
    reviews: DataFrame, num_features: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Add `features`, a binary vector of hashed unigrams and bigrams of `review_text`. Bigrams capture negation."""
    tokenized = evaluate_once(reviews, "words", words(col("review_text")))
    terms = tokenized.withColumn("terms", concat("words", word_pairs(col("words"))))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(terms).drop("words", "terms")


def build_training_examples(labelled: DataFrame, classes: int) -> DataFrame:
    """Replace `review_text` with its feature vector. All other columns must hold class indices.

    One row with empty text is added per class, so the model also covers classes missing from the training data.
    """
    label_cols = [name for name in labelled.columns if name != "review_text"]
    schema = ", ".join(["review_text string", *(f"{name} int" for name in label_cols)])
    placeholders = create_literal_df(
        labelled.sparkSession,
        [("", *[label] * len(label_cols)) for label in range(classes)],
        schema,
    )
    return checkpoint(
        with_text_features(labelled.unionByName(placeholders))
        .drop("review_text")
        .hint("rebalance")
    )
