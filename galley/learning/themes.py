"""Discovery of recurring complaint themes in negative reviews, without a predefined topic list."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    log,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from galley.functions.text import sentences, word_pairs, words
from galley.operators.columns import evaluate_once
from galley.operators.lexicon import NEGATIONS
from galley.operators.ordering import first_per_key
from galley.operators.skew import join_lookup, salted_join
from galley.plans.chain_data import open_chain
from galley.schemas import ISSUE_FLAGS, ISSUES
from galley.session import checkpoint, materialize

NO_THEME = "(other)"
NUM_THEME_KEYWORDS = 5

# Minimum log-likelihood ratio for a term's association with negative reviews to be significant at the 0.1% level.
_KEYNESS_THRESHOLD = 10.83
_SENTENCE_KEY = ["review_id", "place"]


def split_sentences(reviews: DataFrame) -> DataFrame:
    """Return one row per sentence with its text (`quote`), ordered content `words` and a `negated` flag."""
    stop_words = [
        word
        for word in StopWordsRemover.loadDefaultStopWords("english")
        if word not in NEGATIONS
    ]
    content_words = expr(
        f"filter(words, word -> word NOT IN ({', '.join(map(repr, stop_words))}))"
    )
    exploded_sentences = posexplode(sentences(col("review_text"))).alias(
        "place", "quote"
    )
    sentences_df = reviews.select("review_id", "is_negative", exploded_sentences)
    tokenized = evaluate_once(sentences_df, "words", words(col("quote")))
    return tokenized.withColumns(
        {
            "words": content_words,
            "negated": arrays_overlap("words", lit(list(NEGATIONS))),
        }
    )


def extract_complaint_terms(
    sentences_df: DataFrame, min_ratio: float = 2.0
) -> DataFrame:
    """Return unigrams and bigrams at least `min_ratio` times as frequent in negative reviews as in other reviews.

    This excludes filler words and dish names. Each term's `keyness` is the log-likelihood ratio from Dunning,
    "Accurate Methods for the Statistics of Surprise and Coincidence" (1993).
    """
    count_exprs = (
        count_if("is_negative").alias("negative"),
        count_if(~col("is_negative")).alias("other"),
    )
    totals = sentences_df.agg(*count_exprs).head()
    negative_share = (totals.negative + 1) / (totals.negative + totals.other + 2)
    negative = col("negative")
    other = col("other")

    def llr_component(observed: Column, share: float) -> Column:
        return coalesce(
            2 * observed * log(observed / ((negative + other) * share)), lit(0.0)
        )

    return (
        sentences_df.select("is_negative", _explode_terms())
        .groupBy("term")
        .agg(*count_exprs)
        .filter(negative / negative_share >= min_ratio * other / (1 - negative_share))
        .select(
            "term",
            (
                llr_component(negative, negative_share)
                + llr_component(other, 1 - negative_share)
            ).alias("keyness"),
        )
        .filter(col("keyness") >= _KEYNESS_THRESHOLD)
    )


def find_themes(sentences_df: DataFrame, min_sentences: int) -> DataFrame:
    """Return themes with at least `min_sentences` sentences, with their `size` and keywords (`typical`).

    Each negative review sentence is assigned to its complaint term with the highest keyness, preferring bigrams to
    unigrams. Keywords are sorted by descending frequency and must occur in at least half of the theme's sentences,
    which excludes misspellings and incidental dish names.
    """
    mentions = sentences_df.filter("is_negative").select(
        *_SENTENCE_KEY, "words", "negated", _explode_terms()
    )
    term_order = [~col("term").contains(" "), -col("keyness"), "term"]
    top_terms = checkpoint(
        first_per_key(
            salted_join(mentions, extract_complaint_terms(sentences_df), ["term"]),
            _SENTENCE_KEY,
            term_order,
        )
    )
    mostly_negated = 2 * count_if("negated") > count("*")
    term_counts = top_terms.groupBy("term").agg(
        count("*").alias("size"), mostly_negated.alias("negated")
    )
    frequent_terms = materialize(term_counts.filter(col("size") >= min_sentences))
    word_counts = (
        join_lookup(
            top_terms.select(*_SENTENCE_KEY, "term", "words"), frequent_terms, ["term"]
        )
        .withColumn("word", explode(array_distinct("words")))
        .groupBy("term", "size", "negated", "word")
        .count()
        .filter(2 * col("count") >= col("size"))
    )
    rank = row_number().over(Window.partitionBy("term").orderBy(desc("count"), "word"))
    keywords = word_counts.withColumn("rank", rank).filter(
        col("rank") <= NUM_THEME_KEYWORDS
    )
    sorted_keywords = sort_array(collect_list(struct("rank", "word")))["word"]
    return keywords.groupBy(col("term").alias("theme"), "size", "negated").agg(
        sorted_keywords.alias("typical")
    )


def discover_complaint_themes(
    reviews: DataFrame, min_sentences: int = 3, min_issue_overlap: float = 0.8
) -> DataFrame:
    """Return one row per theme and negative review in the review fact table, with a supporting sentence.

    Each sentence is assigned to the theme with the highest keyword coverage, provided that coverage exceeds 50% and
    their `negated` flags match. A review can have several themes; one without a match is assigned to `(other)`.
    `fixed_issue` names an issue flagged on at least a fraction `min_issue_overlap` of the theme's reviews. It is null
    for themes that the predefined flags do not cover.
    """
    is_negative = (col("sentiment") == "negative").alias("is_negative")
    reviews = checkpoint(
        reviews.select("review_id", "review_text", is_negative, *ISSUE_FLAGS)
    )
    sentences_df = checkpoint(split_sentences(reviews))
    themes = materialize(find_themes(sentences_df, min_sentences))
    sentence_words = sentences_df.filter("is_negative").withColumn(
        "word", explode(array_distinct("words"))
    )
    matches = (
        join_lookup(
            sentence_words,
            materialize(themes.withColumn("word", explode("typical"))),
            ["word", "negated"],
        )
        .groupBy(*_SENTENCE_KEY, "quote", "theme", "size")
        .agg(F.sum(1 / size("typical")).alias("fit"))
        .filter("fit > 0.5")
    )
    best_matches = first_per_key(
        matches, _SENTENCE_KEY, [-F.round("fit", 6), -col("size"), "theme"]
    )
    theme_quotes = first_per_key(
        best_matches, ["review_id", "theme"], ["place"]
    ).select("review_id", "theme", "quote")
    negative_reviews = reviews.filter("is_negative").select("review_id", *ISSUE_FLAGS)
    review_themes = checkpoint(
        negative_reviews.join(theme_quotes, "review_id", "left").fillna(
            {"theme": NO_THEME}
        )
    )

    matching_issues = (
        when(count_if(f"issue_{issue}") >= min_issue_overlap * count("*"), issue)
        for issue in ISSUES
    )
    totals = review_themes.groupBy("theme").agg(
        count("*").alias("theme_reviews"),
        coalesce(*matching_issues).alias("fixed_issue"),
    )
    theme_keywords = themes.withColumn("typical_words", array_join("typical", ", "))
    theme_summaries = materialize(totals.join(theme_keywords, "theme", "left"))
    return join_lookup(review_themes, theme_summaries, ["theme"]).select(
        "theme", "typical_words", "theme_reviews", "fixed_issue", "review_id", "quote"
    )


def _explode_terms() -> Column:
    return explode(array_union("words", word_pairs(col("words")))).alias("term")


def run_discover_complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring themes in negative reviews, with their keywords and matching reviews."""
    return discover_complaint_themes(open_chain(spark, data_dir).fact_reviews())
