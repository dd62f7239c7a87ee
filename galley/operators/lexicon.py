"""An offline, lexicon-based review sentiment classifier with negation handling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

from galley.operators.columns import evaluate_once

NEGATIONS = ("not", "never", "no")

_NEGATION_PREFIX = "not "


@dataclass(frozen=True)
class Lexicon:
    """Sentiment word lists. Words must contain only lowercase ASCII letters.

    `bad` maps each issue to its negative words; `missed` maps it to the positive words that indicate it when negated.
    """

    good: Sequence[str]
    bad: Mapping[str, Sequence[str]]
    missed: Mapping[str, Sequence[str]]
    negations: Sequence[str]

    def __post_init__(self):
        for word in (*self.good, *self.bad_words, *self.negations):
            if not (word.isascii() and word.isalpha() and word.islower()):
                raise ValueError(
                    f"{word!r} can never match: words are runs of lower-case ASCII letters"
                )

    @property
    def bad_words(self) -> list[str]:
        return [word for words in self.bad.values() for word in words]

    def evidence(self, issue: str) -> list[str]:
        return [
            *self.bad[issue],
            *(_NEGATION_PREFIX + word for word in self.missed.get(issue, ())),
        ]


DEFAULT_LEXICON = Lexicon(
    good=("tasty", "fresh", "lovely", "superb", "generous"),
    bad={
        "delivery": ("late", "spilled"),
        "food_quality": ("stale", "burnt", "bland", "cold"),
        "pricing": ("overpriced", "expensive"),
        "portion_size": ("tiny", "skimpy"),
    },
    missed={"food_quality": ("tasty", "fresh"), "portion_size": ("generous",)},
    negations=NEGATIONS,
)


def classify_reviews(
    reviews: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Add a `verdict` struct of score, sentiment, and a flag and reason per issue; null if `review_text` is null.

    A positive word scores 1, a negative or negated positive word -1, and a negated negative word 0. An issue's
    reason is the first phrase in the text that indicates it.
    """
    mentions = col("_mentions")

    def count(phrases: Sequence[str]) -> Column:
        return array_size(F.filter(mentions, lambda phrase: phrase.isin(*phrases)))

    score = count(lexicon.good) - count(
        [*lexicon.bad_words, *(_NEGATION_PREFIX + word for word in lexicon.good)]
    )
    sentiment = (
        when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")
    )
    fields = [score.alias("score"), sentiment.alias("sentiment")]
    for issue in lexicon.bad:
        reason = get(array_intersect(mentions, lit(lexicon.evidence(issue))), 0)
        fields.append(reason.isNotNull().alias(f"issue_{issue}"))
        fields.append(coalesce(reason, lit("")).alias(f"issue_{issue}_reason"))
    mentions_df = evaluate_once(
        reviews, "_mentions", _mentions(col("review_text"), lexicon)
    )
    return mentions_df.withColumn(
        "verdict", when(mentions.isNotNull(), struct(*fields))
    ).drop("_mentions")


def _mentions(text: Column, lexicon: Lexicon) -> Column:
    """Extract the lexicon words from `text` in order, lowercased, with negated words normalized to 'not <word>'."""

    def any_of(words: Sequence[str]) -> str:
        return f"(?:{'|'.join(words)})" if words else "(?!)"

    negation_pattern = any_of(lexicon.negations)
    word_pattern = any_of([*lexicon.good, *lexicon.bad_words])
    pattern = f"(?i)(?<![a-z])(?:{negation_pattern}[^a-z]++)?{word_pattern}(?![a-z])"
    phrases = regexp_extract_all(text, lit(pattern), 0)
    return transform(
        phrases,
        lambda phrase: lower(
            regexp_replace(phrase, "(?i)^[a-z]+[^a-z]+", _NEGATION_PREFIX)
        ),
    )
