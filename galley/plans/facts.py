"""The three silver fact tables and their data quality rules. All functions support batch and streaming input."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    to_json,
    when,
)

from galley.functions.money import to_money
from galley.functions.orders import (
    PRICE_FIELDS,
    round_line_prices,
    item_count,
    parse_items,
)
from galley.functions.reviews import parse_reply, review_prompt
from galley.functions.times import day_name, is_weekend, utc_date, utc_hour
from galley.operators.columns import evaluate_once
from galley.operators.expectations import Rules, column_rules, expect_or_drop
from galley.operators.lexicon import DEFAULT_LEXICON, Lexicon, classify_reviews
from galley.operators.model_calls import TextModel, query_model
from galley.operators.skew import BROADCAST_LIMIT
from galley.schemas import (
    ISSUE_FLAGS,
    ORDER_LINE_FIELDS,
    SENTIMENTS,
    CLASSIFICATION_FIELDS,
)
from galley.session import estimated_bytes, materialize

# Accepted values. Some point-of-sale systems write `confirm` instead of `confirmed`.
ORDER_STATUSES = (
    "pending",
    "confirm",
    "confirmed",
    "preparing",
    "ready",
    "delivered",
    "completed",
)
PAYMENT_METHODS = ("cash", "card", "wallet")

# Column conditions that a row must satisfy to be valid. Each rule is named `valid_<column>`.
ORDER_RULES = column_rules(
    order_id="IS NOT NULL",
    order_timestamp="IS NOT NULL",
    customer_id="IS NOT NULL",
    restaurant_id="IS NOT NULL",
    item_count="> 0",
    total_amount="> 0",
    order_status=f"IN {ORDER_STATUSES}",
    payment_method=f"IN {PAYMENT_METHODS}",
)
_LINE_CONDITIONS = {
    "order_id": "IS NOT NULL",
    "item_id": "IS NOT NULL",
    "restaurant_id": "IS NOT NULL",
    "order_timestamp": "IS NOT NULL",
    "quantity": "> 0",
    "unit_price": "> 0",
    "subtotal": "> 0",
}
LINE_RULES = column_rules(**_LINE_CONDITIONS)
REVIEW_RULES = column_rules(sentiment=f"IN {SENTIMENTS}", rating="> 0")
FACT_RULES = {
    "fact_orders": ORDER_RULES,
    "fact_order_items": LINE_RULES,
    "fact_reviews": REVIEW_RULES,
}

ORDER_COLUMNS = (
    "order_id",
    "order_timestamp",
    "order_date",
    "order_hour",
    "day_of_week",
    "is_weekend",
    "restaurant_id",
    "customer_id",
    "order_type",
    "item_count",
    "total_amount",
    "payment_method",
    "order_status",
)
LINE_COLUMNS = (
    "order_id",
    "item_id",
    "restaurant_id",
    "order_timestamp",
    "order_date",
    "item_name",
    "item_category",
    "quantity",
    "unit_price",
    "subtotal",
)
REVIEW_COLUMNS = (
    "review_id",
    "order_id",
    "customer_id",
    "restaurant_id",
    "rating",
    "review_text",
    "analysis_json",
    *CLASSIFICATION_FIELDS,
    "review_timestamp",
)

# Adds `analysis_json`, the classification as a JSON string, to reviews. It may also add `classified_by`, the
# classifier's name, and `refusal`, the reason a model declined to answer. See the `analyze_*` functions.
ReviewAnalysis = Callable[[DataFrame], DataFrame]


def with_lines(orders: DataFrame) -> DataFrame:
    """Parse the `items` of bronze orders into a `lines` array, which both order fact tables reuse if present."""
    if "lines" in orders.columns:
        return orders
    return evaluate_once(orders, "lines", parse_items(col("items"))).drop("items")


def with_valid_lines(orders: DataFrame) -> DataFrame:
    """Add `kept_lines`: the order's `lines`, with prices rounded to cents, that pass the rules on line-level fields."""
    predicates = (
        f"line.{name} {condition}"
        for name, condition in _LINE_CONDITIONS.items()
        if name in ORDER_LINE_FIELDS
    )
    valid_lines = expr(f"filter(kept_lines, line -> {' AND '.join(predicates)})")
    return evaluate_once(
        orders.withColumn("kept_lines", round_line_prices(col("lines"))),
        "kept_lines",
        valid_lines,
    )


def with_calendar_columns(orders: DataFrame) -> DataFrame:
    """Add the UTC date, hour, weekday and weekend flag of `order_timestamp`."""
    dated = orders.withColumns(
        {
            "order_date": utc_date("order_timestamp"),
            "order_hour": utc_hour("order_timestamp"),
        }
    )
    return dated.withColumns(
        {"day_of_week": day_name("order_date"), "is_weekend": is_weekend("order_date")}
    )


def prepare_orders(orders: DataFrame) -> DataFrame:
    """Add the order fact columns to bronze orders without applying quality rules."""
    line_count = (
        array_size("lines") if "lines" in orders.columns else item_count(col("items"))
    )
    orders_with_count = evaluate_once(orders, "item_count", line_count)
    return with_calendar_columns(
        evaluate_once(orders_with_count, "total_amount", to_money(col("total_amount")))
    )


def filter_valid_orders(
    prepared_orders: DataFrame, *keep: str, rules: Rules = ORDER_RULES
) -> DataFrame:
    """Return the `prepare_orders` rows that pass every rule, with the `keep` columns followed by the fact columns."""
    return expect_or_drop(prepared_orders, rules).select(*keep, *ORDER_COLUMNS)


def fact_orders(orders: DataFrame, *keep: str, rules: Rules = ORDER_RULES) -> DataFrame:
    """Return one row per valid bronze order, without deduplicating."""
    return filter_valid_orders(prepare_orders(orders), *keep, rules=rules)


def cast_line_prices(lines: DataFrame) -> DataFrame:
    """Cast the prices of exploded order lines to cent precision, as the line rules expect."""
    for price_field in PRICE_FIELDS:
        lines = evaluate_once(lines, price_field, to_money(col(price_field)))
    return lines


def explode_items(orders: DataFrame) -> DataFrame:
    """Explode bronze orders into one row per order line without applying quality rules."""
    lines = (
        with_lines(orders)
        .withColumn("order_date", utc_date("order_timestamp"))
        .select("*", inline("lines"))
    )
    return cast_line_prices(lines.drop("lines")).withColumnsRenamed(
        {"name": "item_name", "category": "item_category"}
    )


def fact_order_items(orders: DataFrame, rules: Rules = LINE_RULES) -> DataFrame:
    """Return one row per valid line of the bronze orders, including lines of orders that `fact_orders` rejects."""
    return expect_or_drop(explode_items(orders), rules).select(*LINE_COLUMNS)


def order_facts(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the order and order line facts. The JSON is parsed once and materialized, so both are cheap to reuse."""
    parsed = materialize(
        prepare_orders(with_lines(orders)).select(*ORDER_COLUMNS, "lines")
    )
    return filter_valid_orders(parsed), fact_order_items(parsed)


def analyze_with_model(
    reviews: DataFrame, model_factory: Callable[[], TextModel], name: str = "model"
) -> DataFrame:
    """Use a text model to classify every review that has text, and include the `prompt` in the output."""
    prompts = reviews.withColumn("prompt", review_prompt(col("review_text")))
    responses = prompts.withColumn("_answer", query_model(col("prompt"), model_factory))
    columns = {
        "analysis_json": col("_answer.reply"),
        "refusal": col("_answer.refusal"),
        "classified_by": lit(name),
    }
    return responses.withColumns(columns).drop("_answer")


def analyze_from_replies(
    reviews: DataFrame, replies: DataFrame, broadcast_limit: int = BROADCAST_LIMIT
) -> DataFrame:
    """Join reviews to recorded model replies, given as a table of `review_id` and `reply_text`.

    For a small batch of reviews and a large reply table, a broadcast semi join filters the replies before any shuffle.
    """
    review_ids = reviews.select("review_id")
    if not reviews.isStreaming and estimated_bytes(
        review_ids
    ) <= broadcast_limit < estimated_bytes(replies):
        replies = replies.join(broadcast(review_ids), "review_id", "left_semi")
    reply = when(isnotnull("review_text"), col("reply_text"))
    columns = {"analysis_json": reply, "classified_by": lit("recorded_replies")}
    return (
        reviews.join(replies, "review_id", "left")
        .withColumns(columns)
        .drop("reply_text")
    )


def analyze_with_lexicon(
    reviews: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Classify reviews with a lexicon when no model is available, using the same format as a model reply."""
    columns = {
        "analysis_json": to_json(col("verdict").dropFields("score")),
        "classified_by": lit("word_lists"),
    }
    return classify_reviews(reviews, lexicon).withColumns(columns).drop("verdict")


def with_provenance(analyzed: DataFrame) -> DataFrame:
    """Add `classified_by` and `refusal` as null columns if the analysis did not provide them."""
    missing_columns = {"classified_by", "refusal"} - set(analyzed.columns)
    return analyzed.withColumns(
        {name: lit(None).cast("string") for name in missing_columns}
    )


def extract_review_analysis(analyzed: DataFrame) -> DataFrame:
    """Extract the sentiment, issue flags and reasons from `analysis_json`. Flags that fail a boolean cast are null."""
    parsed = evaluate_once(
        analyzed, "_reply", parse_reply(col("analysis_json"))
    ).select("*", "_reply.*")
    return parsed.drop("_reply").withColumns(
        {flag: col(flag).try_cast("boolean") for flag in ISSUE_FLAGS}
    )


def filter_valid_reviews(analyzed: DataFrame, rules: Rules = REVIEW_RULES) -> DataFrame:
    """Return analyzed reviews with a valid sentiment and rating, keeping both the raw reply and its parsed fields."""
    return expect_or_drop(extract_review_analysis(analyzed), rules).select(
        *REVIEW_COLUMNS
    )


def fact_reviews(
    reviews: DataFrame, analyze: ReviewAnalysis, rules: Rules = REVIEW_RULES
) -> DataFrame:
    """Analyze the reviews, then apply `filter_valid_reviews`."""
    return filter_valid_reviews(analyze(reviews), rules)
