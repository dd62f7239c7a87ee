"""Recover rows rejected by data quality rules when the error is an unambiguous formatting issue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    isnull,
    lit,
    regexp_extract,
    size,
    when,
)

from galley.functions.money import to_money
from galley.functions.orders import line_total
from galley.functions.reviews import parse_reply
from galley.functions.text import fold_text
from galley.operators.columns import evaluate_once
from galley.operators.expectations import expect_or_drop, failed_rules
from galley.plans import facts
from galley.plans.chain_data import ChainData, open_chain
from galley.schemas import ISSUE_FLAGS, REVIEWS, SENTIMENTS


def repair_rejected_orders(bronze_orders: DataFrame) -> DataFrame:
    """Repair rejected orders and return those that now pass every rule, as fact rows with `repaired_rules`.

    Payment method and status are trimmed and lowercased. A missing or unparseable total is replaced with the sum
    of the order lines, if all of them are valid. A zero or negative total may be a refund and is left unchanged.
    """
    orders = facts.prepare_orders(facts.with_lines(bronze_orders))
    rejected = evaluate_once(
        orders, "failures", failed_rules(facts.ORDER_RULES)
    ).filter(size("failures") > 0)
    derived_total = when(
        size("kept_lines") == col("item_count"), to_money(line_total(col("kept_lines")))
    )
    repairs = {name: fold_text(name) for name in ("payment_method", "order_status")}
    repairs["total_amount"] = coalesce("total_amount", derived_total)
    repaired = expect_or_drop(
        facts.with_valid_lines(rejected).withColumns(repairs), facts.ORDER_RULES
    )
    return repaired.select(
        *facts.ORDER_COLUMNS, array_join("failures", ",").alias("repaired_rules")
    )


def recover_model_replies(analyzed_reviews: DataFrame) -> DataFrame:
    """Return the `fault` and any recoverable classification for each review with text but no valid sentiment.

    Lenient parsing extracts a JSON object from a code fence or surrounding text and matches the sentiment
    case-insensitively. Only reviews that are not `salvaged` need to be sent to the model again.
    """
    reply = col("analysis_json")
    parsed = evaluate_once(
        analyzed_reviews.dropna(subset="review_text"), "strict", parse_reply(reply)
    )
    invalid = parsed.filter(
        ~coalesce(col("strict.sentiment").isin(*SENTIMENTS), lit(False))
    )
    reparsed = evaluate_once(
        invalid,
        "lenient",
        parse_reply(regexp_extract(reply, r"(?s)^[^{]*+(\{.*\})", 1)),
    )
    sentiment = fold_text("lenient.sentiment")
    is_recovered = coalesce(sentiment.isin(*SENTIMENTS), lit(False))
    failure_reason = (
        when(reply.isNull(), "no_reply")
        .when(isnull("lenient"), "broken_json")
        .when(~is_recovered, "unknown_sentiment")
        .when(isnull("strict"), "wrapped")
        .otherwise("misspelled_sentiment")
    )
    return reparsed.select(
        "review_id",
        failure_reason.alias("fault"),
        is_recovered.alias("salvaged"),
        when(is_recovered, sentiment).alias("sentiment"),
        *(
            when(is_recovered, col(f"lenient.{flag}").try_cast("boolean")).alias(flag)
            for flag in ISSUE_FLAGS
        ),
    )


def run_repair_rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected orders that are valid after repair and ready to be replayed."""
    return repair_rejected_orders(open_chain(spark, data_dir).bronze_orders())


def run_salvage_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose invalid model replies and recover classifications where possible, without calling the model again."""
    data = ChainData(spark, data_dir)
    return recover_model_replies(data.recorded_analysis(data.read(REVIEWS)))
