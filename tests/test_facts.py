"""Tests for the three fact tables on hand-written rows. Malformed messages and model replies are synthetic."""

from datetime import date
from decimal import Decimal

from galley.plans import facts
from galley.plans.bronze import union_orders
from galley.schemas import HISTORICAL_ORDERS, MODEL_REPLIES, ORDER_EVENTS, REVIEWS
from tests.building import (
    make_df,
    line,
    message,
    order,
    make_order_payload,
    reply,
    review,
)
from tests.comparing import rows


def bronze(spark, historical_orders=(), values=()):
    messages = make_df(
        spark,
        ORDER_EVENTS,
        [message(offset, value) for offset, value in enumerate(values)],
    )
    return union_orders(
        messages, make_df(spark, HISTORICAL_ORDERS, list(historical_orders))
    )


def build_review_fact(spark, reviews: list[dict], replies: dict[str, str]):
    reply_df = make_df(
        spark,
        MODEL_REPLIES,
        [{"review_id": key, "reply_text": text} for key, text in replies.items()],
    )
    return facts.fact_reviews(
        make_df(spark, REVIEWS, reviews),
        lambda df: facts.analyze_from_replies(df, reply_df),
    )


def test_fact_orders_uses_utc_dates_and_rounds_amounts_to_cents(spark):
    payload = make_order_payload(
        timestamp="2026-03-09T02:30:00+04:00",
        total_amount=1.005,
        items=[line(), line(quantity=0)],
    )
    fact_df = facts.fact_orders(bronze(spark, values=[payload]))
    result = fact_df.select(
        "order_date",
        "order_hour",
        "day_of_week",
        "is_weekend",
        "item_count",
        "total_amount",
    )
    assert rows(result) == [(date(2026, 3, 8), 22, "Sunday", True, 2, Decimal("1.01"))]


def test_drops_orders_that_fail_any_rule(spark):
    invalid_cases = [
        {"order_id": None},
        {"timestamp": "soon"},
        {"customer_id": None},
        {"restaurant_id": None},
        {"items": []},
        {"total_amount": 0.004},
        {"order_status": "cancelled"},
        {"payment_method": "CARD"},
    ]
    valid_payloads = [
        make_order_payload("A", order_status="confirm"),
        make_order_payload("B", order_status="confirmed", order_type="drone"),
    ]
    orders = bronze(
        spark,
        values=[make_order_payload(**overrides) for overrides in invalid_cases]
        + valid_payloads,
    )
    assert rows(facts.fact_orders(orders).select("order_id")) == [("A",), ("B",)]


def test_malformed_messages_are_kept_in_bronze_and_excluded_from_facts(spark):
    orders = bronze(
        spark, values=[None, b"", b"ping", make_order_payload()[:-1], b"\xff\xfe"]
    )
    assert rows(orders.select(*HISTORICAL_ORDERS.columns)) == [(None,) * 9] * 5
    assert facts.fact_orders(orders).isEmpty()
    assert facts.fact_order_items(orders).isEmpty()


def test_line_items_are_validated_independently_of_their_order(spark):
    invalid_lines = [
        line(None),
        line(quantity=0, subtotal=1),
        line(unit_price=0.004),
        line(subtotal=-1),
    ]
    orders = bronze(
        spark,
        [
            order(
                lines=[line("kept"), line("kept"), *invalid_lines],
                payment_method="voucher",
            )
        ],
    )
    assert facts.fact_orders(orders).isEmpty()
    assert (
        rows(facts.fact_order_items(orders).select("item_id", "subtotal"))
        == [("kept", Decimal("24.50"))] * 2
    )


def test_custom_rules_replace_defaults(spark):
    orders = bronze(
        spark,
        [order("small", "5.00"), order("large", "500.00", payment_method="voucher")],
    )
    assert rows(
        facts.fact_orders(orders, rules={"is_large": "total_amount > 100"}).select(
            "order_id"
        )
    ) == [("large",)]


def test_fact_reviews_requires_plain_json_reply_with_exact_sentiment_label(spark):
    replies = {
        "plain": reply(),
        "fenced": f"```{reply()}```",
        "cut": reply()[:-1],
        "capital": reply("Positive"),
    }
    reviews = [
        *map(review, replies),
        review("unanswered"),
        review("mute", text=None),
        review("unrated", rating=0),
    ]
    fact_df = build_review_fact(
        spark, reviews, replies | {"mute": reply(), "unrated": reply()}
    )
    assert rows(fact_df.select("review_id", "analysis_json")) == [("plain", reply())]


def test_unparseable_issue_flag_becomes_null_without_dropping_review(spark):
    model_reply = reply(
        "neutral", issue_delivery=" Yes ", issue_food_quality=0, issue_pricing="maybe"
    )
    fact_df = build_review_fact(spark, [review(rating=6)], {"V1": model_reply})
    flags = fact_df.select(
        "rating", "issue_delivery", "issue_food_quality", "issue_pricing"
    )
    assert rows(flags) == [(6, True, False, None)]
