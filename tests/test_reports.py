"""Report tests for hand-computed cases and for data volumes larger than the sample data."""

from decimal import Decimal

import pytest

from galley.plans.chain_data import ChainData
from galley.plans.repairs import run_repair_rejected_orders, run_salvage_model_replies
from galley.reports.baskets import dish_pair_affinity
from galley.reports.change_log import run_audit_change_log, run_audit_lossy_change_log
from galley.reports.customers import link_customer_accounts
from galley.reports.dishes import run_menu_price_effect
from galley.reports.quality import run_revenue_bridge
from galley.reports.verification import verify_reviews
from galley.sql import load_statement
from tests.building import (
    at,
    make_customer_change,
    make_customer,
    deliver,
    line,
    message,
    order,
    make_order_payload,
    reply,
    review,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    largest_task_share,
    rows,
)


def test_dish_pairs_are_independent_of_basket_chunking(spark, awkward_dir):
    pairs = dish_pair_affinity(
        ChainData(spark, awkward_dir).fact_order_items(), strip_width=2
    )
    assert_matches_sql(pairs, load_statement("dish_pair_affinity"), awkward_dir)


def test_audit_detects_missing_change_from_next_change(spark, tmp_path):
    changes = [
        *(
            make_customer_change(1, "update_before"),
            make_customer_change(1, "update_after"),
            make_customer_change(1, "update_after"),
        ),
        *(
            make_customer_change(3, "update_before", city="Birch"),
            make_customer_change(3, "update_after", city="Cedar"),
        ),
        *(
            make_customer_change(4, "delete", city="Cedar"),
            make_customer_change(6, "delete"),
        ),
    ]
    audit = run_audit_change_log(
        spark, deliver(tmp_path, customers=[make_customer()], customer_changes=changes)
    )
    assert rows(audit.drop("commit_date")) == [
        ("delete", "consistent", 1, 0),
        ("delete", "row_missing", 1, 0),
        ("update", "no_effect", 1, 1),
        ("update", "stale_image", 1, 0),
    ]


def test_audit_reports_missing_changes_only_for_lossy_sample_log(spark, large_dir):
    def collect_findings(audit_job) -> set[str]:
        return {
            finding for finding, in rows(audit_job(spark, large_dir).select("finding"))
        }

    assert collect_findings(run_audit_lossy_change_log) - collect_findings(
        run_audit_change_log
    ) >= {"half_update", "stale_image"}


def test_newer_capture_instance_takes_precedence_on_conflict(spark, tmp_path):
    changes = [
        make_customer_change(1, "insert", city=None),
        make_customer_change(1, "insert", capture_instance=2),
        make_customer_change(2, "delete"),
    ]
    audit = run_audit_change_log(spark, deliver(tmp_path, customer_changes=changes))
    assert rows(audit.drop("commit_date")) == [
        ("delete", "consistent", 1, 0),
        ("insert", "consistent", 1, 1),
    ]


def test_price_effect_is_relative_to_restaurant_sales_trend(spark, tmp_path):
    def make_menu(**prices: int) -> list[dict]:
        return [
            {"restaurant_id": "R1", "item_id": item, "price": Decimal(price)}
            for item, price in prices.items()
        ]

    before = order(
        "O1", lines=[line("stew", 10), line("tea", 4)], order_timestamp=at(days=-20)
    )
    after = order("O2", lines=[line("stew", 10), line("tea", 8)])
    menus = {
        "menu_items_prior": make_menu(stew=20, tea=3),
        "menu_items": make_menu(stew=25, tea=3),
    }
    effect = run_menu_price_effect(
        spark, deliver(tmp_path, historical_orders=[before, after], **menus)
    )
    assert_same_rows(rows(effect), [("stew", "raised", 1, 0.25, 10, 10, 20.0, -0.5)])


def test_net_revenue_excludes_rejected_and_duplicate_orders(spark, tmp_path):
    history = [order("O1", "10.00"), order("O2", "7.00", order_status="cancelled")]
    duplicate_event = message(0, make_order_payload("O1", total_amount=10))
    bridge = run_revenue_bridge(
        spark,
        deliver(tmp_path, historical_orders=history, order_events=[duplicate_event]),
    )
    assert rows(bridge.drop("order_date")) == [(3, 27, 1, 7, 20, 1, 10, 10)]


def test_repairs_only_formatting_errors_and_missing_totals(spark, tmp_path):
    history = [
        order("fine"),
        order("loud", payment_method=" CARD"),
        order("untotalled", None),
        order("refund", "-5"),
    ]
    repaired = run_repair_rejected_orders(
        spark, deliver(tmp_path, historical_orders=history)
    )
    assert rows(repaired.select("order_id", "total_amount", "repaired_rules")) == [
        ("loud", Decimal("24.50"), "valid_payment_method"),
        ("untotalled", Decimal("24.50"), "valid_total_amount"),
    ]


def test_recovers_wrapped_reply_but_not_truncated_reply(spark, tmp_path):
    # These malformed model replies are synthetic test data.
    replies = {
        "fine": reply(),
        "fenced": f"```json\n{reply('negative')}\n```",
        "cut": reply()[:20],
    }
    reply_rows = [
        {"review_id": review_id, "reply_text": text}
        for review_id, text in replies.items()
    ]
    data_dir = deliver(
        tmp_path, reviews=list(map(review, replies)), model_replies=reply_rows
    )
    salvaged = run_salvage_model_replies(spark, data_dir).select(
        "review_id", "fault", "sentiment"
    )
    assert rows(salvaged) == [
        ("cut", "broken_json", None),
        ("fenced", "wrapped", "negative"),
    ]


@pytest.mark.usefixtures("many_tasks", "no_automatic_broadcast")
def test_account_linking_avoids_task_skew_on_shared_email(spark):
    ids_df = spark.range(100_000).selectExpr(
        "id", "format_string('C%06d', id) AS customer_id"
    )
    accounts = ids_df.selectExpr(
        "customer_id",
        "IF(id < 50000, 'till@chain.example', NULL) AS email",
        "'' AS phone",
    )
    groups = link_customer_accounts(
        accounts, ids_df.selectExpr("customer_id", "1.00 AS total_amount")
    )
    assert rows(groups.filter("group_size > 1").drop("customer_id").distinct()) == [
        ("C000000", 50_000, 50_000)
    ]
    assert largest_task_share(groups) < 0.25


def test_review_verification_avoids_join_fan_out_on_duplicate_order_ids(spark):
    base_df = spark.range(100_000).selectExpr(
        "id", "'O1' AS order_id", "'C1' AS customer_id", "'R1' AS restaurant_id"
    )
    orders = base_df.selectExpr("*", "timestamp_seconds(id + 10) AS order_timestamp")
    reviews = base_df.selectExpr(
        "*", "string(id) AS review_id", "timestamp_seconds(id) AS review_timestamp"
    )
    verdicts = verify_reviews(reviews, orders).groupBy("verdict").max("review_no")
    assert rows(verdicts) == [("bad_time", 10), ("verified", 100_000)]
