"""Tests that streaming results are independent of batch boundaries, arrival order, restarts and replays."""

import os
import random

import pytest

from galley.plans.chain_data import ChainData
from galley.sources.sinks import append_stream, run_available_now, start_stream
from galley.sources.topic import FileTopic
from galley.sql import load_statement
from galley.streaming import orders, reviews, sales, visits
from tests.awkward_chain import generate_edge_case_tables
from tests.building import at, deliver, message, order, make_order_payload, review
from tests.comparing import assert_matches_sql, rows, jobs_with_sql

JOBS = jobs_with_sql()
STREAMED_TABLES = ("order_events", "historical_orders", "reviews", "customer_changes")


def test_jobs_reading_their_own_sink_stay_correct_after_compaction(
    spark, tmp_path, warehouse
):
    sorted_events = sorted(
        generate_edge_case_tables()["order_events"], key=lambda row: row["enqueued_at"]
    )
    for start in range(0, len(sorted_events), 160):
        data_dir = deliver(tmp_path, order_events=sorted_events[start : start + 160])
    order_stream = orders.live_orders(
        FileTopic(ChainData(spark, data_dir), files_per_batch=1).read_stream()
    )
    sales_table = sales.daily_sales_table(warehouse.gold)
    visits_table = visits.visits_table(warehouse.gold)
    sales_table.compact_after = visits_table.compact_after = 1
    run_available_now(
        sales.stream_restaurant_daily_sales(order_stream, sales_table),
        visits.stream_customer_visits(
            order_stream, visits_table, warehouse.staging.table("seen")
        ),
    )
    assert (
        sales_table.rows.folder.superseded() and visits_table.rows.folder.superseded()
    )
    assert_matches_sql(
        spark.table(sales_table.catalog_name),
        load_statement("stream_restaurant_daily_sales"),
        data_dir,
    )
    assert_matches_sql(
        visits_table.read().drop("withdrawn"),
        load_statement("stream_customer_visits"),
        data_dir,
    )


def test_rule_counts_are_recorded_per_rate_limited_batch(spark, tmp_path, warehouse):
    deliver(
        tmp_path,
        order_events=[
            message(0, make_order_payload()),
            message(1, make_order_payload(payment_method="voucher")),
        ],
    )
    data_dir = deliver(tmp_path, order_events=[message(2, None)])
    counts = warehouse.silver.table("rule_counts")
    messages = FileTopic(ChainData(spark, data_dir), files_per_batch=1).read_stream()
    run_available_now(
        orders.stream_fact_orders(messages, warehouse.silver.table("live"), counts)
    )
    assert rows(
        counts.read().filter("rule = 'valid_payment_method'").select("passed", "failed")
    ) == [(0, 1), (1, 1)]


def test_late_order_merges_two_visits_across_midnight(spark, tmp_path, warehouse):
    def ingest_and_get_visits(*minutes: int) -> list[tuple]:
        events = [
            message(
                minute, make_order_payload(f"O{minute}", at(hours=11, minutes=minute))
            )
            for minute in minutes
        ]
        result = visits.run_stream_customer_visits(
            spark, deliver(tmp_path, order_events=events), warehouse
        )
        return rows(
            result.selectExpr(
                "(unix_seconds(visit_end) - unix_seconds(visit_start)) div 60",
                "total_orders",
            )
        )

    assert ingest_and_get_visits(15, 45, 105, 9000) == [(0, 1), (0, 1), (30, 2)]
    assert ingest_and_get_visits(75) == [(0, 1), (90, 4)]


def test_reviews_join_orders_regardless_of_which_arrives_first(
    spark, tmp_path, warehouse
):
    def make_review(order_id: str, **delay: int) -> dict:
        return review(f"V{order_id}", order_id=order_id, review_timestamp=at(**delay))

    data_dir = deliver(
        tmp_path,
        reviews=[make_review("A", hours=168)],
        order_events=[message(0, make_order_payload("B"))],
    )
    assert reviews.run_stream_reviewed_orders(spark, data_dir, warehouse).isEmpty()
    later_orders = [
        message(1, make_order_payload("A")),
        message(2, make_order_payload("C")),
    ]
    later_reviews = [
        make_review("B", hours=168),
        make_review("C", hours=168, microseconds=1),
    ]
    deliver(tmp_path, reviews=later_reviews, order_events=later_orders)
    assert rows(
        reviews.run_stream_reviewed_orders(spark, data_dir, warehouse).select(
            "order_id"
        )
    ) == [("A",), ("B",)]


def test_deduplicates_against_invalid_historical_orders_but_not_invalid_messages(
    spark, tmp_path
):
    payloads = [
        make_order_payload("A", total_amount=0),
        make_order_payload("A"),
        make_order_payload("A"),
        make_order_payload("B"),
    ]
    messages = [message(offset, payload) for offset, payload in enumerate(payloads)]
    data_dir = deliver(
        tmp_path, historical_orders=[order("B", total=None)], order_events=messages
    )
    assert rows(
        orders.run_stream_dedup_orders(spark, data_dir).select(
            "order_id", "message_offset"
        )
    ) == [("A", 1)]


def test_late_orders_are_written_to_separate_table(spark, tmp_path, warehouse):
    events = [
        message(0, make_order_payload("in time"), at(hours=2)),
        message(1, make_order_payload("late"), at(hours=2, microseconds=1)),
    ]
    sales.run_stream_hourly_city_sales(
        spark, deliver(tmp_path, order_events=events), warehouse
    )
    assert rows(warehouse.silver.table("late_orders").read().select("order_id")) == [
        ("late",)
    ]


def test_file_with_old_modification_time_is_ingested(spark, tmp_path, warehouse):
    orders.run_stream_fact_orders(
        spark,
        deliver(tmp_path, order_events=[message(0, make_order_payload())]),
        warehouse,
    )
    data_dir = deliver(tmp_path, order_events=[message(1, make_order_payload())])
    os.utime(tmp_path / "order_events.parquet/part-001.parquet", (10**9, 10**9))
    assert orders.run_stream_fact_orders(spark, data_dir, warehouse).count() == 2


def test_missing_source_directory_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="order_events"):
        orders.run_preview_order_stream(spark, str(tmp_path))


def test_running_stream_ingests_new_files(spark, tmp_path, warehouse):
    target = warehouse.silver.table("live")
    order_stream = orders.live_orders(
        ChainData(spark, deliver(tmp_path)).topic().read_stream()
    )
    query = start_stream(
        append_stream(order_stream, target, origin="topic"), interval="100 milliseconds"
    )
    try:
        deliver(tmp_path, order_events=[message(0, make_order_payload())])
        query.processAllAvailable()
    finally:
        query.stop()
    assert target.read().count() == 1
