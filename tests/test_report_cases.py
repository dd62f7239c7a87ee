"""Report tests for ties, nulls and boundary values, with expected results computed by hand rather than by SQL."""

from datetime import date
from decimal import Decimal

import pytest

from galley.jobs import all_jobs
from tests.building import (
    at,
    make_customer_change,
    make_customer,
    deliver,
    message,
    order,
    make_order_payload,
    reply,
    review,
)
from tests.comparing import assert_same_rows, rows

MARCH, APRIL = date(2026, 3, 1), date(2026, 4, 1)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: rows(
        all_jobs()[name](spark, deliver(tmp_path, **tables))
    )


def timestamp_at_hour(hour_offset: int):
    return at(hours=hour_offset).replace(tzinfo=None)


def test_rollup_counts_distinct_ids_per_level_and_separates_null_cities_from_subtotals(
    report,
):
    cities = {"R1": "Alder", "R2": "Alder", "R3": None}
    restaurants = [
        {"restaurant_id": key, "country": "Norland", "city": city}
        for key, city in cities.items()
    ]
    history = [
        order("A", "10.00"),
        order(
            "B",
            "5.00",
            restaurant_id="R3",
            customer_id="C2",
            order_timestamp=at(days=24, hours=12, seconds=-1),
        ),
        order("C", "7.00", restaurant_id="R3", order_timestamp=at(days=24, hours=12)),
        order("D", "99.00", restaurant_id="unknown"),
    ]
    duplicate_id_events = [
        message(0, make_order_payload("A", restaurant_id="R2", total_amount=10))
    ]
    assert_same_rows(
        report(
            "sales_rollup",
            restaurants=restaurants,
            historical_orders=history,
            order_events=duplicate_id_events,
        ),
        [
            (MARCH, "restaurant", "Norland", "Alder", "R1", 1, 1, 10),
            (MARCH, "restaurant", "Norland", "Alder", "R2", 1, 1, 10),
            (MARCH, "restaurant", "Norland", None, "R3", 1, 1, 5),
            (MARCH, "city", "Norland", "Alder", None, 1, 1, 20),
            (MARCH, "city", "Norland", None, None, 1, 1, 5),
            (MARCH, "country", "Norland", None, None, 2, 2, 25),
            (MARCH, "chain", None, None, None, 2, 2, 25),
            (APRIL, "restaurant", "Norland", None, "R3", 1, 1, 7),
            (APRIL, "city", "Norland", None, None, 1, 1, 7),
            (APRIL, "country", "Norland", None, None, 1, 1, 7),
            (APRIL, "chain", None, None, None, 1, 1, 7),
        ],
    )


def test_flags_revenue_beyond_three_stddevs_of_trailing_28_day_mean(report):
    # 14 days at 20 and 14 days at 0 give a mean and standard deviation of 10, so 40 is the highest normal revenue.
    revenues = {
        "at the bound": dict.fromkeys(range(14), "20.00") | {28: "40.00"},
        "beyond it": dict.fromkeys(range(14), "20.00") | {28: "40.01"},
        "closed today": dict.fromkeys(range(28), "20.00"),
        "seven days": dict.fromkeys(range(7), "4.00"),
        "six days": dict.fromkeys(range(-1, 6), "4.00"),
    }
    history = [
        order(
            f"{restaurant_id}{day}",
            total,
            restaurant_id=restaurant_id,
            order_timestamp=at(days=day),
        )
        for restaurant_id, daily_revenue in revenues.items()
        for day, total in daily_revenue.items()
    ]
    result = report("sales_anomalies", historical_orders=history)
    assert_same_rows(
        [
            (restaurant_id, *rest)
            for restaurant_id, day, *rest in result
            if day == at(days=28).date()
        ],
        [
            ("at the bound", 40, 10.0, 10.0, "normal"),
            ("beyond it", Decimal("40.01"), 10.0, 10.0, "high"),
            ("closed today", 0, 20.0, 0.0, "low"),
            ("seven days", 0, 1.0, 3**0.5, "normal"),
        ],
    )


def test_city_history_tracks_only_net_changes_to_city_or_existence(report):
    changes = [
        make_customer_change(1, "update_after", name="Renamed"),
        make_customer_change(2, "update_after", city="Birch"),
        make_customer_change(2, "update_after", sequence_no=2, city=None),
        make_customer_change(3, "update_before", city="Cedar"),
        make_customer_change(3, "update_after", city=None),
        make_customer_change(4, "delete"),
        *[make_customer_change(5, "insert", city=None)] * 2,
        make_customer_change(6, "insert", "C2"),
        make_customer_change(6, "delete", "C2", sequence_no=2),
    ]
    assert report(
        "customer_city_history", customers=[make_customer()], customer_changes=changes
    ) == [
        ("C1", 1, "Alder", None, timestamp_at_hour(2)),
        ("C1", 2, None, timestamp_at_hour(2), timestamp_at_hour(4)),
        ("C1", 3, None, timestamp_at_hour(5), None),
    ]


def test_order_at_city_change_timestamp_is_attributed_to_new_city(report):
    changes = [
        make_customer_change(1, "update_after", city="Birch"),
        make_customer_change(2, "update_after", city=None),
        make_customer_change(3, "delete"),
    ]
    order_times = {
        "1.00": at(hours=1, microseconds=-1),
        "2.00": at(hours=1),
        "4.00": at(hours=2),
        "8.00": at(hours=3),
    }
    history = [
        order(total, total, order_timestamp=timestamp)
        for total, timestamp in order_times.items()
    ]
    history.append(order("stranger's", "16.00", customer_id="c1"))
    orders = {
        "historical_orders": history,
        "order_events": [
            message(0, make_order_payload("2.00", at(hours=1), total_amount=2))
        ],
    }
    sales = report(
        "sales_by_city_as_of",
        customers=[make_customer()],
        customer_changes=changes,
        **orders,
    )
    expected = [
        (True, "Alder", 1, 1, 1),
        (True, "Birch", 2, 1, 4),
        (True, None, 1, 1, 4),
        (False, None, 2, 2, 24),
    ]
    assert_same_rows([row[1:] for row in sales], expected)


def test_rfm_ties_score_equally_by_share_of_strictly_lower_ranked_customers(report):
    purchases = [
        ("A", 0, "50.00"),
        ("B", 0, "10.00"),
        ("B", -3, "10.00"),
        ("C", -2, "20.00"),
        ("D", -9, "5.00"),
    ]
    history = [
        order(
            f"{customer_id}{day}",
            total,
            customer_id=customer_id,
            order_timestamp=at(days=day),
        )
        for customer_id, day, total in purchases
    ]
    duplicate_events = [
        message(
            0, make_order_payload("D-9", at(days=-9), customer_id="D", total_amount=5)
        )
    ]
    # With four customers, outranking 0, 1, 2 or 3 others gives a score of 1, 2, 3 or 4 respectively.
    assert report(
        "customer_rfm", historical_orders=history, order_events=duplicate_events
    ) == [
        ("A", 0, 1, 50, 3, 1, 4),
        ("B", 0, 2, 20, 3, 4, 2),
        ("C", 2, 1, 20, 2, 1, 2),
        ("D", 9, 1, 10, 1, 1, 1),
    ]


def test_channel_payment_mix_normalizes_order_types_and_uses_lower_median(report):
    sales = [
        ("dine_in", "card", 10),
        ("dine-in", "card", 30),
        ("dine_in", "cash", 20),
        (None, "cash", 20),
    ]
    history = [
        order(f"{channel} {method}", total, order_type=channel, payment_method=method)
        for channel, method, total in sales
    ]
    assert [
        row[1:] for row in report("channel_payment_mix", historical_orders=history)
    ] == [
        ("all", "all", 4, 80, 20),
        ("all", "card", 2, 40, 10),
        ("all", "cash", 2, 40, 20),
        ("dine_in", "all", 3, 60, 20),
        ("dine_in", "card", 2, 40, 10),
        ("dine_in", "cash", 1, 20, 20),
        ("other", "all", 1, 20, 20),
        ("other", "cash", 1, 20, 20),
    ]


def test_returning_customer_must_order_within_720_hours_after_review(report):
    next_order_times = {
        "at once": at(),
        "soon": at(minutes=90),
        "just in time": at(hours=720),
        "too late": at(hours=720, microseconds=1),
    }
    history = [
        order(
            customer_id,
            customer_id=customer_id,
            restaurant_id="R2",
            order_timestamp=next_order_times[customer_id],
        )
        for customer_id in next_order_times
    ]
    reviews = [
        review(customer_id, customer_id=customer_id, review_timestamp=at())
        for customer_id in next_order_times
    ]
    reviews += [
        review("nobody's", customer_id=None, review_timestamp=at()),
        review("too young", customer_id="soon", review_timestamp=at(microseconds=2)),
        review(
            "just old enough", restaurant_id="R3", review_timestamp=at(microseconds=1)
        ),
    ]
    replies = [
        {"review_id": row["review_id"], "reply_text": reply()} for row in reviews
    ]
    assert report(
        "return_after_review",
        historical_orders=history,
        reviews=reviews,
        model_replies=replies,
    ) == [
        ("R1", "positive", 4, 2, 0.5, (1.5 + 720) / 2),
        ("R3", "positive", 1, 0, 0.0, None),
    ]
