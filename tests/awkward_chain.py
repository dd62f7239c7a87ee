"""A small, seeded restaurant chain dataset with frequent ties, duplicates, hot keys, boundary values and bad records.

All data is synthetic, including the deliberately malformed messages and model replies.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from galley.schemas import ISSUE_FLAGS
from tests.building import line, message, order, make_order_payload, reply

_START = datetime(2026, 1, 20, tzinfo=UTC)
_CUSTOMERS = [f"C{index:02d}" for index in range(30)]
_RESTAURANTS = ["R1", "R2", "R3", "r3", "Ř4", "R5"]
_DISHES = ["I1", "I2", "I3", "i3", "I4", "Í5"]
_CITIES = ["Alder", " alder ", "Ébène", "ÉBÈNE", "", None]
_STATUSES = ["pending", "confirm", "confirmed", "ready", "delivered", "completed"]
_SEPARATORS = [" ", ", ", "!\n", "7", "😋", ""]
_WORDS = "not never no Tasty fresh lovely generous LATE spilled cold bland overpriced tiny latest éstale soup".split()


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = _EdgeCaseRandom(seed)
    historical_orders = [_order(rng, f"O{index}") for index in range(500)]
    live_orders = [
        _order(
            rng, rng.usually(f"O{rng.randrange(450, 800)}", "O460", "", None, odds=0.3)
        )
        for _ in range(600)
    ]
    reviews = [
        _random_review(rng, f"V{index}", rng.choice(historical_orders + live_orders))
        for index in range(500)
    ]
    return {
        "restaurants": [
            _random_restaurant(rng, restaurant_id)
            for restaurant_id in (*_RESTAURANTS[:-1], "R9")
        ],
        "menu_items": _random_menu(rng),
        "menu_items_prior": _random_menu(rng),
        "customers": (
            customers := [
                _random_customer(rng, customer_id)
                for customer_id in _CUSTOMERS[:26] + ["C98", "C99"]
            ]
        ),
        "customers_prior": [
            *(
                rng.choice([row, _random_customer(rng, row["customer_id"])])
                for row in customers[3:]
            ),
            _random_customer(rng, "C27"),
        ],
        "customer_changes": _random_changes(rng),
        "historical_orders": historical_orders,
        "order_events": _random_messages(rng, live_orders),
        "reviews": reviews,
        "model_replies": [
            {"review_id": row["review_id"], "reply_text": _reply(rng)}
            for row in reviews[10:]
        ],
        "refresh_log": [_random_log_event(rng, event_id) for event_id in range(150)],
    }


class _EdgeCaseRandom(random.Random):
    def usually(self, default, *edge_cases, odds: float = 0.06):
        return self.choice(edge_cases) if self.random() < odds else default

    def mostly_first(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def instant(self) -> datetime:
        """Return a half-hour timestamp near midnight, to produce ties and hit day, visit and period boundaries."""
        jitter_micros = self.usually(0, -1, 1, odds=0.2)
        return _START + timedelta(
            days=self.randrange(100),
            minutes=30 * self.randrange(-2, 3),
            microseconds=jitter_micros,
        )


def _random_restaurant(rng: _EdgeCaseRandom, restaurant_id: str) -> dict:
    location = {
        "city": rng.choice(["Alder", "alder", None]),
        "country": rng.choice(["Norland", None]),
    }
    return {
        "restaurant_id": restaurant_id,
        "name": rng.choice(["Quay", "quay", None]),
    } | location


def _random_menu(rng: _EdgeCaseRandom) -> list[dict]:
    return [
        {
            "restaurant_id": restaurant_id,
            "item_id": item_id,
            "name": rng.choice([f"Dish {item_id}", None]),
            "category": rng.choice(["Rice", None]),
            "price": rng.choice(
                [
                    Decimal("12.25"),
                    Decimal("10.10"),
                    Decimal("0.00"),
                    Decimal("99999999.99"),
                    None,
                ]
            ),
            "ingredients": rng.choice(
                ["Leek, leek ,Rye", "ÉPICE,, épice", " ", "Rye", None]
            ),
            "is_vegetarian": rng.choice([True, False, None]),
            "spice_level": rng.choice(["None", None]),
        }
        for restaurant_id in (*_RESTAURANTS[:-2], "R9")
        for item_id in rng.sample(_DISHES, 5)
    ]


def _random_customer(rng: _EdgeCaseRandom, customer_id: str) -> dict:
    email_index = rng.randrange(14)
    phone_number = rng.randrange(14)
    return {
        "customer_id": customer_id,
        "name": rng.choice(["Ines", "", None]),
        "email": rng.choice(
            [
                f"m{email_index}@post.example",
                f" M{email_index}@Post.example ",
                "none",
                None,
            ]
        ),
        "phone": rng.choice([f"+0-{phone_number}", f"(0) {phone_number}", "n/a", None]),
        "city": rng.choice(_CITIES),
        "join_date": rng.usually(
            date(2026, rng.randrange(1, 5), 28), None, date(2025, 12, 31), odds=0.3
        ),
    }


def _random_changes(rng: _EdgeCaseRandom) -> list[dict]:
    changes = []
    for index in range(240):
        log_metadata = {"log_position": index // 3 + 1, "sequence_no": index % 3}
        log_metadata["committed_at"] = datetime(2026, 4, 17, tzinfo=UTC) + timedelta(
            hours=12 * (index // 10)
        )
        row_image = _random_customer(
            rng, rng.mostly_first(_CUSTOMERS[:15] + _CUSTOMERS[25:])
        )
        row_image["city"] = rng.choice(["Alder", "Birch", None])
        for operation in rng.choice(
            [["insert"], ["delete"], ["update_before", "update_after"]]
        ):
            for instance in [1] if index < 100 else [1, 2] if index < 140 else [2]:
                channel = rng.choice(["sms", None]) if instance == 2 else None
                cdc_fields = {
                    "operation": operation,
                    "capture_instance": instance,
                    "contact_channel": channel,
                }
                changes.append(log_metadata | row_image | cdc_fields)
    changes += rng.sample(changes, 30)
    rng.shuffle(changes)
    return changes


def _random_order_line(rng: _EdgeCaseRandom) -> dict:
    item_id = rng.mostly_first(_DISHES)
    quantity = rng.randrange(1, 4)
    price = rng.choice([12.25, 10.1, 1.005])
    fields = line(
        rng.usually(item_id, None, 7),
        rng.usually(quantity, 0, -1, "2", 1.5, None, 2**31),
        rng.usually(price, 0, 0.004, "12.25", 1e8, None, 3),
        subtotal=rng.usually(round(quantity * price, 3), 0, 1.0, [1]),
        name=rng.usually(
            f"Dish {item_id.upper()}", None, "Fish, {highlight}", odds=0.3
        ),
        category=rng.choice(["Main Course", " main course", "BREAD", "Snack", None]),
    )
    return {name: value for name, value in fields.items() if rng.random() > 0.01}


def _order(rng: _EdgeCaseRandom, order_id: str | None) -> dict:
    items_json = json.dumps(
        [_random_order_line(rng) for _ in range(rng.randrange(1, 5))]
    )
    malformed_items = (
        None,
        "",
        "[]",
        "[1]",
        "[null]",
        "ticket",
        items_json[:-3],
        f"{items_json}]",
        json.dumps(_random_order_line(rng)),
    )
    return order(
        order_id,
        total=rng.usually(
            rng.choice(["250.00", "500.00", "24.50", "0.01"]),
            "0.00",
            "-5.00",
            None,
            "5000.00",
        ),
        items=rng.usually(items_json, *malformed_items, odds=0.1),
        order_timestamp=rng.usually(
            rng.instant(), None, datetime(1969, 12, 31, 23, 45, tzinfo=UTC), odds=0.03
        ),
        restaurant_id=rng.usually(rng.mostly_first(_RESTAURANTS), None, ""),
        customer_id=rng.usually(rng.mostly_first(_CUSTOMERS), None, "", ' c,"00\r\n'),
        order_type=rng.choice(
            ["dine_in", "dine-in", "takeaway", "delivery", "Delivery", None]
        ),
        payment_method=rng.usually(
            rng.choice(["cash", "card", "wallet"]), "CARD", None
        ),
        order_status=rng.usually(rng.choice(_STATUSES), "void", None),
    )


def _random_messages(rng: _EdgeCaseRandom, orders: list[dict]) -> list[dict]:
    messages, offsets = [], [0, 5, 9]
    for row in orders:
        placed_at = row["order_timestamp"] or _START
        local_timestamp = f"{placed_at + timedelta(hours=4):%Y-%m-%dT%H:%M:%S.%f}+04:00"
        fields = {
            name: value for name, value in row.items() if name != "order_timestamp"
        }
        fields["total_amount"] = rng.usually(
            float(row["total_amount"] or 0), 1.005, 0.004, 1e8, "24.50", 7
        )
        fields["items"] = rng.choice(
            [row["items"], [_random_order_line(rng), _random_order_line(rng)]]
        )
        edge_case_timestamps = (
            local_timestamp,
            local_timestamp[:19],
            "soon",
            "2026-02-30T10:00:00Z",
            None,
        )
        fields |= rng.usually(
            {}, *({"timestamp": text} for text in edge_case_timestamps), odds=0.15
        )
        fields |= rng.usually(
            {}, {"table_no": 4}, {"table_no": "4"}, {"device": {}}, {"Order_ID": True}
        )
        value = make_order_payload(placed=placed_at, **fields)
        malformed_values = (
            None,
            b"",
            b"[]",
            value[:-1],
            value + b" ok",
            b"[" + value + b"]",
            value.replace(b"card", b"\xff"),
        )
        value = rng.usually(value, *malformed_values)
        for _ in range(rng.usually(1, 2, 9)):
            partition = rng.randrange(3)
            offsets[partition] += rng.usually(1, 2, 70)
            enqueued_at = placed_at + timedelta(
                hours=rng.choice([0, 1, 2, 100]), microseconds=rng.randrange(2)
            )
            messages.append(message(offsets[partition], value, enqueued_at, partition))
    return messages


def _random_review(rng: _EdgeCaseRandom, review_id: str, reviewed_order: dict) -> dict:
    review_delay = timedelta(
        hours=rng.choice([0, 24, 168]), microseconds=rng.choice([-1, 0, 0, 1])
    )
    text = "".join(
        rng.choice(_WORDS) + rng.choice(_SEPARATORS) for _ in range(rng.randrange(8))
    )
    return {
        "review_id": review_id,
        "order_id": rng.usually(reviewed_order["order_id"], None, "O9999"),
        "customer_id": rng.usually(reviewed_order["customer_id"], None, "C01", "C99"),
        "restaurant_id": rng.usually(reviewed_order["restaurant_id"], None, "R2"),
        "review_text": rng.usually(text, None),
        "rating": rng.usually(rng.randrange(1, 6), -1, 0, 6, 10, None, odds=0.1),
        "review_timestamp": rng.usually(
            (reviewed_order["order_timestamp"] or _START) + review_delay, None
        ),
    }


def _reply(rng: _EdgeCaseRandom) -> str | None:
    edge_case_flags = (" Yes ", "N", 0, 1, "maybe", None)
    flags = {
        flag: rng.usually(rng.random() < 0.2, *edge_case_flags, odds=0.2)
        for flag in ISSUE_FLAGS
    }
    text = reply(
        rng.usually(
            rng.choice(["positive", "neutral", "negative"]), "Positive", "mixed", None
        ),
        **flags,
    )
    wrapped_replies = (
        f"```json\n{text}\n```",
        f"Here it is: {text}",
        f"{text} I hope that helps.",
        f" {text}\n",
    )
    return rng.usually(text, None, text[:-1], *wrapped_replies)


def _random_log_event(rng: _EdgeCaseRandom, event_id: int) -> dict:
    status = rng.choice(["RUNNING", "FAILED", "COMPLETED", None])
    progress = {"status": status, "output_rows": rng.choice([event_id, None, "many"])}
    flow = rng.usually({"output_dataset": rng.choice(["sales", "Sales"])}, {}, "sales")
    details = {"flow_definition": flow, "flow_progress": progress}
    details["planning_information"] = rng.choice(
        [None, {"technique": "full", "cost": [1, 2]}, "full", 3]
    )
    details_json = json.dumps(details)
    return {
        "event_id": event_id,
        "run_id": rng.usually(rng.randrange(5), None),
        "logged_at": _START + timedelta(seconds=rng.randrange(20) * 0.75),
        "details": rng.usually(
            details_json, None, details_json[:-1], details_json + "}"
        ),
    }
