"""Schemas and primary keys for all data ingested into the warehouse."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """A table's ordered column types and primary key."""

    name: str
    key: tuple[str, ...]
    types: dict[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )


MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"

CUSTOMERS = TableSpec(
    "customers",
    key=("customer_id",),
    types={
        "customer_id": "string",
        "name": "string",
        "email": "string",
        "phone": "string",
        "city": "string",
        "join_date": "date",
    },
)
RESTAURANTS = TableSpec(
    "restaurants",
    key=("restaurant_id",),
    types={
        "restaurant_id": "string",
        "name": "string",
        "city": "string",
        "country": "string",
        "address": "string",
        "opening_date": "date",
        "phone": "string",
    },
)
MENU_ITEMS = TableSpec(
    "menu_items",
    key=("restaurant_id", "item_id"),
    types={
        "restaurant_id": "string",
        "item_id": "string",
        "name": "string",
        "category": "string",
        "price": MONEY,
        "ingredients": "string",
        "is_vegetarian": "boolean",
        "spice_level": "string",
    },
)
HISTORICAL_ORDERS = TableSpec(
    "historical_orders",
    key=("order_id",),
    types={
        "order_id": "string",
        "order_timestamp": "timestamp",
        "restaurant_id": "string",
        "customer_id": "string",
        "order_type": "string",
        "items": "string",
        "total_amount": MONEY,
        "payment_method": "string",
        "order_status": "string",
    },
)
REVIEWS = TableSpec(
    "reviews",
    key=("review_id",),
    types={
        "review_id": "string",
        "order_id": "string",
        "customer_id": "string",
        "restaurant_id": "string",
        "review_text": "string",
        "rating": "int",
        "review_timestamp": "timestamp",
    },
)
ORDER_EVENTS = TableSpec(
    "order_events",
    key=("partition_id", "message_offset"),
    types={
        "partition_id": "bigint",
        "message_offset": "bigint",
        "enqueued_at": "timestamp",
        "message_key": "binary",
        "message_value": "binary",
    },
)
CUSTOMER_CHANGES = TableSpec(
    "customer_changes",
    key=("capture_instance", "log_position", "sequence_no", "operation"),
    types={
        "log_position": "bigint",
        "sequence_no": "bigint",
        "operation": "string",
        "capture_instance": "bigint",
        "committed_at": "timestamp",
        **CUSTOMERS.types,
        "contact_channel": "string",
    },
)
MODEL_REPLIES = TableSpec(
    "model_replies",
    key=("review_id",),
    types={"review_id": "string", "reply_text": "string"},
)
REFRESH_LOG = TableSpec(
    "refresh_log",
    key=("event_id",),
    types={
        "event_id": "bigint",
        "run_id": "bigint",
        "logged_at": "timestamp",
        "details": "string",
    },
)

# The tables of the operational database.
SOURCE_TABLES = (CUSTOMERS, RESTAURANTS, MENU_ITEMS, HISTORICAL_ORDERS, REVIEWS)

# JSON fields of an order message. `items` arrives as an array and is kept as a JSON string.
ORDER_MESSAGE_FIELDS = {
    "order_id": "string",
    "timestamp": "string",
    "restaurant_id": "string",
    "customer_id": "string",
    "order_type": "string",
    "items": "string",
    "total_amount": "double",
    "payment_method": "string",
    "order_status": "string",
}

# JSON fields of one order line. Prices are read as doubles, since Spark's decimal parser also accepts quoted strings.
ORDER_LINE_FIELDS = {
    "item_id": "string",
    "name": "string",
    "category": "string",
    "quantity": "int",
    "unit_price": "double",
    "subtotal": "double",
}

# Review classification labels and output fields.
SENTIMENTS = ("positive", "neutral", "negative")
ISSUES = ("delivery", "food_quality", "pricing", "portion_size")
ISSUE_FLAGS = tuple(f"issue_{issue}" for issue in ISSUES)
CLASSIFICATION_FIELDS = (
    "sentiment",
    *(name for flag in ISSUE_FLAGS for name in (flag, f"{flag}_reason")),
)
