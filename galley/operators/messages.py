"""JSON serialization and deserialization of order messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, try_validate_utf8

from galley.functions.json_text import parse_json_strict, struct_ddl
from galley.functions.orders import round_line_prices, parse_items
from galley.functions.times import ISO_PATTERN, parse_timestamp
from galley.operators.columns import evaluate_once
from galley.schemas import ORDER_MESSAGE_FIELDS

# Columns that sort a topic's messages in arrival order.
ARRIVAL_ORDER = ("enqueued_at", "partition_id", "message_offset")


def message_text() -> Column:
    """Decode `message_value` as a string, returning null if it is not valid UTF-8."""
    return try_validate_utf8(col("message_value").cast("string"))


def decode_order_events(
    messages: DataFrame, fields: dict[str, str] = ORDER_MESSAGE_FIELDS
) -> DataFrame:
    """Add the parsed order columns and a `decodable` flag to a batch or stream of messages.

    No rows are dropped: a message that is not a single complete JSON object yields nulls. `timestamp` becomes
    `order_timestamp`, and fields that are not declared in `fields` are ignored.
    """
    parsed_df = evaluate_once(
        messages, "_order", parse_json_strict(message_text(), struct_ddl(fields))
    )
    timestamped_df = evaluate_once(
        parsed_df, "order_timestamp", parse_timestamp(col("_order.timestamp"))
    )
    return timestamped_df.selectExpr(
        "*", "_order.*", "_order IS NOT NULL AS decodable"
    ).drop("_order", "timestamp")


def encode_order_events(orders: DataFrame) -> DataFrame:
    """Serialize each order as a null-key message with nested line items. The inverse of `decode_order_events`."""
    overrides = {
        "timestamp": col("order_timestamp"),
        "items": round_line_prices(parse_items(col("items"))),
    }
    fields = (
        overrides.get(name, col(name)).alias(name) for name in ORDER_MESSAGE_FIELDS
    )
    order = struct(*fields, col("order_timestamp").alias("created_at"))
    payload = to_json(
        order, {"timestampFormat": f"{ISO_PATTERN}'Z'", "timeZone": "UTC"}
    )
    return orders.select(
        lit(None).cast("binary").alias("message_key"),
        payload.cast("binary").alias("message_value"),
    )
