"""Round-trip tests for orders exported as messages or files. The broker credentials are synthetic."""

import csv
import io
import json
from pathlib import Path

from galley.operators.messages import encode_order_events
from galley.schemas import HISTORICAL_ORDERS, ORDER_EVENTS
from galley.session import create_literal_df
from galley.sources.topic import KafkaTopic, from_kafka_records, sasl_plain
from tests.building import at, make_df, line, order
from tests.comparing import rows


def read_exported_records(export_dir: str) -> list[dict]:
    """Read exported records with Python's standard CSV reader, in file name order."""
    texts = (
        path.read_bytes().decode() for path in sorted(Path(export_dir).glob("*.csv"))
    )
    return [
        record
        for text in texts
        for record in csv.DictReader(io.StringIO(text, newline=""))
    ]


def test_encoded_event_has_nested_items_and_utc_timestamps(spark):
    single_item_order = order(items=json.dumps(line()), order_timestamp=at(seconds=0.5))
    [event] = encode_order_events(
        make_df(spark, HISTORICAL_ORDERS, [single_item_order])
    ).collect()
    payload = json.loads(event.message_value)
    assert event.message_key is None
    assert (
        payload["timestamp"] == payload["created_at"] == "2026-03-07T12:00:00.500000Z"
    )
    assert (payload["items"], payload["total_amount"]) == ([line()], 24.5)


def test_kafka_reader_uses_earliest_offsets_and_escaped_credentials(spark):
    topic = KafkaTopic(
        spark, "broker.example:9093", "orders", sasl_plain("reader", 'open"sesame')
    )
    options = topic.reader_options()
    assert (
        options.items()
        >= {
            "subscribe": "orders",
            "startingOffsets": "earliest",
            "failOnDataLoss": "true",
        }.items()
    )
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.sasl.jaas.config"].endswith(
        'username="reader" password="open\\"sesame";'
    )
    assert "sesame" not in repr(topic)


def test_kafka_records_map_to_order_events_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    assert (
        dict(from_kafka_records(create_literal_df(spark, [], schema)).dtypes)
        == ORDER_EVENTS.types
    )
