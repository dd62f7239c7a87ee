"""Helpers for building small test inputs. All names, addresses and text are synthetic."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from galley.schemas import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    MENU_ITEMS,
    MODEL_REPLIES,
    MONEY,
    ORDER_EVENTS,
    REFRESH_LOG,
    SOURCE_TABLES,
    CLASSIFICATION_FIELDS,
    TableSpec,
)

NOON = datetime(2026, 3, 7, 12, tzinfo=UTC)

TABLES = {
    spec.name: spec
    for spec in (
        *SOURCE_TABLES,
        ORDER_EVENTS,
        CUSTOMER_CHANGES,
        MODEL_REPLIES,
        REFRESH_LOG,
    )
}
TABLES |= {
    "customers_prior": CUSTOMERS,
    "menu_items_prior": MENU_ITEMS,
    "customer_changes_lossy": CUSTOMER_CHANGES,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY: pa.decimal128(10, 2),
}


def at(**offset: float) -> datetime:
    """Return a timestamp offset from noon UTC on Saturday, 7 March 2026."""
    return NOON + timedelta(**offset)


def make_arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in spec.types.items()}),
    )


def make_df(spark: SparkSession, spec: TableSpec, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def deliver(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table in `data_dir`, and create any other missing tables as empty."""
    for name, spec in TABLES.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            # Write to a temporary file and rename it atomically, so a running stream never reads a partial file.
            temp_path = data_dir / "_draft"
            part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
            pq.write_table(make_arrow_table(spec, tables.get(name, [])), temp_path)
            temp_path.rename(part_path)
    return str(data_dir)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite `files` with zero bytes, so any job that reads one of them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def delete_last_commits(warehouse_root: str) -> None:
    """Delete each stream's latest checkpoint commit to simulate a crash after a batch write and force a replay."""
    for commits_dir in Path(warehouse_root).glob("*/*/stream_checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def line(item_id="I1", quantity=2, unit_price=12.25, **fields) -> dict:
    menu_item = {"item_id": item_id, "name": f"Dish {item_id}", "category": "Starter"}
    subtotal = fields["subtotal"] if "subtotal" in fields else quantity * unit_price
    return (
        menu_item
        | {"quantity": quantity, "unit_price": unit_price, "subtotal": subtotal}
        | fields
    )


def order(order_id="O1", total="24.50", lines=None, **columns) -> dict:
    """Build a valid historical order row, with overrides from `columns`."""
    return {
        "order_id": order_id,
        "order_timestamp": NOON,
        "restaurant_id": "R1",
        "customer_id": "C1",
        "order_type": "dine_in",
        "items": json.dumps([line()] if lines is None else lines),
        "total_amount": total and Decimal(total),
        "payment_method": "card",
        "order_status": "completed",
    } | columns


def make_order_payload(order_id="O1", placed=NOON, **fields) -> bytes:
    """Build the JSON payload of a valid order message, with overrides from `fields`."""
    defaults = {
        "order_id": order_id,
        "timestamp": f"{placed:%Y-%m-%dT%H:%M:%S.%f}Z",
        "restaurant_id": "R1",
        "customer_id": "C1",
        "order_type": "delivery",
        "items": [line()],
        "total_amount": 24.5,
        "payment_method": "card",
        "order_status": "pending",
    }
    return json.dumps(defaults | fields, ensure_ascii=False).encode()


def message(offset: int, value: bytes | None, enqueued_at=NOON, partition=0) -> dict:
    return {
        "partition_id": partition,
        "message_offset": offset,
        "enqueued_at": enqueued_at,
        "message_value": value,
    }


def make_customer(customer_id="C1", **columns) -> dict:
    defaults = {
        "name": f"Guest {customer_id}",
        "city": "Alder",
        "join_date": date(2026, 1, 5),
    }
    return {"customer_id": customer_id} | defaults | columns


def make_customer_change(
    position: int, operation: str, customer_id="C1", **columns
) -> dict:
    log_metadata = {
        "log_position": position,
        "sequence_no": 1,
        "capture_instance": 1,
        "committed_at": at(hours=position),
    }
    return (
        log_metadata | {"operation": operation} | make_customer(customer_id) | columns
    )


def review(review_id="V1", text="Tasty soup.", **columns) -> dict:
    defaults = {
        "order_id": "O1",
        "customer_id": "C1",
        "restaurant_id": "R1",
        "rating": 5,
        "review_timestamp": at(days=1),
    }
    return {"review_id": review_id, "review_text": text} | defaults | columns


def reply(sentiment="positive", **fields) -> str:
    """Build a well-formed model reply with no issues flagged, unless overridden by `fields`."""
    defaults = {
        name: "" if name.endswith("_reason") else False
        for name in CLASSIFICATION_FIELDS
    }
    return json.dumps(defaults | {"sentiment": sentiment} | fields)
