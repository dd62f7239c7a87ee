"""Tests for CSV upload ingestion. The malformed files are synthetic test data."""

import csv
import io
from datetime import datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

from galley.plans.uploads import (
    load_csv_tables,
    read_order_csv,
    read_uploads,
    upsert_menu_uploads,
)
from galley.schemas import CUSTOMERS, MENU_ITEMS
from tests.building import make_df
from tests.comparing import rows

CUSTOMER_FILE = {"customers.csv": CUSTOMERS}


def write_uploads(root: Path, files: dict[str, str], encoding: str = "utf-8") -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode(encoding))
    return str(root)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        1: 'order_id,timestamp,items,created_at\nA,2026-03-07T12:00:00,"[{""a"": ""\\"", 1}]",x\n',
        2: ' total_amount , order_id,items\r\n1.005,B," two\r\nlines "\r\n\r\nmany,C\r\n1e9,,\r\n',
        3: "order_id,timestamp\nD,2026-02-30T12:00:00\n\nD,2026-02-30T12:00:00",
    }
    root = write_uploads(
        tmp_path,
        {f"{drop_id}/historical_orders.csv": text for drop_id, text in files.items()},
    )
    orders = read_order_csv(spark, root)
    assert rows(
        orders.select("drop_id", "order_id", "order_timestamp", "items", "total_amount")
    ) == [
        (1, "A", datetime(2026, 3, 7, 12), '[{"a": "\\", 1}]', None),
        (2, "B", None, " two\r\nlines ", Decimal("1.01")),
        (2, "C", None, None, None),
        (2, None, None, None, None),
        (3, "D", None, None, None),
        (3, "D", None, None, None),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("endings", ['a", \\\n#\0', "\r"], ids=["any", "cr"])
def test_special_characters_round_trip(spark, tmp_path, line_end, endings):
    texts = list(
        {"".join(chars) for chars in product(*[["", *'a", \\\r\n#\0']] * 2, endings)}
    )
    csv_buffer = io.StringIO()
    csv.writer(csv_buffer, lineterminator=line_end).writerows(
        [("customer_id", "name"), *zip(texts, texts)]
    )
    records = read_uploads(
        spark,
        write_uploads(tmp_path, {"1/customers.csv": csv_buffer.getvalue()}),
        CUSTOMERS,
    )
    assert rows(records.select("customer_id", "name")) == sorted(zip(texts, texts))


def test_reads_column_after_many_extra_columns(spark, tmp_path):
    extra_columns = ",".join(f"extra{n}" for n in range(40))
    root = write_uploads(
        tmp_path,
        {"1/customers.csv": f"{extra_columns},customer_id\n{extra_columns},C1\n"},
    )
    assert rows(read_uploads(spark, root, CUSTOMERS).select("customer_id")) == [("C1",)]


def test_reads_column_after_blank_header_name(spark, tmp_path):
    files = {
        f"{blank_pos}/customers.csv": f"{'x,' * (blank_pos - 1)},customer_id\n{',' * blank_pos}C{blank_pos}"
        for blank_pos in (16, 64)
    }
    records = read_uploads(spark, write_uploads(tmp_path, files), CUSTOMERS)
    assert rows(records.select("drop_id", "customer_id")) == [(16, "C16"), (64, "C64")]


def test_malformed_file_does_not_block_other_files(spark, tmp_path, warehouse):
    files = {
        "1/customers.csv": "\ufeffcustomer_id,name\nC1,Ada\n",
        "2/customers.csv": f"customer_id,name\nC2,Ben{',' * 21_000}\n",
        "3/customers.csv": 'customer_id,name\nC3,"never closed\nC9,lost\n',
        "4/customers.csv": 'customer_id,name\nC4,"'
        + 'a""' * 300_000
        + '"\nC5,"in" and out"\n',
        "5/customers.csv": "",
    }
    root = write_uploads(tmp_path, files)
    (tmp_path / "5/customers.csv").write_bytes(bytes(range(255, -1, -1)))
    report = load_csv_tables(spark, root, warehouse.bronze, CUSTOMER_FILE)
    assert [status for _, _, status, _ in rows(report)] == ["loaded"] * 4 + ["failed"]
    names = [
        name
        for _, name in rows(
            warehouse.bronze.read(CUSTOMERS).select("customer_id", "name")
        )
    ]
    assert names == [
        "Ada",
        "Ben",
        "never closed\nC9,lost\n",
        'a"' * 300_000,
        'in and out"',
    ]


def test_load_skips_missing_and_failed_files_and_is_idempotent(
    spark, tmp_path, warehouse
):
    files = {
        "1/customers.csv": "customer_id,join_date\nC1,2026-01-05\nC2,soon\n",
        "2/customers.csv": "customer_id\n",
        "3/customers.csv": "",
        "4/customers.csv": "customer_id;name\nC3;Ines\n",
        "5/CUSTOMERS.CSV": "customer_id\nC4\n",
        "5/menu.gz": "not what its name says",
        "6/.hidden": "nothing",
    }
    for _ in range(2):
        report = load_csv_tables(
            spark, write_uploads(tmp_path, files), warehouse.bronze, CUSTOMER_FILE
        )
    assert rows(report.drop("table_name")) == [
        (1, "loaded", 2),
        (2, "loaded", 0),
        (3, "failed", 0),
        (4, "failed", 0),
        (5, "missing", 0),
        (6, "missing", 0),
    ]
    customers_df = warehouse.bronze.read(CUSTOMERS)
    assert (customers_df.count(), dict(customers_df.dtypes)) == (2, CUSTOMERS.types)


def test_menu_upsert_uses_last_record_of_latest_upload(spark, tmp_path, warehouse):
    header = "restaurant_id,item_id,price,is_vegetarian,spice_level\n"
    files = {
        "9/menu_items.csv": header + "R1,I1,9.00,True,Hot\nR1,,1.00,True,Hot\n",
        "10/menu_items.csv": header
        + "R1,I1,10.00,True,Hot\nR1,I1,11.005,yes,None\nR2,I1,,FALSE,\n",
    }
    existing_items = [
        {"restaurant_id": "R1", "item_id": item, "name": "Soup", "price": Decimal(5)}
        for item in ("I1", "I2")
    ]
    menu = warehouse.silver.table("menu").replace(
        make_df(spark, MENU_ITEMS, existing_items)
    )
    for _ in range(2):
        assert rows(
            upsert_menu_uploads(write_uploads(tmp_path, files), menu)
            .read()
            .drop("category", "ingredients")
        ) == [
            ("R1", "I1", None, Decimal("11.01"), None, "None", 10),
            ("R1", "I2", "Soup", Decimal(5), None, None, None),
            ("R2", "I1", None, None, False, None, 10),
        ]
