"""Tests for erasing customers from a refreshed warehouse. All names, addresses and reviews are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from galley.plans import incremental
from galley.plans.chain_data import ChainData
from galley.plans.erasure import count_rows, describe_erasure, erase_customers
from galley.plans.refresh import refresh_warehouse
from galley.schemas import REVIEWS
from galley.session import create_literal_df
from galley.sources.interfaces import LoadMode
from galley.sources.warehouse import WriterConflictError, Table, Warehouse
from tests.building import make_customer, deliver, make_df, order, reply, review
from tests.comparing import rows

PII_MARKER = "private"


def reviews(*review_rows: dict) -> dict[str, list[dict]]:
    replies = [
        {"review_id": row["review_id"], "reply_text": reply()} for row in review_rows
    ]
    return {"reviews": list(review_rows), "model_replies": replies}


def refresh(spark, source_dir: Path, warehouse: Warehouse) -> None:
    data = ChainData(spark, str(source_dir))
    refresh_warehouse(data, data.topic(), warehouse, data.recorded_analysis)


def make_erasure_requests(spark, *customer_ids: str | None):
    return create_literal_df(
        spark, [(customer_id,) for customer_id in customer_ids], "customer_id string"
    )


def folders_with_private_rows(warehouse: Warehouse) -> set[str]:
    files = Path(warehouse.root).rglob("*.parquet")
    return {
        str(file.parent)
        for file in files
        if PII_MARKER in str(pq.ParquetFile(file).read().to_pylist())
    }


@pytest.fixture
def refreshed(spark, warehouse, tmp_path) -> Warehouse:
    deliver(
        tmp_path,
        customers=[
            make_customer("C1", email=f"{PII_MARKER}@example.com"),
            make_customer("C2"),
            make_customer("c1"),
        ],
        restaurants=[{"restaurant_id": "R1", "name": "Main"}],
        historical_orders=[order("O1"), order("O2", customer_id="C2")],
        **reviews(
            review("V1", PII_MARKER),
            review("V2", customer_id="C2"),
            review("V3", customer_id=None),
        ),
    )
    refresh(spark, tmp_path, warehouse)
    warehouse.staging.load(
        make_df(spark, REVIEWS, [review("uploaded", PII_MARKER)]),
        REVIEWS,
        LoadMode.APPEND,
    )
    return warehouse


def test_erasure_writes_zstd_files_and_leaves_no_profiles_to_recompute(
    spark, refreshed, tmp_path, monkeypatch
):
    recomputed = []
    original_profiles_of = incremental.profiles_of

    def spy_profiles_of(affected_df, *tables):
        recomputed.append(rows(affected_df))
        return original_profiles_of(affected_df, *tables)

    monkeypatch.setattr(incremental, "profiles_of", spy_profiles_of)
    erase_customers(refreshed, make_erasure_requests(spark, "C1"))
    refresh(spark, tmp_path, refreshed)
    assert recomputed == [[]]
    files = (
        file
        for table in refreshed.tables()
        for file in Path(table.folder.path).rglob("*.parquet")
    )
    footers = [footer for footer in map(pq.read_metadata, files) if footer.num_rows]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_erasure_rejects_warehouse_with_tables_from_other_jobs(spark, warehouse):
    warehouse.silver.table("mailing_list").replace(make_erasure_requests(spark, "C1"))
    with pytest.raises(WriterConflictError, match="mailing_list"):
        erase_customers(warehouse, make_erasure_requests(spark, "C1"))
