"""Tests that micro-batch I/O scales with the batch, not with how long the stream has been running."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array

from galley.jobs import all_jobs
from galley.session import create_literal_df
from galley.sources.sinks import DAY_PARTITION_COLUMN, KeyedTable
from tests.building import at, deliver, message, make_order_payload, review, unreadable


def test_upserts_bound_write_amplification_and_reads_prune_partitions(spark, warehouse):
    table = KeyedTable(
        warehouse.gold, "entries", ["id"], days=array("day"), compact_after=3
    )
    rows_per_file, files_read = {}, []
    for batch_id in range(60):
        day = batch_id // 3
        table.upsert(
            create_literal_df(spark, [(batch_id, day)], "id int, day int"), batch_id
        )
        files_read.append(len(table.read(before=batch_id, days=[day]).inputFiles()))
        rows_per_file |= {
            file: pq.read_metadata(file).num_rows
            for file in Path(warehouse.root).rglob("*.parquet")
        }
    assert table.read().count() == 60
    assert 60 < sum(rows_per_file.values()) <= 3 * 60
    assert max(files_read) == 3


@pytest.mark.parametrize(
    "name",
    [
        "stream_customer_visits",
        "stream_reviewed_orders",
        "stream_restaurant_daily_sales",
    ],
)
def test_batch_does_not_read_unrelated_day_partitions(spark, tmp_path, warehouse, name):
    def run_on_day(day: int):
        order_event = message(day, make_order_payload(f"O{day}", at(days=day)))
        review_row = review(
            f"V{day}", order_id=f"O{day}", review_timestamp=at(days=day + 1)
        )
        return all_jobs()[name](
            spark,
            deliver(tmp_path, order_events=[order_event], reviews=[review_row]),
            warehouse,
        )

    run_on_day(0)
    with unreadable(
        Path(warehouse.root).rglob(f"{DAY_PARTITION_COLUMN}=*/*/*.parquet")
    ):
        result = run_on_day(30)
    assert len(result.collect()) == 2
