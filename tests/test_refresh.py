"""Tests for the end-to-end warehouse refresh and incremental refreshes of the gold layer."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, raise_error

from galley.jobs import all_jobs
from galley.plans.chain_data import ChainData
from galley.plans.ledger import read_ledger
from galley.plans.refresh import describe_warehouse, refresh_warehouse
from galley.sources.warehouse import Warehouse
from galley.sql import load_statement
from galley.streaming.orders import live_orders
from tests.awkward_chain import generate_edge_case_tables
from tests.building import at, deliver, delete_last_commits, order
from tests.comparing import assert_matches_sql, physical_plan, quality_tag, rows


def refresh(spark, data_dir: str, warehouse: Warehouse, analyze=None) -> None:
    data = ChainData(spark, data_dir)
    refresh_warehouse(data, data.topic(), warehouse, analyze or data.recorded_analysis)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> tuple[Warehouse, str]:
    """Build a warehouse with a failed run on half of the input, followed by a successful run on all of it."""
    warehouse = Warehouse.scratch(spark)
    root = tmp_path_factory.mktemp("chain")
    tables = generate_edge_case_tables()
    incremental_tables = {
        name: tables[name] for name in ("order_events", "historical_orders", "reviews")
    }
    data_dir = deliver(
        root,
        **tables | {name: table[::2] for name, table in incremental_tables.items()}
    )
    model_error = raise_error("model is down").cast("string")
    with pytest.raises(Exception, match="model is down"):
        refresh(
            spark,
            data_dir,
            warehouse,
            lambda reviews: reviews.withColumn("analysis_json", model_error),
        )
    deliver(root, **{name: table[1::2] for name, table in incremental_tables.items()})
    refresh(spark, data_dir, warehouse)
    return warehouse, data_dir


def test_all_tables_are_tagged_with_their_layer(refreshed):
    warehouse, _ = refreshed
    assert (
        list(map(quality_tag, warehouse.tables()))
        == ["bronze"] * 6 + ["silver"] * 6 + ["gold"] * 3
    )


def test_refresh_is_idempotent_when_batches_are_replayed(spark, refreshed):
    warehouse, data_dir = refreshed
    before = rows(describe_warehouse(warehouse))
    delete_last_commits(warehouse.root)
    refresh(spark, data_dir, Warehouse(spark, warehouse.root, name="another_session"))
    assert rows(describe_warehouse(warehouse)) == before
    ledger = read_ledger(warehouse)
    assert rows(ledger.groupBy("run_no").agg(count("*"), F.max("hit_rows") > 0)) == [
        (1, 22, True),
        (2, 22, False),
    ]
    per_rule = ledger.filter("measure LIKE 'valid%'").groupBy(
        "dataset", col("measure").alias("rule")
    )
    totals = per_rule.agg(
        expr("sum(total_rows - hit_rows) AS passed"), expr("sum(hit_rows) AS failed")
    )
    assert_matches_sql(totals, load_statement("expectation_report"), data_dir)


@pytest.mark.parametrize("name", ["sales_rollup", "top_dishes", "dish_ratings"])
def test_warehouse_reports_do_not_parse_json(spark, refreshed, name):
    warehouse, data_dir = refreshed
    report = all_jobs()[name](spark, warehouse.root)
    assert "from_json" not in physical_plan(report)
    assert_matches_sql(report, load_statement(name), data_dir)
