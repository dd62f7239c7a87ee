"""Tests for the physical plan properties that determine whether jobs scale."""

import re

import pytest

from galley.plans import facts
from galley.plans.bronze import union_orders
from galley.reports.quality import reconcile_order_totals
from galley.schemas import HISTORICAL_ORDERS, ORDER_EVENTS
from galley.sources.parquet import ParquetFolder
from tests.comparing import physical_plan


def operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


@pytest.fixture(scope="module")
def history(spark, tiny_dir):
    return ParquetFolder(spark, tiny_dir).read(HISTORICAL_ORDERS)


@pytest.fixture(scope="module")
def bronze(spark, tiny_dir, history):
    return union_orders(ParquetFolder(spark, tiny_dir).read(ORDER_EVENTS), history)


@pytest.mark.parametrize(
    "job", [facts.fact_orders, facts.fact_order_items, reconcile_order_totals]
)
def test_order_cleaning_uses_no_shuffle_or_python_udf(bronze, job):
    assert set(operators(job(bronze))) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "Generate",
        "Union",
    }


@pytest.mark.parametrize("job", [facts.fact_orders, facts.fact_order_items])
def test_rule_filters_do_not_reparse_json(bronze, job):
    conditions = re.findall(
        r"^Condition : .*", physical_plan(job(bronze)), re.MULTILINE
    )
    assert conditions and not any("from_json" in condition for condition in conditions)


def test_rules_on_stored_columns_are_pushed_down(history):
    [pushed_filters] = re.findall(
        r"PushedFilters: .*", physical_plan(facts.fact_orders(history))
    )
    assert (
        "IsNotNull(customer_id)" in pushed_filters
        and "In(payment_method" in pushed_filters
    )


def test_fact_order_items_prunes_unused_columns(history):
    read_schema = "ReadSchema: struct<order_id:string,order_timestamp:timestamp,restaurant_id:string,items:string>"
    assert read_schema in physical_plan(facts.fact_order_items(history))
