import pytest

from galley.operators.columns import fill_metrics, normalize_columns
from galley.operators.expectations import (
    RuleMonitor,
    column_rules,
    expect_or_drop,
    expectation_report,
    failed_rules,
)
from galley.operators.foreign_keys import ForeignKey, check_foreign_keys
from galley.session import create_literal_df
from tests.comparing import rows

RULES = column_rules(size="> 0", kind="IN ('a', 'b')")


@pytest.fixture
def things(spark):
    return create_literal_df(
        spark, [(1, "a"), (1, "a"), (0, "b"), (None, "c")], "size int, kind string"
    )


def test_drops_rows_where_rule_is_false_or_null(things):
    assert rows(expect_or_drop(things, RULES)) == [(1, "a"), (1, "a")]


def test_empty_rule_set_keeps_all_rows(things):
    assert expect_or_drop(things, {}).count() == 4


def test_failed_rules_are_listed_alphabetically(things):
    failures = [row[0] for row in things.select(failed_rules(RULES)).collect()]
    assert failures == [[], [], ["valid_size"], ["valid_kind", "valid_size"]]


def test_report_counts_each_rule_independently(things):
    report = expectation_report(things, {"chef's": RULES})
    assert rows(report) == [
        ("chef's", "valid_kind", 3, 1),
        ("chef's", "valid_size", 2, 2),
    ]


def test_rule_monitor_collects_metrics_during_write(things, warehouse):
    monitor = RuleMonitor(things, RULES)
    assert (
        warehouse.silver.table("things").replace(monitor.valid_rows).read().count() == 2
    )
    assert rows(monitor.report()) == [("valid_kind", 3, 1), ("valid_size", 2, 2)]


def test_foreign_key_check_counts_nulls_and_orphans_separately(spark):
    parents = create_literal_df(spark, [("a", 1), ("a", 1)], "x string, y int")
    children = create_literal_df(
        spark, [("a", 1), ("a", 2), ("a", 2), ("", 1), ("a", None)], "x string, y int"
    )
    foreign_key = ForeignKey(
        "link", child="children", parent="parents", columns=("x", "y")
    )
    assert rows(
        check_foreign_keys({"parents": parents, "children": children}, [foreign_key])
    ) == [("link", 5, 1, 3, 2)]


def test_column_names_are_trimmed_before_they_are_renamed(things):
    assert normalize_columns(
        things.toDF(" size", "kind "), {"size": "count"}
    ).columns == ["count", "kind"]


def test_fill_metrics_preserves_column_type(spark):
    filled_df = fill_metrics(
        create_literal_df(spark, [(None, None)], "spend decimal(10,2), other int"),
        ["spend"],
    )
    assert (rows(filled_df), filled_df.dtypes[0]) == (
        [(0, None)],
        ("spend", "decimal(10,2)"),
    )
