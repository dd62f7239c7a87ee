import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from galley.operators.merge import (
    DuplicateKeyError,
    apply_changes,
    capture_changes,
    merge_change_logs,
    require_unique,
    upsert,
    upsert_with_schema_evolution,
)
from galley.session import create_literal_df
from tests.comparing import assert_same_rows, rows

KEY = ["branch", "dish"]
SNAPSHOTS = st.dictionaries(
    keys=st.tuples(st.sampled_from(["a", "A", "a ", ""]), st.integers(0, 1)),
    values=st.sampled_from([None, "", "soup", "Soup"]),
)
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def listed(snapshot: dict) -> list[tuple]:
    return [(*key, name) for key, name in snapshot.items()]


def menu(spark, snapshot: dict):
    return create_literal_df(
        spark, listed(snapshot), "branch string, dish int, name string"
    )


@few_examples
@given(old=SNAPSHOTS, new=SNAPSHOTS)
def test_upsert_matches_dict_update_and_is_idempotent(spark, old, new):
    upserted_df = upsert(menu(spark, old), menu(spark, new), KEY)
    assert_same_rows(rows(upserted_df), listed(old | new))
    assert rows(upsert(upserted_df, menu(spark, new), KEY)) == rows(upserted_df)


@few_examples
@given(old=SNAPSHOTS, new=SNAPSHOTS)
def test_applying_captured_changes_reproduces_new_snapshot(spark, old, new):
    changes = capture_changes(menu(spark, old), menu(spark, new), KEY)
    assert_same_rows(
        rows(apply_changes(menu(spark, old), changes, KEY, ["operation"])), listed(new)
    )


def test_capture_changes_ignores_load_timestamp(spark):
    schema = "id string, name string, _load_timestamp int"
    old_df, new_df = (
        create_literal_df(spark, [("a", "x", load_timestamp)], schema)
        for load_timestamp in (1, 2)
    )
    assert capture_changes(old_df, new_df, ["id"]).isEmpty()


def test_applies_latest_change_regardless_of_arrival_order(spark):
    target = create_literal_df(
        spark,
        [("kept", "old"), ("gone", "old"), ("back", "old")],
        "id string, name string",
    )
    change_rows = [
        ("gone", None, "delete", 2),
        ("gone", "late", "update_after", 1),
        ("back", "new", "insert", 4),
        ("back", None, "delete", 3),
        ("kept", "image", "update_before", 5),
    ]
    changes = create_literal_df(
        spark, change_rows, "id string, name string, operation string, position int"
    )
    assert rows(apply_changes(target, changes, ["id"], ["position"])) == [
        ("back", "new"),
        ("kept", "old"),
    ]


def test_schema_evolution_fills_new_column_with_null_for_existing_rows(spark):
    source = create_literal_df(spark, [("b", "sms")], "id string, channel string")
    target = create_literal_df(spark, [("a",), ("b",)], "id string")
    assert rows(upsert_with_schema_evolution(target, source, ["id"])) == [
        ("a", None),
        ("b", "sms"),
    ]


def test_duplicate_key_error_includes_key_value(spark):
    with pytest.raises(DuplicateKeyError, match="twin"):
        require_unique(
            create_literal_df(spark, [("twin",), ("other",), ("twin",)], "id string"),
            ["id"],
        )


def test_merge_change_logs_migrates_only_unconsumed_rows_and_matching_columns(spark):
    old_rows = [
        (1, "consumed", "1"),
        (2, "pending", "2"),
        (2, "pending", "2"),
        (3, "in both", "3"),
    ]
    old_log = create_literal_df(
        spark, old_rows, "position int, name string, retyped string"
    )
    new_log = create_literal_df(
        spark, [(3, "newer", 30)], "position int, name string, retyped int"
    )
    merged_log = merge_change_logs(old_log, new_log, ["position"], cursor=1)
    assert rows(merged_log) == [(2, "pending", None, True), (3, "newer", 30, False)]
    assert rows(merge_change_logs(old_log, merged_log, ["position"], cursor=1)) == rows(
        merged_log
    )
