"""Compare order-dependent operators with plain Python loops, on skewed data where one key has half the rows."""

import random

import pytest
from pyspark.sql.functions import col, lit

from galley.operators.ordering import (
    cumulative_counts,
    first_per_key,
    join_latest,
    join_next,
    last_per_key,
    with_preceding_aggregates,
)
from galley.session import create_literal_df
from tests.building import at
from tests.comparing import assert_same_rows, largest_task_share, rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def readings() -> list[tuple]:
    rng = random.Random(1)
    keys = ["hot", "hot", "hot", "a", "b", None]
    return [
        (rng.choice(keys), step, rng.choice([None, None, step])) for step in range(600)
    ]


def test_running_sums_and_latest_values_carry_across_partitions(spark, readings):
    df = create_literal_df(spark, readings, "key string, step int, value int")
    result = with_preceding_aggregates(
        df,
        ["key"],
        ["step"],
        sums={"total": col("value")},
        latest={"last": col("value")},
    )
    expected, state_by_key = [], {}
    for key, step, value in readings:
        total, last = state_by_key.get(key, (0, None))
        expected.append((key, step, value, total, last))
        state_by_key[key] = (total, last) if value is None else (total + value, value)
    assert_same_rows(rows(result), expected)
    assert largest_task_share(result) < 0.2


def test_preceding_aggregates_handle_empty_input(spark):
    assert with_preceding_aggregates(
        create_literal_df(spark, [], "key int, step int"),
        ["key"],
        ["step"],
        {"n": lit(1)},
    ).isEmpty()


@pytest.mark.parametrize("join", [join_latest, join_next])
def test_as_of_joins_match_nearest_row(spark, join):
    rng = random.Random(2)
    left_rows = [(rng.choice("hhhabz"), rng.randrange(50)) for _ in range(300)]
    right_rows = sorted({(rng.choice("hhhaby"), rng.randrange(50)) for _ in range(60)})

    def find_nearest(key: str, minute: int) -> int | None:
        candidates = [time for right_key, time in right_rows if right_key == key]
        if join is join_latest:
            return max((time for time in candidates if time <= minute), default=None)
        return min((time for time in candidates if time > minute), default=None)

    left = create_literal_df(
        spark,
        [(*row, at(minutes=row[1])) for row in left_rows],
        "key string, asked int, t timestamp",
    )
    right = create_literal_df(
        spark,
        [(*row, at(minutes=row[1])) for row in right_rows],
        "key string, found int, u timestamp",
    )
    result = join(left, right, ["key"], "t", "u").select("key", "asked", "found")
    assert_same_rows(rows(result), [(*row, find_nearest(*row)) for row in left_rows])


def test_cumulative_counts(spark):
    histogram = create_literal_df(
        spark,
        [("a", 30, 1), ("a", 10, 5), ("a", 20, 2), ("b", 10, 4)],
        "k string, v int, n int",
    )
    result = cumulative_counts(histogram, ["k"], "v", "n").select(
        "k", "v", "below", "total"
    )
    assert rows(result) == [
        ("a", 10, 0, 8),
        ("a", 20, 5, 8),
        ("a", 30, 7, 8),
        ("b", 10, 0, 4),
    ]


def test_first_and_last_per_key_return_whole_rows_and_sort_nulls_first(spark):
    df = create_literal_df(
        spark,
        [("a", 2, None), ("a", 1, "x"), ("a", None, "y")],
        "key string, step int, note string",
    )
    assert rows(first_per_key(df, ["key"], ["step"])) == [("a", None, "y")]
    assert rows(last_per_key(df, ["key"], ["step"])) == [("a", 2, None)]
