import pytest
from pyspark.sql.functions import col

from galley.operators.skew import find_hot_keys, join_dimension, salted_join, spread
from galley.session import create_literal_df
from tests.comparing import largest_task_share, physical_plan, rows

pytestmark = pytest.mark.usefixtures("many_tasks", "no_automatic_broadcast")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 50% of rows have key 7, 10% have a null key and the rest have unique keys."""
    return spark.range(20_000).selectExpr(
        "CASE WHEN id < 10000 THEN 7 WHEN id >= 12000 THEN id END AS key", "id"
    )


@pytest.fixture
def lookup(spark):
    return create_literal_df(
        spark,
        [(7, "a"), (7, "b"), (15_000, "c"), (None, "d"), (-1, "e")],
        "key int, label string",
    )


def test_hot_key_salt_buckets_are_proportional_to_row_share(skewed):
    assert sorted(find_hot_keys(skewed, ["key"]).values()) == [7, 32]
    assert find_hot_keys(skewed, ["id"]) == {}
    assert find_hot_keys(skewed.filter("id < 0"), ["key"]) == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join_and_balances_tasks(skewed, lookup, how):
    unsalted_df = skewed.join(lookup, "key", how)
    salted_df = salted_join(skewed, lookup, ["key"], how)
    assert rows(salted_df) == rows(unsalted_df)
    assert largest_task_share(salted_df) < 0.3 < 0.5 < largest_task_share(unsalted_df)


def test_dimension_is_broadcast_only_below_limit(skewed, lookup):
    broadcast_join_df = join_dimension(skewed, lookup, ["key"], "left")
    shuffle_join_df = join_dimension(skewed, lookup, ["key"], "left", broadcast_limit=0)
    assert "Broadcast" in physical_plan(broadcast_join_df)
    assert "Broadcast" not in physical_plan(shuffle_join_df)
    assert rows(shuffle_join_df) == rows(broadcast_join_df)
    assert largest_task_share(shuffle_join_df) < 0.3


def test_large_input_is_not_repartitioned_for_parsing(spark):
    orders = spark.range(10).select(col("id").alias("order_id"))
    assert "Exchange" not in physical_plan(spread(orders, ["order_id"], size=2**40))
