"""Compare sketch estimates with exact results, at customer cardinalities too high for a sketch to be exact."""

import pytest
from pyspark.sql.functions import expr

from galley.reports import estimates
from tests.comparing import rows
from tests.scoring import query_result


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close(estimated, exact) -> None:
    assert ((estimated - exact).abs() <= (0.05 * exact).clip(lower=2)).all()


def test_approx_monthly_customers_within_tolerance(spark, folder):
    sql = """-- uses: fact_orders
    WITH exact AS (
        SELECT date_trunc('month', order_date)::DATE AS month, restaurant_id AS branch,
               count(*) AS exact_rows, count(DISTINCT customer_id) AS exact_customers
        FROM fact_orders GROUP BY month, ROLLUP (branch)
    )
    SELECT * FROM exact FULL JOIN result ON month = order_month AND branch IS NOT DISTINCT FROM restaurant_id"""
    monthly = query_result(
        estimates.run_approx_unique_customers(spark, folder), sql, folder
    )
    assert monthly.order_rows.tolist() == monthly.exact_rows.tolist()
    assert (monthly.is_chain == monthly.restaurant_id.isna()).all()
    assert_close(monthly.unique_customers, monthly.exact_customers)


def test_approx_active_customers_within_tolerance(spark, folder):
    sql = """-- uses: fact_orders
    WITH exact AS (
        SELECT day, count_if(order_date = day) AS exact_rows,
               count(DISTINCT customer_id) FILTER (day - order_date < 1) AS exact_1d,
               count(DISTINCT customer_id) FILTER (day - order_date < 7) AS exact_7d,
               count(DISTINCT customer_id) AS exact_30d
        FROM (SELECT DISTINCT order_date AS day FROM fact_orders)
        JOIN fact_orders ON order_date BETWEEN day - 29 AND day
        GROUP BY day
    )
    SELECT * FROM exact FULL JOIN result ON day = order_date"""
    daily = query_result(
        estimates.run_approx_active_customers(spark, folder), sql, folder
    )
    assert daily.order_rows.tolist() == daily.exact_rows.tolist()
    for period in estimates.ACTIVE_PERIODS:
        assert_close(daily[f"active_{period}d"], daily[f"exact_{period}d"])


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    sql = """-- uses: fact_orders
    SELECT name, order_rows, count(*) AS n,
           count_if(total_amount < value) + 1 AS low, count_if(total_amount <= value) AS high
    FROM fact_orders LEFT JOIN (UNPIVOT result ON p50, p90, p99) USING (restaurant_id, is_weekend)
    GROUP BY restaurant_id, is_weekend, name, order_rows"""
    ranks = query_result(
        estimates.run_approx_order_value_quantiles(spark, folder), sql, folder
    )
    target = ranks.name.map(estimates.QUANTILES) * ranks.n
    tolerance = 0.005 * ranks.n + 1
    assert ranks.order_rows.tolist() == ranks.n.tolist()
    assert (
        (ranks.low <= ranks.high)
        & (ranks.low <= target + tolerance)
        & (ranks.high >= target - tolerance)
    ).all()


def test_approx_heavy_hitters_within_error_bounds(spark, folder):
    sql = """-- uses: fact_orders
    SELECT * FROM (SELECT customer_id, count(*) AS exact FROM fact_orders GROUP BY ALL)
    LEFT JOIN result USING (customer_id)"""
    customers = query_result(
        estimates.run_approx_heavy_customers(spark, folder), sql, folder
    )
    total = customers.exact.sum()
    reported = customers.dropna()
    assert set(customers.customer_id[customers.exact >= 0.001 * total]) <= set(
        reported.customer_id
    )
    assert (reported.total_rows == total).all() and (
        reported.exact >= 0.0005 * total
    ).all()
    assert ((reported.estimated_rows - reported.exact).abs() <= 0.0005 * total).all()


def test_detects_heavy_hitters_at_high_cardinality(spark):
    customer = expr(
        "CASE WHEN id % 4 = 1 THEN 'walk-in' WHEN id % 1000 = 0 THEN 'regular' ELSE string(id) END"
    )
    actual = rows(
        estimates.approx_heavy_customers(
            spark.range(1_000_000).select(customer.alias("customer_id"))
        )
    )
    assert actual == [
        ("regular", pytest.approx(1000, abs=500), 1_000_000),
        ("walk-in", pytest.approx(250_000, abs=500), 1_000_000),
    ]
