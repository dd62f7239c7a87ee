"""Dish sales reports. Order lines are aggregated per dish before joining the menu to avoid skew from popular dishes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    split,
    transform,
    when,
)

from galley.functions.money import money_sum, share
from galley.functions.text import fold_text
from galley.functions.times import month_start, week_start
from galley.plans.chain_data import ChainData, open_chain
from galley.plans.dimensions import CURRENT_MENU_FROM
from galley.schemas import MENU_ITEMS
from galley.session import checkpoint

CATEGORIES = ("starter", "main course", "bread", "rice", "dessert", "beverage")

_DISH_KEY = list(MENU_ITEMS.key)


def top_dishes(lines: DataFrame, menu: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` dishes by revenue per restaurant and month, with their share of its total line revenue."""
    sales = lines.groupBy(
        *_DISH_KEY, month_start("order_date").alias("order_month")
    ).agg(F.sum("quantity").alias("units"), money_sum("subtotal").alias("revenue"))
    month_window = Window.partitionBy("restaurant_id", "order_month")
    ranked = sales.select(
        "*",
        row_number()
        .over(month_window.orderBy(desc("revenue"), desc("units"), "item_id"))
        .alias("dish_rank"),
        share(col("revenue"), F.sum("revenue").over(month_window)).alias(
            "revenue_share"
        ),
    )
    enriched = ranked.filter(col("dish_rank") <= top_n).join(
        menu.withColumnRenamed("name", "menu_name"), _DISH_KEY, "left"
    )
    return enriched.select(
        "restaurant_id",
        "order_month",
        "dish_rank",
        "item_id",
        "menu_name",
        "units",
        "revenue",
        "revenue_share",
    )


def category_mix(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Compute each restaurant's monthly line revenue by menu category, and the vegetarian share of revenue."""
    sales = lines.groupBy(
        *_DISH_KEY, month_start("order_date").alias("order_month"), "item_category"
    ).agg(F.sum("subtotal").alias("amount"))
    category = fold_text("item_category")
    amount = col("amount")
    is_other = ~coalesce(category.isin(*CATEGORIES), lit(False))
    return (
        sales.join(menu, _DISH_KEY, "left")
        .groupBy("restaurant_id", "order_month")
        .agg(
            *(
                money_sum(when(category == name, amount)).alias(name.replace(" ", "_"))
                for name in CATEGORIES
            ),
            money_sum(when(is_other, amount)).alias("other_revenue"),
            money_sum(amount).alias("revenue"),
            share(money_sum(when(col("is_vegetarian"), amount)), F.sum(amount)).alias(
                "vegetarian_share"
            ),
        )
    )


def unsold_menu_items(
    lines: DataFrame, menu: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Find menu items that a branch has not sold in the last `lookback_days`, as of the chain's latest sale."""
    sales = checkpoint(
        lines.groupBy(*_DISH_KEY).agg(
            F.max("order_date").alias("last_sold_date"),
            F.sum("quantity").alias("units"),
        )
    )
    as_of_date = sales.agg(F.max("last_sold_date")).scalar()
    menu_sales = menu.join(sales, _DISH_KEY, "left").select(
        *_DISH_KEY,
        "name",
        "price",
        "last_sold_date",
        datediff(as_of_date, "last_sold_date").alias("idle_days"),
        coalesce("units", lit(0)).alias("lifetime_units"),
    )
    return menu_sales.filter(isnull("idle_days") | (col("idle_days") >= lookback_days))


def ingredient_demand(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Count the portions sold that use each ingredient, per restaurant and week."""
    ingredients = array_except(
        transform(split("ingredients", ","), fold_text), lit([""])
    )
    recipes = menu.select(*_DISH_KEY, explode(ingredients).alias("ingredient"))
    sales = lines.groupBy(*_DISH_KEY, week_start("order_date").alias("week_start")).agg(
        F.sum("quantity").alias("units")
    )
    return (
        sales.join(recipes, _DISH_KEY)
        .groupBy("restaurant_id", "week_start", "ingredient")
        .agg(F.sum("units").alias("portions"), count("*").alias("dishes"))
    )


def menu_price_effect(
    lines: DataFrame,
    prior_menu: DataFrame,
    menu: DataFrame,
    effective_date: date,
    weeks: int = 8,
) -> DataFrame:
    """Estimate the change in demand for each dish at branches that raised or lowered its price on `effective_date`.

    Compares `weeks` weeks before and after. Dishes with unchanged prices at the same branch are the control group
    for seasonality and growth; branches with no control sales before the change are excluded.
    """
    day = col("order_date")
    span = timedelta(weeks=weeks)
    sales = (
        lines.filter((day >= effective_date - span) & (day < effective_date + span))
        .groupBy(*_DISH_KEY)
        .agg(
            F.sum(when(day < effective_date, col("quantity"))).alias("before"),
            F.sum(when(day >= effective_date, col("quantity"))).alias("after"),
        )
    )
    prices = (
        prior_menu.selectExpr(*_DISH_KEY, "price AS old_price")
        .join(menu, _DISH_KEY)
        .filter("old_price > 0 AND price > 0")
    )
    dishes = prices.join(sales, _DISH_KEY, "left").fillna({"before": 0, "after": 0})
    # Each window partition is bounded by the size of one branch's menu.
    branch_window = Window.partitionBy("restaurant_id")
    is_control = col("price") == col("old_price")
    control_before, control_after = (
        F.sum(when(is_control, col(period))).over(branch_window)
        for period in ("before", "after")
    )
    expected = col("before") * share(control_after, control_before)
    repriced = (
        dishes.withColumn("expected", expected)
        .filter(~is_control)
        .dropna(subset="expected")
    )
    return repriced.groupBy(
        "item_id", expr("IF(price > old_price, 'raised', 'lowered') AS direction")
    ).agg(
        count("*").alias("branches"),
        avg(share(col("price"), col("old_price")) - 1).alias("price_change"),
        F.sum("before").alias("units_before"),
        F.sum("after").alias("units_after"),
        F.sum("expected").alias("expected_units"),
        (share(F.sum("after"), F.sum("expected")) - 1).alias("demand_change"),
    )


def run_top_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five best-selling dishes per restaurant and month."""
    data = open_chain(spark, data_dir)
    return top_dishes(data.fact_order_items(), data.read(MENU_ITEMS))


def run_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue by menu category, and the vegetarian share."""
    data = open_chain(spark, data_dir)
    return category_mix(data.fact_order_items(), data.read(MENU_ITEMS))


def run_unsold_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report menu items that a branch has not sold in the last 30 days."""
    data = open_chain(spark, data_dir)
    return unsold_menu_items(data.fact_order_items(), data.read(MENU_ITEMS))


def run_ingredient_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly demand per ingredient, for purchasing."""
    data = open_chain(spark, data_dir)
    return ingredient_demand(data.fact_order_items(), data.read(MENU_ITEMS))


def run_menu_price_effect(
    spark: SparkSession, data_dir: str, effective_date: date = CURRENT_MENU_FROM
) -> DataFrame:
    """Estimate the effect of the latest menu price change on the sales of each repriced dish."""
    data = ChainData(spark, data_dir)
    return menu_price_effect(
        data.fact_order_items(),
        data.prior(MENU_ITEMS),
        data.read(MENU_ITEMS),
        effective_date,
    )
