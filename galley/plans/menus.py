"""Build per-restaurant price lists and nested menus."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
)

from galley.functions.money import to_money
from galley.operators.ordering import first_per_key, with_preceding_aggregates
from galley.operators.skew import join_dimension
from galley.schemas import MENU_ITEMS, RESTAURANTS
from galley.session import materialize
from galley.sources.parquet import ParquetFolder

# Price multiplier for each band, from 0.95 to 1.05 in steps of 0.01.
PRICE_BANDS = tuple(Decimal(percent) / 100 for percent in range(95, 106))


def build_master_menu(menu_items: DataFrame) -> DataFrame:
    """Deduplicate priced menu items by `item_id`, keeping the row with the lowest `restaurant_id`."""
    priced_items = menu_items.dropna(subset="price").select(
        "item_id", "name", "category", "price", "restaurant_id"
    )
    unique_items = first_per_key(priced_items, ["item_id"], ["restaurant_id"])
    return unique_items.drop("restaurant_id").withColumnRenamed("price", "base_price")


def assign_price_bands(
    restaurants: DataFrame, num_bands: int = len(PRICE_BANDS)
) -> DataFrame:
    """Assign restaurants to price bands round-robin, ordered by `restaurant_id`."""
    numbered = with_preceding_aggregates(
        restaurants.select("restaurant_id"),
        [],
        ["restaurant_id"],
        sums={"place": lit(1)},
    )
    return numbered.select(
        "restaurant_id", (col("place") % num_bands).cast("int").alias("price_band")
    )


def expand_menu(
    restaurants: DataFrame,
    master_menu: DataFrame,
    multipliers: Sequence[Decimal] = PRICE_BANDS,
) -> DataFrame:
    """Build each restaurant's full price list by pricing the master menu once per band and joining on `price_band`."""
    bands = posexplode(lit(list(multipliers)).cast("array<decimal(3,2)>")).alias(
        "price_band", "multiplier"
    )
    price_lists = master_menu.select("*", bands).withColumn(
        "price", to_money(col("base_price") * col("multiplier"))
    )
    # Materialize so that Spark's size estimate reflects that the price lists are much larger than the master menu.
    return join_dimension(restaurants, materialize(price_lists), ["price_band"]).drop(
        "price_band"
    )


def menu_by_restaurant(menu_items: DataFrame) -> DataFrame:
    """Return one row per restaurant with its menu as an array sorted by `item_id`. Row size grows with menu size."""
    item_struct = struct(
        *(name for name in MENU_ITEMS.columns if name != "restaurant_id")
    )
    return menu_items.groupBy("restaurant_id").agg(
        count("*").cast("int").alias("item_count"),
        sort_array(collect_list(item_struct)).alias("menu"),
    )


def run_expand_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every menu item at every restaurant, within 5% of its base price."""
    data = ParquetFolder(spark, data_dir)
    return expand_menu(
        assign_price_bands(data.read(RESTAURANTS)),
        build_master_menu(data.read(MENU_ITEMS)),
    )


def run_menu_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's menu as one nested row."""
    return menu_by_restaurant(ParquetFolder(spark, data_dir).read(MENU_ITEMS))
