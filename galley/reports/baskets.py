"""Market basket analysis of dishes that are ordered together."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
)

from galley.plans.chain_data import open_chain
from galley.session import checkpoint


def baskets(lines: DataFrame) -> DataFrame:
    """Collect sorted, distinct `dishes` per order id. Menu size bounds each basket, even with duplicate orders."""
    return lines.groupBy("order_id").agg(
        sort_array(collect_set("item_id")).alias("dishes")
    )


def dish_pair_affinity(lines: DataFrame, strip_width: int = 16) -> DataFrame:
    """Compute the basket count, confidence in both directions, and lift for each pair of dishes ordered together.

    To spread large baskets across tasks, each is split into slices that pair `strip_width` dishes with the dishes
    after them. Identical slices are counted first, and pair counts are partially aggregated before the shuffle.
    Each dish is also paired with itself to get its own basket count in the same pass.
    """
    size = F.size("dishes")
    basket_slices = checkpoint(
        baskets(lines)
        .withColumn("start", explode(sequence(lit(1), size, lit(strip_width))))
        .groupBy(F.slice("dishes", col("start"), size).alias("dishes"))
        .agg(
            count("*").alias("count"),
            count_if(col("start") == 1).alias("whole_baskets"),
        )
    )
    pair_counts = checkpoint(
        basket_slices.select(
            "*", posexplode(F.slice("dishes", 1, strip_width)).alias("place", "item_a")
        )
        .withColumn("item_b", explode(F.slice("dishes", col("place") + 1, size)))
        .groupBy("item_a", "item_b")
        .agg(F.sum("count").alias("baskets"))
    )
    item_counts = pair_counts.filter("item_a = item_b")
    pairs = (
        pair_counts.filter("item_a < item_b")
        .join(item_counts.selectExpr("item_a", "baskets AS with_a"), "item_a")
        .join(item_counts.selectExpr("item_b", "baskets AS with_b"), "item_b")
    )
    confidence = col("baskets") / col("with_a")
    return pairs.select(
        "item_a",
        "item_b",
        "baskets",
        confidence.alias("confidence_ab"),
        (col("baskets") / col("with_b")).alias("confidence_ba"),
        (
            confidence
            * basket_slices.agg(F.sum("whole_baskets")).scalar()
            / col("with_b")
        ).alias("lift"),
    )


def frequent_dish_sets(
    lines: DataFrame, min_baskets: int = 5, support_divisor: int = 500
) -> DataFrame:
    """Mine itemsets of any size with at least `min_baskets` baskets and support of at least 1 / `support_divisor`."""
    transactions = checkpoint(baskets(lines).select("dishes"))
    total_baskets = max(transactions.count(), 1)
    min_count = max(min_baskets, math.ceil(total_baskets / support_divisor))
    # FP-growth converts minSupport back to a count by rounding up; subtracting 0.5 keeps that count exact.
    fp_growth = FPGrowth(
        itemsCol="dishes", minSupport=min(1.0, (min_count - 0.5) / total_baskets)
    )
    return (
        fp_growth.fit(transactions)
        .freqItemsets.filter(col("freq") >= min_count)
        .select(
            array_join(sort_array("items"), ",").alias("item_ids"),
            F.size("items").alias("set_size"),
            col("freq").alias("baskets"),
            (col("freq") / total_baskets).alias("support"),
        )
    )


def run_dish_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often two dishes are ordered together relative to chance, for set meals and upselling."""
    return dish_pair_affinity(open_chain(spark, data_dir).fact_order_items())


def run_frequent_dish_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all combinations of dishes that are frequently ordered together."""
    return frequent_dish_sets(open_chain(spark, data_dir).fact_order_items())
