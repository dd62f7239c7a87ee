"""Silver dimensions: the latest known record for each customer, restaurant and menu item."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from galley.operators.columns import add_load_metadata
from galley.schemas import CUSTOMERS, MENU_ITEMS, RESTAURANTS, TableSpec
from galley.session import run_concurrently
from galley.sources.interfaces import TableSource
from galley.sources.parquet import ParquetFolder
from galley.sources.warehouse import Layer, Table, Warehouse

DIMENSIONS = (CUSTOMERS, RESTAURANTS, MENU_ITEMS)

# A data directory holds two snapshots. These are the prior snapshot's file names and the timestamps of both.
PRIOR_SNAPSHOT_FILES = {
    "customers": "customers_prior",
    "menu_items": "menu_items_prior",
}
PRIOR_SNAPSHOT_TIME = datetime(2026, 3, 1, tzinfo=UTC)
CURRENT_SNAPSHOT_TIME = datetime(2026, 4, 17, tzinfo=UTC)
CURRENT_MENU_FROM = PRIOR_SNAPSHOT_TIME.date()


def dimension_name(spec: TableSpec) -> str:
    return f"dim_{spec.name}"


def dimension(silver: Layer, spec: TableSpec) -> Table:
    """Return the dimension table for the given source table."""
    return silver.table(dimension_name(spec))


def sync_dimensions(
    source: TableSource,
    silver: Layer,
    loaded_at: datetime | None = None,
    specs: Sequence[TableSpec] = DIMENSIONS,
) -> None:
    """Upsert the source snapshot into each dimension, creating it if needed. Keys deleted at the source are kept."""

    def sync_dimension(spec: TableSpec) -> None:
        dimension(silver, spec).upsert(
            add_load_metadata(source.read(spec), spec.name, loaded_at), spec.key
        )

    run_concurrently(silver.spark, (partial(sync_dimension, spec) for spec in specs))


def list_dimensions(
    dimensions: Iterable[tuple[TableSpec, DataFrame]], audit_column: Column
) -> DataFrame:
    """Union several dimensions into a common schema, with an audit column identifying each row's last write."""

    def select_common_columns(spec: TableSpec, df: DataFrame) -> DataFrame:
        return df.select(
            lit(dimension_name(spec)).alias("dimension"),
            col(spec.key[0]).alias("entity_id"),
            "item_id" if "item_id" in spec.key else lit("").alias("item_id"),
            *(
                name if name in spec.columns else lit(None).alias(name)
                for name in ("name", "city", "price")
            ),
            audit_column,
        )

    return reduce(
        DataFrame.union, (select_common_columns(*entry) for entry in dimensions)
    )


def run_sync_dimensions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    prior_time: datetime = PRIOR_SNAPSHOT_TIME,
    current_time: datetime = CURRENT_SNAPSHOT_TIME,
) -> DataFrame:
    """Load the prior and then the current snapshot into the dimensions, and return their rows."""
    silver = (warehouse or Warehouse.scratch(spark)).silver
    sync_dimensions(
        ParquetFolder(spark, data_dir, PRIOR_SNAPSHOT_FILES), silver, prior_time
    )
    sync_dimensions(ParquetFolder(spark, data_dir), silver, current_time)
    dimensions = [(spec, dimension(silver, spec).read()) for spec in DIMENSIONS]
    return list_dimensions(dimensions, col("_load_timestamp").alias("load_timestamp"))
