"""Ingest CSV files uploaded by branches. Each upload is a folder named after its increasing numeric `drop_id`."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    isnotnull,
    lit,
    when,
)

from galley.operators.ordering import last_per_key
from galley.schemas import HISTORICAL_ORDERS, MENU_ITEMS, SOURCE_TABLES, TableSpec
from galley.session import run_concurrently
from galley.sources.csv_files import CsvUploads
from galley.sources.interfaces import LoadMode, TableTarget
from galley.sources.warehouse import Table

# Map file names to their target tables, and CSV headers to column names where they differ.
UPLOAD_FILES = {f"{spec.name}.csv": spec for spec in SOURCE_TABLES}
HEADER_RENAMES = {"timestamp": "order_timestamp"}


def load_csv_tables(
    spark: SparkSession,
    root: str,
    target: TableTarget,
    file_specs: Mapping[str, TableSpec] = UPLOAD_FILES,
    mode: LoadMode = LoadMode.REPLACE,
    **csv_options: str,
) -> DataFrame:
    """Load the uploads under `root` into the target tables and return the status of each expected file per folder.

    A file is `missing` if absent, or `failed` if it is empty or its header lacks the table's key; neither blocks
    the other files. `csv_options` may set the `separator` and `encoding`.
    """
    uploads = CsvUploads(spark, root, file_specs, HEADER_RENAMES, **csv_options)

    def load_table(file_name: str, spec: TableSpec) -> None:
        target.load(uploads.records(file_name, spec), spec, mode)

    run_concurrently(
        spark, (partial(load_table, *entry) for entry in file_specs.items())
    )

    listing = uploads.listing().withColumn("present", lit(True))
    table_by_file = create_map(
        *(lit(text) for name, spec in file_specs.items() for text in (name, spec.name))
    )
    folders = (
        uploads.folders()
        .filter(_drop_id().isNotNull())
        .union(listing.select("folder"))
        .distinct()
    )
    expected = folders.select(
        "folder", explode(table_by_file).alias("file_name", "table_name")
    )
    loaded = reduce(
        DataFrame.unionByName,
        (uploads.usable_files(*entry) for entry in file_specs.items()),
    )
    status = (
        when(isnotnull("record_count"), "loaded")
        .when(col("present"), "failed")
        .otherwise("missing")
    )
    results = expected.join(listing, ["folder", "file_name"], "left").join(
        loaded, ["folder", "file_name"], "left"
    )
    row_count = coalesce("record_count", lit(0))
    return results.select(
        _drop_id(), "table_name", status.alias("status"), row_count.alias("row_count")
    )


def read_uploads(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """Read a table's uploaded records, each with its `drop_id` and a `position` that increases within a file."""
    file_name = f"{spec.name}.csv"
    records = CsvUploads(spark, root, [file_name], HEADER_RENAMES).records(
        file_name, spec
    )
    return records.select(_drop_id(), "position", *spec.columns)


def read_order_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read all uploaded orders, cast to the schema but not validated."""
    return read_uploads(spark, root, HISTORICAL_ORDERS).drop("position")


def upsert_menu_uploads(root: str, menu: Table) -> Table:
    """Upsert uploaded price lists into the menu, keeping the latest record for each dish."""
    records = read_uploads(menu.spark, root, MENU_ITEMS).dropna(subset=MENU_ITEMS.key)
    latest = last_per_key(records, MENU_ITEMS.key, ["drop_id", "position"]).drop(
        "position"
    )
    return menu.upsert(latest, MENU_ITEMS.key, known_unique=True)


def _drop_id() -> Column:
    return col("folder").try_cast("bigint").alias("drop_id")
