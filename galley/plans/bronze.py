"""Bronze layer: raw, unfiltered ingestion of source data."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from galley.operators.columns import LOAD_COLUMNS, add_load_metadata
from galley.operators.messages import decode_order_events
from galley.operators.skew import spread
from galley.schemas import HISTORICAL_ORDERS, SOURCE_TABLES, TableSpec
from galley.session import run_concurrently
from galley.sources.interfaces import FILES_PER_BATCH, TableSource, Topic
from galley.sources.parquet import ParquetFolder
from galley.sources.sinks import append_stream, run_available_now
from galley.sources.topic import FileTopic
from galley.sources.warehouse import Layer, Warehouse

BRONZE_ORDER_COLUMNS = (*HISTORICAL_ORDERS.columns, *LOAD_COLUMNS)


def ingest_tables(
    source: TableSource,
    bronze: Layer,
    tables: Sequence[TableSpec] = SOURCE_TABLES,
    loaded_at: datetime | None = None,
) -> dict[str, int]:
    """Overwrite each bronze snapshot with a full load of its source table, and return the row count per table."""
    loaded_at = loaded_at or datetime.now(UTC)

    def ingest_table(spec: TableSpec) -> tuple[str, int]:
        # Count rows during the write to avoid reading the source twice.
        observation = Observation()
        snapshot = add_load_metadata(source.read(spec), spec.name, loaded_at)
        bronze.table(spec.name).replace(
            snapshot.observe(observation, count("*").alias("rows"))
        )
        return spec.name, observation.get["rows"]

    return dict(
        run_concurrently(bronze.spark, (partial(ingest_table, spec) for spec in tables))
    )


def describe_snapshots(
    bronze: Layer, tables: Sequence[TableSpec] = SOURCE_TABLES
) -> DataFrame:
    """Return the row count, null count and load time of each stored snapshot, for reconciliation with the source."""

    def describe(spec: TableSpec) -> DataFrame:
        return bronze.read(spec).selectExpr(
            f"'{spec.name}' AS source_table",
            "count(*) AS row_count",
            " + ".join(f"count_if({name} IS NULL)" for name in spec.columns)
            + " AS null_cells",
            "max(_load_timestamp) AS load_timestamp",
        )

    return reduce(DataFrame.unionByName, map(describe, tables))


def stream_new_rows(
    snapshot: DataFrame,
    spec: TableSpec,
    warehouse: Warehouse,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Return a stream that emits each key once, even if it appears in multiple snapshots.

    Streaming the snapshots directly would treat every reload as new rows. Instead, this snapshot's rows with new
    keys are written to an append-only staging table, which is then streamed.
    """
    staging_table = warehouse.staging.table(f"{spec.name}_feed")
    return staging_table.append_unseen(
        spread(snapshot, spec.key), spec.key
    ).read_stream(files_per_batch)


def stream_snapshot(
    source: TableSource,
    spec: TableSpec,
    warehouse: Warehouse,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Run `stream_new_rows` on a source table's current snapshot. All jobs in a warehouse share its staging table."""
    snapshot = add_load_metadata(source.read(spec), spec.name)
    return stream_new_rows(snapshot, spec, warehouse, files_per_batch).select(
        *spec.columns
    )


def union_orders(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Union decoded messages and historical orders into one batch or stream, filling missing columns with nulls."""
    history = history.withColumn("total_amount", col("total_amount").cast("double"))
    return decode_order_events(messages).unionByName(history, allowMissingColumns=True)


def stream_orders(
    topic: Topic,
    history: DataFrame,
    warehouse: Warehouse,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataStreamWriter:
    """Append new messages and new orders from the `history` snapshot to the bronze `orders` table."""
    orders = union_orders(
        topic.read_stream(),
        stream_new_rows(history, HISTORICAL_ORDERS, warehouse, files_per_batch),
    )
    return append_stream(
        orders.select(*BRONZE_ORDER_COLUMNS),
        warehouse.bronze.table("orders"),
        "topic and history",
    )


def run_ingest_source_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Ingest the five source tables, overwriting their previous snapshots, and return snapshot statistics."""
    bronze = (warehouse or Warehouse.scratch(spark)).bronze
    ingest_tables(ParquetFolder(spark, data_dir), bronze, loaded_at=loaded_at)
    return describe_snapshots(bronze)


def run_bronze_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    topic: Topic | None = None,
    loaded_at: datetime | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream live and historical orders into one append-only bronze table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    source = ParquetFolder(spark, data_dir)
    history = add_load_metadata(
        source.read(HISTORICAL_ORDERS), HISTORICAL_ORDERS.name, loaded_at
    )
    run_available_now(
        stream_orders(
            topic or FileTopic(source, files_per_batch),
            history,
            warehouse,
            files_per_batch,
        )
    )
    return warehouse.bronze.table("orders").read()
