"""Change data capture (CDC) jobs: apply, derive and migrate change logs, and build history from them."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from galley.functions.money import money_sum
from galley.operators.merge import (
    IS_DELETE,
    capture_changes,
    merge_change_logs,
    get_latest_changes,
)
from galley.operators.ordering import join_latest, with_preceding_aggregates
from galley.plans.chain_data import ChainData
from galley.plans.dimensions import dimension_name
from galley.schemas import CUSTOMER_CHANGES, CUSTOMERS, MENU_ITEMS, TableSpec
from galley.session import empty_like
from galley.sources.parquet import ParquetFolder
from galley.sources.sinks import KeyedTable, run_available_now, foreach_batch
from galley.sources.warehouse import Layer, Table, Warehouse

CHANGE_SEQUENCE = ("log_position", "sequence_no", "capture_instance", "operation")
CHANGE_IDENTITY = ("log_position", "sequence_no", "operation")

# Adding a source column starts a new capture instance, and the source temporarily writes to both logs.
OLD_LOG, NEW_LOG = 1, 2
ADDED_COLUMN = "contact_channel"
OLD_LOG_CONSUMED_UNTIL = datetime(2026, 4, 19, tzinfo=UTC)


@dataclass(frozen=True)
class ChangeFeed:
    """A CDC feed for any keyed table.

    `changes` is a stream with the table's columns, the `operation`, and the `sequence` columns, which order the
    changes for each key. Without an initial `snapshot`, the table starts empty.
    """

    spec: TableSpec
    changes: DataFrame
    sequence: Sequence[str]
    snapshot: DataFrame | None = None

    def table(self, layer: Layer, name: str) -> KeyedTable:
        """Return the current-state table. Deletes stay as tombstones, so late older changes cannot restore a row."""
        return KeyedTable(
            layer, name, self.spec.key, sequence=self.sequence, deleted=IS_DELETE
        )

    def stream_into(self, target: KeyedTable) -> DataStreamWriter:
        """Merge each micro-batch into `target`, the feed's `table`. Changes may arrive out of order."""
        changes = self.changes.select(
            *dict.fromkeys([*self.spec.columns, *self.sequence, "operation"])
        )
        initial_rows = empty_like(changes)
        if self.snapshot is not None:
            initial_rows = initial_rows.unionByName(
                self.snapshot.select(*self.spec.columns), allowMissingColumns=True
            )
        target.start_from(initial_rows)

        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            target.upsert(
                get_latest_changes(batch, self.spec.key, self.sequence), batch_id
            )

        return foreach_batch(changes, target.rows, merge_batch)


def follow_dimension_changes(
    feeds: Sequence[ChangeFeed], silver: Layer
) -> list[KeyedTable]:
    """Apply all available changes from the feeds concurrently and return each feed's dimension table."""
    tables = [feed.table(silver, dimension_name(feed.spec)) for feed in feeds]
    run_available_now(*map(ChangeFeed.stream_into, feeds, tables))
    return tables


def change_log(changes: DataFrame, instance: int) -> DataFrame:
    """Return the changes of one capture instance, with only the columns it captures."""
    log = changes.filter(col("capture_instance") == instance).drop("capture_instance")
    return log.drop(ADDED_COLUMN) if instance == OLD_LOG else log


def migrate_old_log(
    old_log: DataFrame, new_log: Table, consumed_until: datetime
) -> Table:
    """Atomically merge the old log's unconsumed changes into the new log table."""
    cursor = (
        old_log.filter(col("committed_at") < consumed_until)
        .agg(F.max("log_position"))
        .head()[0]
        or 0
    )
    return new_log.replace(
        merge_change_logs(old_log, new_log.read(), CHANGE_IDENTITY, cursor)
    )


def build_city_timeline(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build a timeline of each customer's `state` (existence and city), with `since` as the effective timestamp.

    The snapshot provides the initial state, with a null `since`.
    """
    city_changes = changes.select(
        "customer_id", "committed_at", "city", *CHANGE_SEQUENCE
    )
    changed_states = get_latest_changes(
        city_changes, ["customer_id", "committed_at"], CHANGE_SEQUENCE
    ).select(
        "customer_id",
        col("committed_at").alias("since"),
        _customer_state(~expr(IS_DELETE), col("city")).alias("state"),
    )
    initial_states = customers.select(
        "customer_id", _customer_state(lit(True), col("city")).alias("state")
    )
    return changed_states.unionByName(initial_states, allowMissingColumns=True)


def customer_city_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one version per continuous period in which a customer exists in one city."""
    absent_state = _customer_state(lit(False), lit(None).cast("string"))
    # Append a sentinel row to each timeline so that every period, even the current one, ends with a transition.
    customer_ids = (
        customers.select("customer_id").union(changes.select("customer_id")).distinct()
    )
    timeline = build_city_timeline(customers, changes).unionByName(
        customer_ids.withColumns({"state": absent_state, "closing": lit(True)}),
        allowMissingColumns=True,
    )
    order_by = ["closing", "since"]
    lagged = with_preceding_aggregates(
        timeline, CUSTOMERS.key, order_by, latest={"before": col("state")}
    )
    transitions = lagged.filter(col("state") != coalesce("before", absent_state))
    periods = with_preceding_aggregates(
        transitions,
        CUSTOMERS.key,
        order_by,
        sums={"version": col("state.exists").cast("int")},
        latest={"valid_from": col("since")},
    )
    return periods.filter("before.exists").select(
        "customer_id",
        col("version").cast("int"),
        "before.city",
        "valid_from",
        col("since").alias("valid_to"),
    )


def sales_by_city_as_of(orders: DataFrame, timeline: DataFrame) -> DataFrame:
    """Aggregate daily sales by the customer's city at order time, using an as-of join to `build_city_timeline`."""
    order_totals = orders.groupBy("customer_id", "order_timestamp", "order_date").agg(
        count("*").alias("order_rows"), F.sum("total_amount").alias("amount")
    )
    totals_with_city = join_latest(
        order_totals, timeline, CUSTOMERS.key, "order_timestamp", "since"
    )
    is_known_customer = coalesce("state.exists", lit(False)).alias("known_customer")
    return totals_with_city.groupBy(
        "order_date", is_known_customer, col("state.city").alias("city")
    ).agg(
        F.sum("order_rows").alias("order_rows"),
        count_distinct("customer_id").alias("customers"),
        money_sum("amount").alias("revenue"),
    )


def _customer_state(exists: Column, city: Column) -> Column:
    return struct(exists.alias("exists"), when(exists, city).alias("city"))


def run_apply_customer_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the change feed to the customer table and return each row with the log position of its last change."""
    data = ParquetFolder(spark, data_dir)
    feed = ChangeFeed(
        CUSTOMERS,
        data.read_stream(CUSTOMER_CHANGES),
        CHANGE_SEQUENCE,
        data.read(CUSTOMERS),
    )
    target = feed.table(
        (warehouse or Warehouse.scratch(spark)).silver, "current_customers"
    )
    run_available_now(feed.stream_into(target))
    return target.read().select(*CUSTOMERS.columns, "log_position")


def run_capture_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between the prior and current customer snapshots."""
    data = ChainData(spark, data_dir)
    return capture_changes(data.prior(CUSTOMERS), data.read(CUSTOMERS), CUSTOMERS.key)


def run_capture_menu_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the menu items each restaurant added, removed, repriced or otherwise updated since the prior snapshot."""
    data = ChainData(spark, data_dir)
    return capture_changes(
        data.prior(MENU_ITEMS), data.read(MENU_ITEMS), MENU_ITEMS.key
    )


def run_merge_change_logs(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    consumed_until: datetime = OLD_LOG_CONSUMED_UNTIL,
) -> DataFrame:
    """Migrate unconsumed changes from the old log to the new one, so that consumers can switch without a gap."""
    changes = ParquetFolder(spark, data_dir).read(CUSTOMER_CHANGES)
    new_log = (warehouse or Warehouse.scratch(spark)).bronze.table("customer_changes")
    if not new_log.exists():
        new_log.replace(change_log(changes, NEW_LOG).distinct())
    return migrate_old_log(change_log(changes, OLD_LOG), new_log, consumed_until).read()


def run_upsert_evolving_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the new change log's latest rows into the customer table, evolving its schema with the added column."""
    data = ParquetFolder(spark, data_dir)
    table = (warehouse or Warehouse.scratch(spark)).silver.table("customer_contacts")
    if not table.exists():
        table.replace(data.read(CUSTOMERS))
    new_log = change_log(data.read(CUSTOMER_CHANGES), NEW_LOG)
    latest = get_latest_changes(
        new_log, CUSTOMERS.key, CHANGE_IDENTITY, operations=("insert", "update_after")
    )
    return table.upsert(
        latest.select(*CUSTOMERS.columns, ADDED_COLUMN),
        CUSTOMERS.key,
        known_unique=True,
    ).read()


def run_customer_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each customer's city."""
    data = ParquetFolder(spark, data_dir)
    return customer_city_history(data.read(CUSTOMERS), data.read(CUSTOMER_CHANGES))


def run_sales_by_city_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue attributed to each customer's city at order time."""
    data = ChainData(spark, data_dir)
    return sales_by_city_as_of(
        data.fact_orders(),
        build_city_timeline(data.read(CUSTOMERS), data.read(CUSTOMER_CHANGES)),
    )
