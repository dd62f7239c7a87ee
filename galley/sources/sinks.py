"""Streaming sinks for warehouse tables, and helpers for running streaming jobs.

A streaming job is a function that returns a `DataStreamWriter`. Its checkpoint is stored with its target table, so
restarting the job, in any session, resumes where it stopped.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, explode, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from galley.operators.ordering import last_per_key
from galley.session import checkpoint, core_count, default_settings, is_local
from galley.sources.warehouse import Layer, Table

BATCH_ID = "batch_id"
# Partition column of day-partitioned tables, in days since the epoch.
DAY_PARTITION_COLUMN = "filed_under"

# No job here drops late rows, so state never expires and must be able to outgrow the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run the streaming jobs concurrently until they have processed all available input."""
    queries = []
    try:
        for writer in writers:
            queries.append(_start_query(writer.trigger(availableNow=True)))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def start_stream(
    writer: DataStreamWriter, interval: str = "1 minute"
) -> StreamingQuery:
    """Start a long-running streaming query with the given trigger interval."""
    return _start_query(writer.trigger(processingTime=interval))


def append_stream(
    stream: DataFrame, target: Table, origin: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Append each row to the table exactly once, across restarts. The table rejects streams from any other `origin`."""
    location = target.create_if_absent(
        stream.schema, partition_by, streamed_from=origin
    )
    path_options = {
        "path": location,
        "checkpointLocation": target.checkpoint_for(location),
    }
    writer = stream.writeStream.format("parquet").options(**path_options)
    return writer.partitionBy(*partition_by) if partition_by else writer


def foreach_batch(
    stream: DataFrame, target: Table, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call `batch_fn` with each micro-batch and its ID. The last batch is replayed after a failure."""
    return stream.writeStream.foreachBatch(batch_fn).option(
        "checkpointLocation", target.stream_checkpoint
    )


def write_batch(
    target: Table, df: DataFrame, batch_id: int, days: Column | None = None
) -> None:
    """Write a micro-batch to its own partitions, so that replays are idempotent.

    Partition by day if later batches read from the table: each row is written once per epoch day in the array
    `days`. Read cost then depends on the lookback window rather than on how long the stream has run.
    """
    df = _add_partition_columns(df, batch_id, days)
    partitions = {BATCH_ID: [batch_id]}
    if days is not None:
        df = checkpoint(df.hint("rebalance", DAY_PARTITION_COLUMN))
        partitions = {
            DAY_PARTITION_COLUMN: collect_distinct_days(df, array(DAY_PARTITION_COLUMN))
        } | partitions
    target.replace_partitions(df, partitions)


def create_batch_table(
    target: Table, template_df: DataFrame, days: Column | None = None
) -> None:
    """Create the target table for `write_batch`, so that it can be read even if no batch ever arrives."""
    target.create_if_absent(
        _add_partition_columns(template_df, 0, days).schema,
        [BATCH_ID] if days is None else [DAY_PARTITION_COLUMN, BATCH_ID],
    )


def collect_distinct_days(df: DataFrame, days: Column) -> list[int]:
    """Collect the distinct values of the array column `days`. The result size is bounded by the date range."""
    return df.select(explode(days).alias("day")).agg(collect_set("day")).head()[0]


def earlier_rows(table: Table, batch_id: int, days: Collection[int]) -> DataFrame:
    """Return the rows that `write_batch` wrote to the given day partitions before `batch_id`."""
    return (
        table.read_partitions(days)
        .filter(col(BATCH_ID) < batch_id)
        .drop(DAY_PARTITION_COLUMN, BATCH_ID)
    )


class KeyedTable:
    """A merge-on-read table with one row per key, which a stream upserts into after each micro-batch.

    Rewriting a Parquet table for every batch would make batch cost grow with table size. Instead, each batch
    appends its changed rows to the table `<name>_rows`, and the view `<name>` returns the latest row per key by
    `sequence`, unless it matches the `deleted` predicate. Compaction drops superseded rows once there are over
    `compact_after` batches and the table has doubled, which caps total rewrite cost at twice the rows upserted.

    With `days`, rows are partitioned as in `write_batch`. A key's later rows must include all days of its earlier ones.
    """

    def __init__(
        self,
        layer: Layer,
        name: str,
        keys: Sequence[str],
        sequence: Sequence[str] = (BATCH_ID,),
        deleted: str = "false",
        days: Column | None = None,
        compact_after: int = 50,
    ):
        self.rows = layer.table(f"{name}_rows")
        self.catalog_name = f"{layer.database}.{name}"
        self.keys = list(keys)
        self.sequence = list(sequence)
        self.deleted = deleted
        self.days = days
        self.compact_after = compact_after
        self._next_measurement = 0

    def prepare(self, template_df: DataFrame) -> None:
        """Create the table with the schema of `template_df` if absent, and register it and its view in the catalog."""
        create_batch_table(self.rows, template_df, self.days)
        newest_first = ", ".join(f"{name} DESC" for name in self.sequence)
        self.rows.spark.sql(f"""CREATE OR REPLACE VIEW {self.catalog_name} AS
            SELECT {", ".join(template_df.columns)} FROM (
                SELECT *, row_number() OVER (PARTITION BY {", ".join(self.keys)} ORDER BY {newest_first}) AS _age
                FROM {self.rows.catalog_name}
            ) WHERE _age = 1 AND NOT ({self.deleted})""")

    def start_from(self, initial_df: DataFrame) -> None:
        """Seed the table with `initial_df`, unless it already exists."""
        if not self.rows.exists():
            write_batch(self.rows, initial_df, -1, self.days)
        self.prepare(initial_df)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changed rows. `changes_df` must have at most one row per key."""
        if batch_id >= max(self.compact_after, self._next_measurement):
            self._compact_if_doubled(batch_id)
        write_batch(self.rows, changes_df, batch_id, self.days)

    def read(
        self, before: int | None = None, days: Collection[int] | None = None
    ) -> DataFrame:
        """Return the current rows, or a snapshot as of the start of batch `before`, optionally limited to `days`."""
        return self._newest(self._stored(before, days)).filter(f"NOT ({self.deleted})")

    def _stored(
        self, before: int | None, days: Collection[int] | None = None
    ) -> DataFrame:
        df = self.rows.read() if days is None else self.rows.read_partitions(days)
        return df if before is None else df.filter(col(BATCH_ID) < before)

    def _newest(self, stored_df: DataFrame) -> DataFrame:
        return last_per_key(
            stored_df.drop(DAY_PARTITION_COLUMN), self.keys, self.sequence
        ).drop(BATCH_ID)

    def _compact_if_doubled(self, batch_id: int) -> None:
        stored_df = self._stored(before=batch_id)
        batch_sizes = stored_df.groupBy(BATCH_ID).count()
        batch_count, total_rows, oldest_batch_rows = batch_sizes.selectExpr(
            "count(*)", "sum(count)", f"min_by(count, {BATCH_ID})"
        ).head()
        if batch_count > self.compact_after and total_rows >= 2 * oldest_batch_rows:
            partition_by = (
                [BATCH_ID] if self.days is None else [DAY_PARTITION_COLUMN, BATCH_ID]
            )
            compacted_df = _add_partition_columns(
                self._newest(stored_df), batch_id - 1, self.days
            )
            self.rows.replace(
                compacted_df.hint("rebalance", *partition_by), partition_by
            )
            batch_count = 1
        # The size check opens every file, so run it less often as the file count grows.
        self._next_measurement = batch_id + max(
            self.compact_after + 1 - batch_count, batch_count // 2
        )


def upsert_stream(aggregate_df: DataFrame, target: KeyedTable) -> DataStreamWriter:
    """Keep a table in sync with a streaming aggregate by upserting the groups that each batch changes."""
    target.prepare(aggregate_df)
    return foreach_batch(aggregate_df, target.rows, target.upsert).outputMode("update")


def _start_query(writer: DataStreamWriter) -> StreamingQuery:
    spark = SparkSession.active()
    # Each shuffle partition gets its own state store, and Spark's default of 200 overwhelms a single machine.
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": str(core_count(spark))}
        if is_local(spark)
        else {}
    )
    with default_settings(spark, _ROCKSDB_STATE_SETTINGS | shuffle_settings):
        return writer.start()


def _add_partition_columns(
    df: DataFrame, batch_id: int, days: Column | None
) -> DataFrame:
    if days is not None:
        df = df.withColumn(DAY_PARTITION_COLUMN, explode(days))
    return df.withColumn(BATCH_ID, lit(batch_id).cast("bigint"))
