"""Audit the customer CDC log for completeness, which all downstream tables assume."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    struct,
    substring_index,
    when,
)

from galley.functions.times import utc_date
from galley.operators.ordering import with_preceding_aggregates
from galley.schemas import CUSTOMER_CHANGES, CUSTOMERS
from galley.sources.parquet import ParquetFolder

_CHANGE_KEY = ["log_position", "sequence_no", "operation"]


def audit_change_log(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Replay the log from the snapshot, and count each day's changes by operation and `finding`.

    A change is `consistent` unless it conflicts with the prior row state (`row_exists`, `row_missing`,
    `stale_image`), which means that an earlier change was lost; lacks its before or after image (`half_update`); or
    is a no-op (`no_effect`). `extra_deliveries` counts duplicate rows, within or across capture instances.
    """
    snapshot = customers.select("customer_id", _wrap_state(_row_image()).alias("state"))
    events = _build_change_images(changes).unionByName(
        snapshot, allowMissingColumns=True
    )
    replayed = with_preceding_aggregates(
        events, CUSTOMERS.key, _CHANGE_KEY, latest={"met": col("state")}
    ).dropna(subset="operation")
    operation, prior_row, before, after = map(
        col, ("operation", "met.image", "before", "after")
    )
    finding = (
        when(
            operation == "insert",
            when(prior_row.isNull(), "consistent").otherwise("row_exists"),
        )
        .when(prior_row.isNull(), "row_missing")
        .when(
            (operation == "update") & (before.isNull() | after.isNull()), "half_update"
        )
        .when(before != prior_row, "stale_image")
        .when(before == after, "no_effect")
        .otherwise("consistent")
    )
    return replayed.groupBy(
        utc_date("committed_at").alias("commit_date"),
        operation,
        finding.alias("finding"),
    ).agg(
        count("*").alias("changes"), F.sum("extra_deliveries").alias("extra_deliveries")
    )


def _build_change_images(changes: DataFrame) -> DataFrame:
    """Return one row per change, with its `before` and `after` images and the resulting `state`, if known.

    If the two capture instances disagree on an image, the newer takes precedence, as it does when applying changes.
    """
    operation = col("operation")
    valid_changes = changes.filter(
        operation.isin("insert", "update_before", "update_after", "delete")
    )
    is_before_image = operation.isin("update_before", "delete")
    images = valid_changes.select(
        "customer_id",
        "log_position",
        "sequence_no",
        "capture_instance",
        "committed_at",
        substring_index(operation, "_", 1).alias("operation"),
        when(is_before_image, _row_image()).alias("before"),
        when(~is_before_image, _row_image()).alias("after"),
    )
    events = images.groupBy("customer_id", *_CHANGE_KEY).agg(
        F.min("committed_at").alias("committed_at"),
        expr(
            "max_by(before, capture_instance) FILTER (WHERE before IS NOT NULL) AS before"
        ),
        expr(
            "max_by(after, capture_instance) FILTER (WHERE after IS NOT NULL) AS after"
        ),
        expr(
            "count(*) - least(count(before), 1) - least(count(after), 1) AS extra_deliveries"
        ),
    )
    return events.withColumn(
        "state",
        when(isnotnull("after") | (operation == "delete"), _wrap_state(col("after"))),
    )


def _row_image() -> Column:
    return struct(*CUSTOMERS.columns)


def _wrap_state(image: Column) -> Column:
    """Wrap the image in a struct so that a deleted row is a non-null state that can be forward-filled."""
    return struct(image.alias("image"))


def run_audit_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost, incomplete, no-op and duplicate changes in the customer change log, per day."""
    data = ParquetFolder(spark, data_dir)
    return audit_change_log(data.read(CUSTOMERS), data.read(CUSTOMER_CHANGES))


def run_audit_lossy_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit `customer_changes_lossy`, a log from an unreliable connection, to find when and how much data was lost."""
    data = ParquetFolder(
        spark, data_dir, {CUSTOMER_CHANGES.name: "customer_changes_lossy"}
    )
    return audit_change_log(data.read(CUSTOMERS), data.read(CUSTOMER_CHANGES))
