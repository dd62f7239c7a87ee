"""MERGE and change data capture, implemented as joins so that they work on any table format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    struct,
    when,
)

from galley.operators.columns import LOAD_COLUMNS
from galley.operators.ordering import last_per_key

# Change log operations that determine a row's new state. An `update_before` image only holds its previous state.
EFFECTIVE_OPERATIONS = ("insert", "update_after", "delete")
IS_DELETE = "operation <=> 'delete'"


class DuplicateKeyError(ValueError):
    """Raised when a merge source contains duplicate keys, which makes the result ambiguous."""


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `DuplicateKeyError` if any key occurs more than once."""
    duplicate_key = (
        df.groupBy(*keys)
        .agg(count("*").alias("_copies"))
        .filter("_copies > 1")
        .select(*keys)
        .head()
    )
    if duplicate_key is not None:
        raise DuplicateKeyError(
            f"The source holds this key more than once: {duplicate_key.asDict()}"
        )


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `left` rows whose key occurs at least once in `right`, treating null keys as equal.

    The null-safe condition also forces a separate shuffle after the `distinct`, which adaptive query execution
    needs in order to split the join when `left` has a hot key.
    """
    return _filter_by_keys(left, right.select(*keys).distinct(), keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `left` rows whose key is not in `right`. Null keys match, so rerunning a merge never adds rows."""
    return _filter_by_keys(left, right, keys, "left_anti")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched target rows with source rows, insert new keys and keep unmatched target rows."""
    return null_safe_anti_join(target, source, keys).unionByName(source)


def upsert_with_schema_evolution(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert across different schemas, filling the columns missing from either side with nulls."""
    return null_safe_anti_join(target, source, keys).unionByName(
        source, allowMissingColumns=True
    )


def capture_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff two snapshots into inserts, updates and deletes, ignoring load metadata columns.

    Each change holds the new values, or the old ones for a delete. `changed_columns` lists what an update modified.
    """
    value_cols = [name for name in new_df.columns if name not in (*keys, *LOAD_COLUMNS)]
    before, after = col("_before"), col("_after")
    joined_df = old_df.select(*keys, struct(*value_cols).alias("_before")).join(
        new_df.select(*keys, struct(*value_cols).alias("_after")),
        list(keys),
        "full_outer",
    )
    operation = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed_cols = concat_ws(
        ",", *(when(~before[name].eqNullSafe(after[name]), name) for name in value_cols)
    )
    row_image = coalesce(after, before)
    return joined_df.filter(~before.eqNullSafe(after)).select(
        *keys,
        operation.alias("operation"),
        *(row_image[name].alias(name) for name in value_cols),
        when(operation == "update", changed_cols).alias("changed_columns"),
    )


def get_latest_changes(
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    operations: Sequence[str] = EFFECTIVE_OPERATIONS,
) -> DataFrame:
    """Return the latest change for each key according to `order_by`, regardless of arrival order."""
    return last_per_key(
        changes.filter(col("operation").isin(*operations)), keys, order_by
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply each key's latest change from a change log or snapshot diff to `target`. A delete removes the row."""
    latest_df = get_latest_changes(
        changes, keys, order_by, (*EFFECTIVE_OPERATIONS, "update")
    )
    return null_safe_anti_join(target, latest_df, keys).unionByName(
        latest_df.filter(f"NOT {IS_DELETE}").select(*target.columns)
    )


def merge_change_logs(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], cursor: int = 0
) -> DataFrame:
    """Backfill the new log with any missing rows after `cursor` from the old log, flagged as `copied`.

    `keys` identifies a change and starts with the log position. Only columns matching in name and type are copied.
    """
    common_cols = [
        name for name, dtype in old_df.dtypes if (name, dtype) in new_df.dtypes
    ]
    missing_df = (
        null_safe_anti_join(old_df.filter(col(keys[0]) > cursor), new_df, keys)
        .select(*common_cols)
        .dropDuplicates(list(keys))
    )
    if "copied" not in new_df.columns:
        new_df = new_df.withColumn("copied", lit(False))
    return new_df.unionByName(
        missing_df.withColumn("copied", lit(True)), allowMissingColumns=True
    )


def _filter_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys_df = right.selectExpr(*(f"`{key}` AS `_known_{key}`" for key in keys))
    return left.join(
        right_keys_df,
        expr(" AND ".join(f"`{key}` <=> `_known_{key}`" for key in keys)),
        how,
    )
