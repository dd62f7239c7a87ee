"""Column transformations shared across jobs."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, current_timestamp, explode, lit

LOAD_COLUMNS = ("_load_timestamp", "_source_table")


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is computed exactly once per row.

    Catalyst's predicate pushdown inlines projected expressions into filters, so each rule on a parsed value
    would parse it again. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(expr)))


def add_load_metadata(
    df: DataFrame, source_table: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Add load timestamp and source table columns. `loaded_at` defaults to the current timestamp."""
    load_time = current_timestamp() if loaded_at is None else lit(loaded_at)
    return df.withColumns(dict(zip(LOAD_COLUMNS, (load_time, lit(source_table)))))


def normalize_columns(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Trim whitespace from column names, then apply `renames`."""
    trimmed = (name.strip() for name in df.columns)
    return df.toDF(*(renames.get(name, name) for name in trimmed))


def fill_metrics(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fill the nulls that an outer join left in numeric columns with zero, preserving each column's type."""
    types = dict(df.dtypes)
    return df.withColumns(
        {name: coalesce(name, lit(0).cast(types[name])) for name in columns}
    )
