"""Helpers for comparing rows regardless of order, inspecting query plans and checking results against DuckDB."""

import io
import json
from collections.abc import Callable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from galley.jobs import all_jobs
from galley.sources.warehouse import Table
from galley.sql import statement_names

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def jobs_with_sql() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that have a SQL statement, with `loaded_at` pinned to the value in the SQL where needed."""
    jobs = {name: job for name, job in all_jobs().items() if name in statement_names()}
    load_days = {"bronze_orders": 1, "ingest_source_tables": 2}
    return jobs | {
        name: partial(
            jobs[name], loaded_at=datetime(2026, 5, load_days[name], tzinfo=UTC)
        )
        for name in load_days
    }


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for every table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, converting timestamps to naive UTC."""
    return _sort_rows(
        tuple(map(_to_naive_utc, row.values())) for row in df.toArrow().to_pylist()
    )


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _sort_rows(connect(data_dir).sql(sql).fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, json_columns: tuple[str, ...] = ()
) -> None:
    """Assert that `df` has the same column names, scalar types and rows as the DuckDB query result.

    Values in `json_columns` are normalized as JSON before comparison.
    """
    expected = connect(data_dir).sql(sql)
    assert df.columns == expected.columns
    for (name, actual_type), expected_type in zip(
        df.dtypes, (str(dtype).lower() for dtype in expected.types)
    ):
        assert actual_type.startswith("array") or actual_type == _SPARK_TYPES.get(
            expected_type, expected_type
        ), name

    def normalize_rows(table: list[tuple]) -> list[tuple]:
        normalizers = [
            _normalize_json if name in json_columns else lambda value: value
            for name in df.columns
        ]
        return [
            tuple(normalize(value) for normalize, value in zip(normalizers, row))
            for row in table
        ]

    assert_same_rows(normalize_rows(rows(df)), normalize_rows(expected.fetchall()))


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = (
        df.select("*", spark_partition_id().alias("task")).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def quality_tag(table: Table) -> str:
    return (
        table.spark.sql(f"SHOW TBLPROPERTIES {table.catalog_name} ('quality')")
        .head()
        .value
    )


def _normalize_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text))
    except (TypeError, ValueError):
        return text


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_rows(records) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_keys = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return non_float_keys, [value for value in row if isinstance(value, float)]

    return sorted(records, key=sort_key)
