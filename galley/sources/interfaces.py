"""Source, target and topic protocols that let the same job run against files or live systems."""

from enum import StrEnum
from typing import Protocol

from pyspark.sql import DataFrame

from galley.schemas import TableSpec

# Default maximum number of files per micro-batch.
FILES_PER_BATCH = 1000

# By default, a file stream ignores new files whose modification time is more than a week older than the latest file's.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


class LoadMode(StrEnum):
    """How a load handles existing rows in the target table."""

    REPLACE = "replace"
    APPEND = "append"


class TableSource(Protocol):
    """A source of tables, such as a database, a Parquet directory or a warehouse layer."""

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the full table."""


class TableTarget(Protocol):
    """A load target, such as a database or a warehouse layer."""

    def load(self, df: DataFrame, spec: TableSpec, mode: LoadMode) -> None:
        """Overwrite or append to the table. Columns not in the target schema are dropped."""


class Topic(Protocol):
    """A message log with the `schemas.ORDER_EVENTS` schema."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def read_stream(self) -> DataFrame:
        """Stream messages from the earliest offset in size-limited micro-batches."""

    def publish(self, messages: DataFrame) -> None:
        """Append rows of `message_key` and `message_value` to the topic."""
