"""The live order topic, on a Kafka broker or archived as Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from galley.schemas import ORDER_EVENTS
from galley.session import create_literal_df
from galley.sources.interfaces import FILES_PER_BATCH
from galley.sources.parquet import ParquetFolder

# Kafka client timeouts, in milliseconds.
_CLIENT_TIMEOUTS = {"request.timeout.ms": "60000", "session.timeout.ms": "30000"}

# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on any Kafka-compatible broker. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    messages_per_batch: int = 50_000

    def connection_options(self) -> dict[str, str]:
        client_config = {
            "bootstrap.servers": self.servers,
            **_CLIENT_TIMEOUTS,
            **self.client_options,
        }
        return {f"kafka.{key}": value for key, value in client_config.items()}

    def reader_options(self) -> dict[str, str]:
        """Return reader options that start from the earliest offset and fail on data loss."""
        source_options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "true",
        }
        return self.connection_options() | source_options

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def read_stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.reader_options())
        return from_kafka_records(
            reader.option("maxOffsetsPerTrigger", self.messages_per_batch).load()
        )

    def publish(self, messages: DataFrame) -> None:
        records = messages.selectExpr("message_key AS key", "message_value AS value")
        records.write.format("kafka").options(
            topic=self.name, **self.connection_options()
        ).save()


def sasl_plain(user: str, password: str) -> dict[str, str]:
    """Return Kafka client options for SASL/PLAIN authentication over TLS."""
    user, password = (
        text.replace("\\", "\\\\").replace('"', '\\"') for text in (user, password)
    )
    login_module = "org.apache.kafka.common.security.plain.PlainLoginModule"
    return {
        "security.protocol": "SASL_SSL",
        "sasl.mechanism": "PLAIN",
        "sasl.jaas.config": f'{login_module} required username="{user}" password="{password}";',
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the `Topic` schema."""
    return records.selectExpr(
        "bigint(partition) AS partition_id",
        "offset AS message_offset",
        "timestamp AS enqueued_at",
        "key AS message_key",
        "value AS message_value",
    )


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by the `order_events` table of a Parquet folder. New messages arrive as new files."""

    folder: ParquetFolder
    files_per_batch: int = FILES_PER_BATCH

    def create_if_absent(self) -> "FileTopic":
        empty_df = create_literal_df(self.folder.spark, [], ORDER_EVENTS.ddl)
        empty_df.write.mode("ignore").parquet(self.folder.location(ORDER_EVENTS))
        return self

    def read(self) -> DataFrame:
        return self.folder.spread(self.folder.read(ORDER_EVENTS), ORDER_EVENTS)

    def read_stream(self) -> DataFrame:
        return self.folder.spread(
            self.folder.read_stream(ORDER_EVENTS, self.files_per_batch), ORDER_EVENTS
        )

    def publish(self, messages: DataFrame) -> None:
        """Append messages, using one topic partition per task. Offsets continue from the topic's maximum offset."""
        max_offset = (
            self.folder.read(ORDER_EVENTS)
            .agg(coalesce(F.max("message_offset"), lit(-1)))
            .scalar()
        )
        messages.select(
            spark_partition_id().cast("bigint").alias("partition_id"),
            (
                max_offset + 1 + monotonically_increasing_id() % 2**_ROW_NUMBER_BITS
            ).alias("message_offset"),
            current_timestamp().alias("enqueued_at"),
            "message_key",
            "message_value",
        ).write.mode("append").parquet(self.folder.location(ORDER_EVENTS))
