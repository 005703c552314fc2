"""Message sources and sinks: a Kafka topic, or a Parquet directory that emulates one."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from sparkrisk.schemas import SCHEMAS
from sparkrisk.session import bytes_per_batch, configure
from sparkrisk.sources.batch_log import BatchLog, random_id

MAX_MESSAGES_PER_BATCH = 30_000

_KAFKA_SCHEME = "kafka://"
_PARTITION_BITS = 16


@dataclass(frozen=True)
class KafkaTopic:
    """Requires Spark's Kafka connector on the classpath. ``settings`` holds Kafka client options, such as SASL."""

    servers: str
    name: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_messages_per_batch: int = MAX_MESSAGES_PER_BATCH

    delivers_whole_polls: ClassVar[bool] = True

    def source_options(self) -> dict[str, str]:
        """Return options that start at the earliest offset and wait up to three seconds for a minimum batch size."""
        return {
            **self._client_options(),
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.max_messages_per_batch),
            "minOffsetsPerTrigger": str(min(1_000, self.max_messages_per_batch)),
            "maxTriggerDelay": "3s",
        }

    def sink_options(self) -> dict[str, str]:
        return {**self._client_options(), "topic": self.name}

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame with the ``tx_messages`` schema."""
        return from_kafka_records(
            configure(spark)
            .readStream.format("kafka")
            .options(**self.source_options())
            .load()
        )

    def send(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Write ``key`` and ``value`` rows to Kafka. ``batch_id`` is ignored, so retries produce duplicates."""
        messages.write.format("kafka").options(**self.sink_options()).save()

    def _client_options(self) -> dict[str, str]:
        return {
            f"kafka.{key}": value
            for key, value in {
                **self.settings,
                "bootstrap.servers": self.servers,
            }.items()
        }


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Subscribing requires the files to have the ``tx_messages`` schema."""

    path: str

    delivers_whole_polls: ClassVar[bool] = False

    def subscribe(self, spark: SparkSession) -> DataFrame:
        reader = configure(spark).readStream.schema(SCHEMAS["tx_messages"])
        return reader.option("maxBytesPerTrigger", bytes_per_batch(spark)).parquet(
            self.path
        )

    def send(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Append ``key`` and ``value`` rows. Idempotent per ``batch_id``, so streams can't share a directory."""
        BatchLog(messages.sparkSession, self.path).write(
            messages, random_id() if batch_id is None else batch_id
        )

    def sent(self, spark: SparkSession) -> DataFrame:
        """Read all messages sent to this topic."""
        return (
            BatchLog(spark, self.path)
            .read(empty_schema="key binary, value binary")
            .drop("batch")
        )


Topic = KafkaTopic | FolderTopic


def resolve_topic(
    location: str,
    settings: Mapping[str, str],
    max_messages_per_batch: int = MAX_MESSAGES_PER_BATCH,
) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://SERVERS/TOPIC``, or a ``FolderTopic`` for any other location."""
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(location)
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not (servers and name):
        raise ValueError(f"Expected kafka://SERVERS/TOPIC, not {location}")
    return KafkaTopic(servers, name, settings, max_messages_per_batch)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the ``tx_messages`` schema.

    The message id packs the offset and partition, so it is unique and increases within a partition. Each
    micro-batch is one poll, identified by the batch timestamp, which Spark preserves across retries.
    """
    return records.selectExpr(
        f"shiftleft(offset, {_PARTITION_BITS}) + partition AS message_id",
        "unix_millis(current_timestamp()) AS poll_id",
        "partition AS topic_partition",
        "offset AS msg_offset",
        "timestamp AS sent_at",
        "key AS msg_key",
        "value AS msg_value",
    )
