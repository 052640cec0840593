"""Message logs backed by a Kafka cluster or by Parquet files that emulate one.

Both return ``message_id``, ``topic``, ``arrived_at``, ``payload`` and ``key``, and both accept
``topic``, ``payload`` and ``key``. Publishing is at-least-once: a retried job resends its messages.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    shiftleft,
    xxhash64,
)

from cartlake.schemas import MESSAGE_COLUMNS, TOPICS, to_ddl

_RECORD_COLUMNS = MESSAGE_COLUMNS | {"key": "string"}


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by Kafka. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    options: dict[str, str] = field(default_factory=dict)

    def reader_options(self, topics: Sequence[str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            **self.options,
        }

    def subscribe(self, topics: Sequence[str] = TOPICS) -> DataFrame:
        """Stream the topics from their earliest offsets."""
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(topics)
        )
        return from_kafka_records(reader.load())

    def read(self, topics: Sequence[str] = TOPICS) -> DataFrame:
        """Read all messages that the broker still retains for the topics."""
        reader = self.spark.read.format("kafka").options(**self.reader_options(topics))
        return from_kafka_records(reader.load())

    def publish(self, messages_df: DataFrame) -> None:
        """Send each payload to its topic and wait for all in-sync replicas to acknowledge it."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            **self.options,
        }
        records_df = messages_df.select("topic", "key", col("payload").alias("value"))
        records_df.write.format("kafka").options(**options).save()


@dataclass(frozen=True)
class FileLog:
    """A message log backed by a Parquet file, or a directory of them read recursively."""

    spark: SparkSession
    path: str
    options: dict[str, str] = field(default_factory=dict)

    def subscribe(self, topics: Sequence[str] = TOPICS) -> DataFrame:
        """Stream the topics, starting from the oldest file."""
        # By default Spark would skip a restored file that is a week older than the newest.
        return self._load(self.spark.readStream.option("maxFileAge", "36500d"), topics)

    def read(self, topics: Sequence[str] = TOPICS) -> DataFrame:
        """Read all messages for ``topics``, or for every topic if ``topics`` is empty."""
        return self._load(self.spark.read, topics)

    def publish(self, messages_df: DataFrame) -> None:
        """Append each payload to its topic's partition."""
        records_df = messages_df.withColumns(
            {
                "message_id": xxhash64(
                    lit(uuid.uuid4().hex), monotonically_increasing_id()
                ),
                "arrived_at": current_timestamp(),
            }
        )
        # Keep the topic in the data files too, so they can be read without partition discovery.
        output_df = records_df.select(*_RECORD_COLUMNS, col("topic").alias("sink"))
        output_df.write.parquet(self.path, mode="append", partitionBy="sink")

    def _load(self, reader, topics: Sequence[str]) -> DataFrame:
        reader = reader.schema(to_ddl(_RECORD_COLUMNS)).option(
            "recursiveFileLookup", True
        )
        messages_df = reader.options(**self.options).parquet(self.path)
        return messages_df.where(col("topic").isin(*topics)) if topics else messages_df


Log = KafkaLog | FileLog


def open_log(
    spark: SparkSession, uri: str, options: dict[str, str] | None = None
) -> Log:
    """Open a Kafka log for ``kafka://host:port[,host:port]``, or a file log for any other path.

    ``options`` are passed to Spark's source or sink, for example to limit the micro-batch size.
    """
    if uri.startswith("kafka://"):
        return KafkaLog(spark, uri.removeprefix("kafka://"), options or {})
    return FileLog(spark, uri, options or {})


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema. Partition and offset form an id unique per topic."""
    return records_df.select(
        (shiftleft(col("partition").cast("bigint"), 48) + col("offset")).alias(
            "message_id"
        ),
        "topic",
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
        col("key").cast("string"),
    )
