"""The quote topic, backed by either Kafka or a folder of gzip-compressed JSON Lines files.

Both backends expose records as ``message_id``, ``sent_at`` and ``payload``, for batch or streaming reads.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.operators.messages import bar_to_message, encode_message, message_to_raw
from tickloom.sources.appends import stream_options
from tickloom.sources.clients import ClientSettings
from tickloom.sources.following import Flush, stream_appended_rows, line_records
from tickloom.sources.pieces import Pieces

# Kafka producer settings: leader acknowledgement, small gzip batches and a few retries.
PRODUCER_OPTIONS = {
    "kafka.acks": "1",
    "kafka.retries": "3",
    "kafka.compression.type": "gzip",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "5",
    "kafka.request.timeout.ms": "30000",
}
_KAFKA_PREFIX = "kafka://"
_BOOTSTRAP_SERVERS_KEY = "kafka.bootstrap.servers"
_OFFSET_BITS = 48


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    max_batch_messages: int = 50_000_000
    clients: ClientSettings = ClientSettings()

    def writer_options(self) -> dict[str, str]:
        return {
            _BOOTSTRAP_SERVERS_KEY: self.servers,
            "topic": self.name,
            **PRODUCER_OPTIONS,
            **self.clients.producer,
        }

    def reader_options(self, flush_policy: Flush | None) -> dict[str, str]:
        options = {
            _BOOTSTRAP_SERVERS_KEY: self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.max_batch_messages),
            **self.clients.consumer,
        }
        if flush_policy:
            options |= {
                "minOffsetsPerTrigger": str(flush_policy.messages),
                "maxTriggerDelay": f"{flush_policy.seconds}s",
            }
        return options

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish with at-least-once delivery. Records have no key, so a busy symbol cannot cause partition skew."""
        messages.write.format("kafka").options(**self.writer_options()).save()

    def read(self) -> DataFrame:
        """Read all records that the brokers still retain."""
        return kafka_to_topic_records(
            self.spark.read.format("kafka").options(**self.reader_options(None)).load()
        )

    def stream(self) -> DataFrame:
        return self.flushes(None)

    def flushes(self, flush_policy: Flush | None) -> DataFrame:
        """Return the loader's stream, which defers each micro-batch until ``flush_policy`` is met."""
        return kafka_to_topic_records(
            self.spark.readStream.format("kafka")
            .options(**self.reader_options(flush_policy))
            .load()
        )


def kafka_to_topic_records(records: DataFrame) -> DataFrame:
    """Convert Kafka rows to topic records, packing the partition and offset into ``message_id``."""
    message_id = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return records.select(
        message_id.alias("message_id"),
        F.col("timestamp").alias("sent_at"),
        F.col("value").alias("payload"),
    )


class MessageFolder:
    """A file-backed topic with one message per line. ``message_id`` is null and ``sent_at`` is the file's modification time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.pieces = Pieces(spark, path)

    def publish(self, messages: DataFrame, label: str) -> None:
        """Write the messages exactly once per ``label``, and record their count for readers."""

        def write(staging_path: str) -> int:
            observation = Observation()
            messages.observe(observation, F.count("*").alias("count")).write.option(
                "compression", "gzip"
            ).text(staging_path)
            return observation.get["count"]

        self.pieces.append_once(label, write)

    def count(self) -> int:
        """Return the number of published messages without reading them."""
        return self.pieces.state()["count"]

    def labels(self) -> list[str]:
        return self.pieces.labels()

    def stream(self) -> DataFrame:
        """Stream records with Spark's file source, which needs only read access but lists the folder for every batch."""
        self.pieces.home.make_folder()
        return _lines_to_topic_records(
            self.spark.readStream.options(**stream_options(self.spark)).text(self.path)
        )

    def flushes(self, flush_policy: Flush | None) -> DataFrame:
        """Return the loader's stream. Its offsets count messages, so it can defer a micro-batch until ``flush_policy`` is met."""
        return stream_appended_rows(
            self.pieces, schemas.TOPIC_RECORDS, line_records, flush_policy
        )

    def read(self) -> DataFrame:
        """Read all records in the folder."""
        return _lines_to_topic_records(self.read_lines())

    def read_lines(self, label: str | None = None) -> DataFrame:
        """Read messages as text, optionally only those published under ``label``."""
        path = self.path if label is None else self.pieces.path_of(label)
        return self.spark.read.option("recursiveFileLookup", "true").text(path)

    def read_quotes(self, label: str | None = None) -> DataFrame:
        """Read and decode messages published by this library, without validation."""
        parsed = self.read_lines(label).select(
            F.from_json("value", schemas.MESSAGE).alias("message")
        )
        return parsed.select(*message_to_raw(F.col("message")))


def _lines_to_topic_records(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.lit(None).cast("bigint").alias("message_id"),
        F.col("_metadata.file_modification_time").alias("sent_at"),
        F.col("value").cast("binary").alias("payload"),
    )


Topic = KafkaTopic | MessageFolder


def open_topic(
    spark: SparkSession, address: str, settings_file: str | None = None
) -> Topic:
    """Open ``kafka://<host:port,...>/<topic>`` as a Kafka topic, and any other address as a folder.

    ``ClientSettings`` may supply or override the bootstrap servers.
    """
    if not address.startswith(_KAFKA_PREFIX):
        return MessageFolder(spark, address)
    servers, _, name = address.removeprefix(_KAFKA_PREFIX).partition("/")
    client_settings = ClientSettings.load(settings_file)
    if not (
        name
        and (
            servers
            or _BOOTSTRAP_SERVERS_KEY
            in client_settings.producer | client_settings.consumer
        )
    ):
        raise ValueError(f"{address} must name both the servers and the topic")
    return KafkaTopic(spark, servers, name, clients=client_settings)


def publish_quotes(bars: DataFrame, topic: Topic, label: str) -> None:
    """Publish one JSON message for each bar that has a volume."""
    topic.publish(encode_message(bar_to_message(bars)), label)
